"""Labelled pages to train the extraction of main text on.

The pages are invented. They put made-up sentences into blocks of common names;
``data-other`` marks the blocks that are not part of the main text.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Elements around the main text, each with its class if it has one.
BEFORE = """nav|div menu|ul menu|div nav-bar|div navigation|header|div header|div site-header|div masthead|div page-top|
div top-banner|div ad|div advert|div ads|div cookie-notice|div notice|div consent|div breadcrumbs|div toolbar|form search|
div login""".replace("\n", "").split("|")
AFTER = """aside|div sidebar|div side-column|aside sidebar|div widget|div ad|div advertisement|div ads-box|div sponsored|div promo|
div banner|div popup|div modal|form|form contact|div newsletter|div subscribe|section comments|div comments|div comment-list|
ol comments|div disqus|div replies|div share|div social|div related|div pagination|div tags|footer|div footer|div site-footer|
footer site-footer|div copyright|div legal""".replace("\n", "").split("|")
MAIN = "article|main|article post|div content|div main-content|div post-body|div entry|div story|div article|div text|section|div".split("|")
PAGES = 400
_SYLLABLES = "ba con der e fin gra hol i jun ka lor men no pra qui ro sten tal u ver wil xan yor zen".split()


class _Writer:
    """Writes parts of pages with words from a seeded generator."""

    def __init__(self, seed: int) -> None:
        self.pick = random.Random(seed)

    def words(self, n: int) -> str:
        return " ".join("".join(self.pick.choices(_SYLLABLES, k=self.pick.randint(1, 4))) for _ in range(n))

    def sentences(self, most: int) -> str:
        return " ".join(self.words(self.pick.choice((1, 4, 9, 20))).capitalize() + "." for _ in range(self.pick.randint(1, most)))

    def links(self) -> str:
        return "".join(f'<li><a href="/">{self.words(1)}</a></li>' for _ in range(self.pick.randint(2, 8)))

    def block(self, kind: str, inner: str, marks: str = "") -> str:
        tag, _, name = kind.strip().partition(" ")
        named = f' {self.pick.choice(("class", "class", "id"))}="{name}"' if name else ""
        return f"<{tag}{named}{marks}>{inner}</{tag}>"

    def other(self, kinds: list[str]) -> str:
        """A block that is left out: links, a line of text, or paragraphs like those of an article."""
        text, links = self.sentences(3), f"<ul>{self.links()}</ul>"
        inner = self.pick.choice(
            (links, text, f"<p>{text}</p>", f"<h3>{self.words(2)}</h3>{links}", f"<h2>{self.words(2)}</h2><p>{text}</p>",
             f"<div><p>{text}</p></div><div><p>{self.sentences(4)}</p></div>", f"&copy; {self.words(2)} {text}")
        )
        return self.block(self.pick.choice(kinds), inner, " data-other")

    def main(self) -> str:
        parts = [f"<h1>{self.sentences(1)}</h1>"] * self.pick.randint(0, 1)
        for _ in range(self.pick.randint(1, 8)):
            text = self.sentences(6)
            rare = (f"<h2>{self.words(3)}</h2>", f"<ul><li>{text}</li><li>{self.words(2)}</li></ul>", f"<blockquote>{text}</blockquote>",
                    f"<table><tr><td>{self.words(1)}</td><td>{text}</td></tr></table>", f"<pre>{text}</pre>", f"<div>{text}</div>")
            parts.append(self.pick.choice(rare) if self.pick.random() < 0.25 else f"<p>{text}</p>")
        if self.pick.random() < 0.2:
            parts.insert(len(parts) // 2, self.other(["div ad", "div advert", "aside", "div related", "div promo", "div share"]))
        return "".join(parts)

    def page(self) -> str:
        before = "".join(self.other(BEFORE) for _ in range(self.pick.randint(0, 3)))
        after = "".join(self.other(AFTER) for _ in range(self.pick.randint(0, 4)))
        main = self.main() if self.pick.random() < 0.1 else self.block(self.pick.choice(MAIN), self.main())
        inner = before + main + after
        if self.pick.random() < 0.4:
            inner = self.block(self.pick.choice(("div", "div wrapper", "div container", "div page")), inner)
        return f"<html><body>{inner}</body></html>"


def labelled_pages(pages: int = PAGES, seed: int = 11) -> Iterator[str]:
    """Pages with ``data-other`` on every block that is not main text."""
    writer = _Writer(seed)
    return (writer.page() for _ in range(pages))
