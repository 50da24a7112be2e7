"""Block elements of an HTML page as a tree, with their text in page order."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements that start a block of text of their own; all others stand within a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td"
    " tfoot th thead tr ul".split()
)
#: Elements whose text never shows on a page or belongs to a control.
HIDDEN = "head|script|style|noscript|template|svg|iframe|object|select|textarea|button|title"
#: Open elements that another one ends by starting.
_CELLS, _TERMS = ("td", "th"), ("dt", "dd")
_ENDS = {"li": ("li",), "dt": _TERMS, "dd": _TERMS, "td": _CELLS, "th": _CELLS, "tr": (*_CELLS, "tr")}

#: Attributes of a tag: a value in quotes may hold ">". Nothing is tried twice, so odd tags cost no more than others.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
#: A tag that is cut off ends with the page.
_END = r"(?:>|\Z)"
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b{_ATTRIBUTES}{_END}.*?(?:</\1\s*+>|(?=<body\b)|\Z)|<[!?][^>]*+{_END}"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES}){_END}",
    re.IGNORECASE | re.DOTALL,
)


@dataclass(slots=True)
class Block:
    """A block element: its place in the tree, its attributes and how much text it holds."""

    tag: str
    parent: int
    attributes: str = ""
    chars: int = 0
    link_chars: int = 0
    texts: list[str] = field(default_factory=list)


def parse_page(page: str | None) -> tuple[list[Block], list[tuple[int, str]]]:
    """The blocks of a page, parents first, and its stretches of text with the number of their block.

    White space within a stretch is one space; stretches without text are left
    out. Open elements end where HTML ends them, at the latest with the page.
    """
    blocks, stretches = [Block("page", -1)], []
    at, in_link, waiting, position = 0, False, [], 0

    def flush() -> None:
        if waiting:
            text = " ".join(html.unescape("".join(waiting)).split())
            waiting.clear()
            if text:
                stretches.append((at, text))
                blocks[at].texts.append(text)
                blocks[at].chars += len(text)

    page = page or ""
    for token in _TOKENS.finditer(page):
        text = page[position : token.start()]
        position = token.end()
        if text:
            waiting.append(text)
            if in_link:
                blocks[at].link_chars += len(text)
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            waiting.append(" ")
        elif tag in BLOCKS:
            flush()
            if token[2]:
                up = at
                while up > 0 and blocks[up].tag != tag:
                    up = blocks[up].parent
                at = blocks[up].parent if up > 0 else at
            else:
                if blocks[at].tag == "p" or blocks[at].tag in _ENDS.get(tag, ()):
                    at = blocks[at].parent
                    if blocks[at].tag in _ENDS.get(tag, ()):
                        at = blocks[at].parent
                blocks.append(Block(tag, at, token[4]))
                at = len(blocks) - 1 if tag != "hr" else at
    waiting.append(page[position:])
    flush()
    return blocks, stretches
