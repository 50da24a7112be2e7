"""Main text of web pages by a tree-structured graphical model over the DOM.

Each block element is kept or left out. Its own features pull it one way, and a
potential ties it to its parent, so that what stands in a menu goes with the
menu. Sum-product messages, up the tree and down again, give every block its
exact chance of being kept. Features and potentials are learned from labelled
pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.llm.labelled_pages import labelled_pages
from gemline.llm.page_tree import Block, parse_page

#: Beginnings of words in classes, ids and roles that tell what a block is for.
HINTS = (
    "ad ads advert article banner body bottom breadcrumb comment content cookie copyright disqus entry foot form head"
    " legal login main masthead menu modal nav newsletter notice pagination popup post promo related reply search share"
    " sidebar side signup social sponsor story subscribe tags text toolbar top widget"
).split()
#: Steps of the training and how far each goes.
STEPS, RATE = 80, 0.3
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_KNOWN = {hint: f"is {hint}" for hint in HINTS}


def _features(blocks: list[Block]) -> list[list[str]]:
    """Names of the features that each block has."""
    chars, links = [b.chars for b in blocks], [b.link_chars for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        chars[blocks[i].parent] += chars[i]
        links[blocks[i].parent] += links[i]
    rows = []
    for i, block in enumerate(blocks):
        names = _NAMES.findall(block.attributes) if "=" in block.attributes else []
        row = [
            "any",
            f"{'named' if names else 'plain'} {block.tag}",
            f"links {min(3, 4 * links[i] // max(1, chars[i]))}",
            f"size {min(4, chars[i].bit_length() // 2)}",
        ]
        for value in names:
            for word in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", "".join(value)).lower()):
                hint = _KNOWN.get(word) or next((_KNOWN[h] for h in HINTS if len(h) > 3 and word.startswith(h)), None)
                if hint:
                    row.append(hint)
        if block.texts and ("©" in block.texts[0] or block.texts[0][:9].lower() == "copyright"):
            row.append("copyright")
        rows.append(row)
    return rows


def _chances(odds: list[float], parents: list[int], potentials: list[list[float]]) -> list[float]:
    """Marginal chances in trees whose nodes come after their parents, by sum-product messages.

    ``odds`` are those of each node by itself and are used up; roots have the parent -1.
    """
    (both_out, only_child), (only_parent, both_in) = potentials
    upward = [1.0] * len(odds)
    for i in range(len(odds) - 1, -1, -1):
        if parents[i] >= 0:
            upward[i] = (only_parent + both_in * odds[i]) / (both_out + only_child * odds[i])
            odds[parents[i]] = max(1e-60, min(1e60, odds[parents[i]] * upward[i]))
    for i, parent in enumerate(parents):
        if parent >= 0:
            rest = odds[parent] / upward[i]
            odds[i] = max(1e-60, min(1e60, odds[i] * (only_child + both_in * rest) / (both_out + only_parent * rest)))
    return [o / (1 + o) for o in odds]


class PageModel:
    """Weights of features, and potentials of a parent and a child, each kept (1) or left out (0)."""

    def __init__(self, pages: Iterable[str], penalty: float = 2e-4) -> None:
        rows, kept, parents = [], [], []
        for page in pages:
            blocks, _ = parse_page(page)
            first = len(kept)
            for block in blocks:
                parents.append(first + block.parent if block.parent >= 0 else -1)
                above = kept[parents[-1]] if block.parent >= 0 else 1
                kept.append(int(above and "data-other" not in block.attributes))
            rows.extend(_features(blocks))
        y, parents = np.array(kept), np.array(parents)
        child = np.flatnonzero(parents >= 0)
        pairs = np.full((2, 2), 0.5)
        np.add.at(pairs, (y[parents[child]], y[child]), 1)
        self.potentials = (pairs / pairs.sum(1, keepdims=True)).tolist()

        names = sorted({name for row in rows for name in row})
        column = {name: k for k, name in enumerate(names)}
        x = np.zeros((len(rows), len(names)))
        for k, row in enumerate(rows):
            x[k, [column[name] for name in row]] = 1
        # Maximum likelihood: features must be as frequent among kept blocks as the model expects.
        weights, above = np.zeros(len(names)), parents.tolist()
        scale = np.linalg.inv(x.T @ x / (4 * len(x)) + penalty * np.eye(len(names)))
        for _ in range(STEPS):
            odds = np.exp(np.clip(x @ weights, -30, 30)).tolist()
            expected = np.array(_chances(odds, above, self.potentials))
            weights += RATE * scale @ (x.T @ (y - expected) / len(x) - penalty * weights)
        self.weights = dict(zip(names, weights.tolist(), strict=True))

    def chances(self, blocks: list[Block]) -> list[float]:
        """Marginal chance of each block to be kept."""
        weight = self.weights.get
        pulls = [sum([weight(name, 0.0) for name in row]) for row in _features(blocks)]
        odds = [math.exp(max(-30.0, min(30.0, pull))) for pull in pulls]
        return _chances(odds, [block.parent for block in blocks], self.potentials)

    def main_text(self, page: str | None) -> str:
        """Kept stretches of text, one on each line."""
        blocks, stretches = parse_page(page)
        chances = self.chances(blocks)
        return "\n".join(text for block, text in stretches if chances[block] >= 0.5)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text", model: PageModel | None = None) -> DataFrame:
    """Adds the main text of every page and its length ``n_chars`` in code points.

    The text is the article without menus, headers, footers, sidebars,
    notices, adverts, forms and comments; each block is a line. A null or
    empty page, and one without such text, has an empty text. Columns of the
    input with these names are replaced; repeated rows stay.
    """
    known = model or PageModel(labelled_pages())

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([known.main_text(page) for page in batch], dtype=object)

    return pages.withColumn(text, F.pandas_udf(extract, "string")(F.col(f"`{html}`"))).withColumn(
        "n_chars", F.length(F.col(f"`{text}`")).cast("long")
    )
