"""Fixed-width feed parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.functions.text import clean_string, is_blank
from gemline.operators.spread import spread
from gemline.schemas import FIXED_WIDTH_LAYOUT, fixed_width_positions


def read_fixed_width(
    lines: DataFrame,
    layout: list[tuple[str, int]] = FIXED_WIDTH_LAYOUT,
    value: str = "value",
    keep: tuple[str, ...] = ("file_path", "line_no"),
) -> DataFrame:
    """Slices each non-blank line into named fields and cleans them.

    ``layout`` lists ``(name, width)`` in line order; positions count
    characters from 1. Past the end of a short line a field is '' and so NULL
    after cleaning. One ``select`` of ``substring`` calls, so the whole parse
    stays inside one code-generated stage and unused fields are pruned.
    """
    positions = fixed_width_positions(layout)
    fields = [
        clean_string(F.substring(F.col(value), start, width)).alias(name)
        for name, (start, width) in positions.items()
    ]
    return spread(lines.filter(~is_blank(value))).select(*fields, *keep)
