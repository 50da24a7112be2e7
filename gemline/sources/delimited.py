"""Delimited feed parsing: tab-separated without quoting, CSV with quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.functions.text import clean_string, is_blank
from gemline.operators.spread import spread
from gemline.schemas import FEED_FIELDS


def _data_lines(lines: DataFrame, value: str, header_lines: int) -> DataFrame:
    """Drops each file's header lines and blank lines."""
    return spread(lines.filter((F.col("line_no") > header_lines) & ~is_blank(value)))


def read_tsv(
    lines: DataFrame,
    names: list[str] = FEED_FIELDS,
    value: str = "value",
    header_lines: int = 1,
    keep: tuple[str, ...] = ("file_path", "line_no"),
) -> DataFrame:
    """Splits lines on tabs and maps fields by position to ``names``.

    No quoting applies. A missing trailing field is NULL and extra fields are
    ignored. Each field is cleaned.
    """
    parts = F.split(F.col(value), "\t", -1)
    fields = [clean_string(F.get(parts, i)).alias(n) for i, n in enumerate(names)]
    return _data_lines(lines, value, header_lines).select(*fields, *keep)


def read_csv(
    lines: DataFrame,
    names: list[str] = FEED_FIELDS,
    value: str = "value",
    header_lines: int = 1,
    sep: str = ",",
    keep: tuple[str, ...] = ("file_path", "line_no"),
) -> DataFrame:
    """Parses lines as CSV with double-quote quoting and maps fields by position.

    A quoted field may hold the separator; two quotes inside it stand for one.
    Columns are renamed by position, so header names in another style (such
    as camelCase) need no mapping. Uses Spark's CSV parser through
    ``from_csv``; missing trailing fields are NULL, extra fields are dropped.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    parsed = F.from_csv(F.col(value), schema, {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    fields = [clean_string(parsed[n]).alias(n) for n in names]
    return _data_lines(lines, value, header_lines).select(*fields, *keep)
