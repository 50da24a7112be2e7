"""String cleaning shared by every raw feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values that mean "missing" once spaces are trimmed. Matching is exact and
# case-sensitive, so the surname 'Null' survives.
NULL_TOKENS: tuple[str, ...] = ("", "null")


def clean_string(col: Column | str, null_tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Trims spaces (U+0020 only) at both ends; null tokens become NULL.

    Tabs, inner spaces and non-ASCII letters are left as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    tokens = list(null_tokens)
    if not tokens:
        return trimmed
    return F.when(~trimmed.isin(*tokens), trimmed)


def clean_strings(df: DataFrame, cols: Iterable[str], null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Applies :func:`clean_string` to the named columns in one projection."""
    tokens = tuple(null_tokens)
    return df.withColumns({c: clean_string(c, tokens) for c in cols})


def is_blank(col: Column | str) -> Column:
    """True for an empty line or one of spaces only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c) == ""


def folder_of(path: Column | str) -> Column:
    """The path up to, not including, its last '/'; '' when there is none."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)
