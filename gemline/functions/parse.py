"""Strict text-to-type conversions.

ANSI mode makes a plain cast throw on bad text, and a lenient cast accepts
forms the feeds do not allow ('3.0' as a quantity, a bare date as a time).
Each function here first checks the text's shape with a regular expression
and then uses ``try_cast``, so a bad value becomes NULL and can be reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
FIVE_DIGITS = r"^[0-9]{5}\z"
# Date, 'T' or a space, time, optional fraction, optional 'Z' or UTC offset.
ISO_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, the timestamp range.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_integer_text(col: Column | str) -> Column:
    return _c(col).rlike(INTEGER_TEXT)


def is_decimal_text(col: Column | str) -> Column:
    return _c(col).rlike(DECIMAL_TEXT)


def to_int(col: Column | str) -> Column:
    """Integer text as int; NULL for anything else or out of int range."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def to_long(col: Column | str) -> Column:
    """Integer text as bigint; NULL for anything else or out of range."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def to_cents(col: Column | str, precision: int = 10) -> Column:
    """Decimal text rounded half up to cents as decimal(precision, 2).

    NULL when the text is not a plain decimal number or the rounded value does
    not fit. Signs are kept.
    """
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},2)"))


def has_separator(col: Column | str, sep: str = "-") -> Column:
    """True when the text contains ``sep``; NULL counts as false."""
    return F.coalesce(_c(col).contains(sep), F.lit(False))


def digits_to_long(col: Column | str, sep: str = "-") -> Column:
    """Removes ``sep`` and reads the rest as bigint (NULL if not an integer)."""
    return to_long(F.translate(_c(col), sep, ""))


def from_epoch(col: Column | str) -> Column:
    """Epoch-seconds text as a timestamp; NULL if not an integer in range."""
    seconds = to_long(col)
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )


def epoch_year(col: Column | str) -> Column:
    """UTC year of an epoch-seconds text, NULL when unreadable."""
    return F.year(from_epoch(col))


def parse_iso_timestamp(col: Column | str) -> Column:
    """ISO-8601 text as a timestamp; a zone-less time is read as UTC.

    Assumes the session time zone is UTC, which the jobs set.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_TIMESTAMP_TEXT), c.try_cast("timestamp"))


def month_key(col: Column | str) -> Column:
    """A timestamp as 'yyyy-MM' in the session time zone; NULL stays NULL."""
    return F.date_format(_c(col), "yyyy-MM")
