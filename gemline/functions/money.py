"""Money arithmetic, kept in decimal so sums are exact and reproducible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def catalogue_price(col: Column | str) -> Column:
    """A double catalogue price rounded half up to cents, decimal(10,2)."""
    return _c(col).try_cast("decimal(10,2)")


def line_amount(price: Column | str, quantity: Column | str) -> Column:
    """Sold price times quantity as decimal(18,2); NULL if either is NULL."""
    return (_c(price) * _c(quantity)).try_cast(AMOUNT)


def line_profit(sold: Column | str, price: Column | str, quantity: Column | str) -> Column:
    """(sold price - catalogue price) * quantity, exact, as decimal(18,2).

    ``price`` must already be decimal; see :func:`catalogue_price`.
    """
    return ((_c(sold) - _c(price)) * _c(quantity)).try_cast(AMOUNT)


def sum_amount(col: Column | str) -> Column:
    """Sum of a decimal(18,2) column, kept as decimal(18,2)."""
    return F.sum(_c(col)).try_cast(AMOUNT)
