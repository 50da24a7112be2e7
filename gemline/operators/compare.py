"""Multiset comparison of two results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff(actual: DataFrame, expected: DataFrame, side: str = "side") -> DataFrame:
    """Rows that differ between two frames, compared as multisets of rows.

    One output row per surplus copy, tagged 'only_actual' or 'only_expected'.
    NULL equals NULL. Equal inputs give no rows.
    """
    cols = actual.columns
    expected = expected.select(*cols)
    left = actual.exceptAll(expected).withColumn(side, F.lit("only_actual"))
    right = expected.exceptAll(actual).withColumn(side, F.lit("only_expected"))
    return left.unionByName(right).select(side, *cols)
