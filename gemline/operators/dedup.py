"""Deduplication that ignores lineage columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup(df: DataFrame, ignore: Iterable[str]) -> DataFrame:
    """One row per distinct combination of all columns except ``ignore``.

    NULL equals NULL, as in ``GROUP BY``. The ignored columns are taken
    together from one real input row of the group, the smallest by their
    order, so the result is deterministic. The aggregate combines map-side
    before the shuffle, so a key that holds many rows sends one row per task.
    """
    ignored = list(ignore)
    rest = [c for c in df.columns if c not in ignored]
    if not ignored:
        return df.distinct()
    picked = F.min(F.struct(*[F.col(c) for c in ignored])).alias("_kept")
    return df.groupBy(*rest).agg(picked).select(*rest, *[F.col(f"_kept.{c}").alias(c) for c in ignored]).select(
        *df.columns
    )
