"""Spreading small inputs over all cores before CPU-heavy parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartitions ``df`` when it has fewer partitions than cores.

    A landing file stored as one Parquet row group is read by one task, so
    parsing it would use one core. Large inputs already arrive in many splits
    and are returned unchanged, so no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
