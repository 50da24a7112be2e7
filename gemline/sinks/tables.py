"""Managed tables and views."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Creates the database if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def save_table(
    df: DataFrame,
    database: str,
    name: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    rebalance: bool = True,
) -> str:
    """Creates or replaces the managed table ``database.name``.

    With ``partition_by``, rows are first rebalanced on the partition
    columns, so each partition is written by few tasks into few files
    instead of every task writing a small file into every partition.
    """
    full = f"`{database}`.`{name}`"
    out = df
    writer_cols = partition_by or []
    if writer_cols and rebalance:
        out = df.hint("rebalance", *writer_cols)
    writer = out.write.format(fmt).mode("overwrite")
    if writer_cols:
        writer = writer.partitionBy(*writer_cols)
    writer.saveAsTable(f"{database}.{name}")
    return full


def save_bucketed_table(
    df: DataFrame, database: str, name: str, key: str, buckets: int, fmt: str = "parquet"
) -> str:
    """Creates or replaces ``database.name`` hash-bucketed and sorted by ``key``.

    Two tables bucketed the same way on the same key join without a shuffle
    and without a sort: each task reads one bucket of each side. Rows are dealt
    out by bucket first, so each bucket is one file.
    """
    df.repartition(buckets, key).write.format(fmt).mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(f"{database}.{name}")
    return f"`{database}`.`{name}`"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes ``df`` to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@contextmanager
def cached_view(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Publishes ``df`` as view ``name`` and caches it for all that read it inside the block.

    The view stays afterwards, its memory is given back.
    """
    catalog = df.sparkSession.catalog
    view = publish_view(df, name)
    catalog.cacheTable(name)
    try:
        yield view
    finally:
        catalog.uncacheTable(name)
