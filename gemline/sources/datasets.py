"""Stored datasets and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Partition columns that record how rows were loaded; readers drop them.
LOAD_COLUMNS = ("load_id",)


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a stored dataset by path."""
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Reads a table or view by name, without load bookkeeping columns."""
    df = spark.read.table(name)
    return df.drop(*[c for c in LOAD_COLUMNS if c in df.columns])
