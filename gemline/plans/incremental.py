"""Incremental loading of feed files into the raw dataset.

A load log records every file loaded and its row count. Each run loads only
the feed files that are not in the log. Rows of each file go to a partition
of their own, written with dynamic partition overwrite, and the log is
appended only after the rows are stored: a run stopped in between loads the
file again on the next run and overwrites its partition, so nothing is lost
or doubled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.operators.joins import small_side
from gemline.plans.feeds import FEED_SCANS, batch_feed_lines, load_time, with_lineage
from gemline.schemas import BATCHED_ORDERS
from gemline.session import shared_root
from gemline.sinks.datasets import check_append, stored_schema

FILE_PARTITION = "load_file"
LOG_SCHEMA = "ingest_file_name string, rows bigint, loaded_at timestamp"


def file_key(path: F.Column) -> F.Column:
    """A short, path-safe partition value for one source file."""
    return F.substring(F.sha1(path), 1, 16)


def _log(spark: SparkSession, log_path: str) -> DataFrame:
    if stored_schema(spark, log_path) is None:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.parquet(log_path)


def new_files(feed_lines: DataFrame, log: DataFrame) -> DataFrame:
    """Paths of landed feed files that are missing from the log, marked for broadcast while they are few.

    A feed is a handful of very large files. Matching lines to them by a
    shuffle would gather all lines of a file in one task.
    """
    shared_root(feed_lines.sparkSession)
    landed = batch_feed_lines(feed_lines).select("file_path").distinct()
    logged = log.select(F.col("ingest_file_name").alias("file_path"))
    return small_side(landed.join(logged, "file_path", "left_anti").checkpoint())


def load_new_files(feed_lines: DataFrame, dataset: str, log_path: str, loaded_at: datetime | None = None) -> DataFrame:
    """Loads feed files missing from the log; returns the whole log.

    A file whose parsed columns differ from the dataset's is refused with
    :class:`~gemline.sinks.datasets.SchemaMismatch` before anything is
    written.
    """
    spark = feed_lines.sparkSession
    when = loaded_at or load_time()
    new = new_files(feed_lines, _log(spark, log_path))
    lines = feed_lines.join(new, "file_path", "left_semi")
    rows = None
    for scan in FEED_SCANS:
        part = with_lineage(scan(lines).drop("line_no"), when)
        check_append(part, BATCHED_ORDERS)
        rows = part if rows is None else rows.unionByName(part)
    target = stored_schema(spark, dataset)
    if target is not None:
        check_append(rows, spark.read.parquet(dataset).drop(FILE_PARTITION).schema)
    out = rows.withColumn(FILE_PARTITION, file_key(F.col("ingest_file_name")))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FILE_PARTITION).parquet(dataset)
    stored = spark.read.parquet(dataset).join(new.withColumnRenamed("file_path", "ingest_file_name"), "ingest_file_name", "left_semi")
    counts = stored.groupBy("ingest_file_name").agg(F.count("*").alias("rows"))
    entries = new.withColumnRenamed("file_path", "ingest_file_name").join(counts, "ingest_file_name", "left")
    entries = entries.select("ingest_file_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    entries.withColumn("loaded_at", F.lit(when).cast("timestamp")).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


def read_loaded(spark: SparkSession, dataset: str) -> DataFrame:
    """The incrementally loaded dataset without its file partition column."""
    return spark.read.parquet(dataset).drop(FILE_PARTITION)
