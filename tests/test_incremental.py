"""Incremental feed loading over a growing landing, with a stop in between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gemline.plans import feeds, incremental
from gemline.sinks.datasets import SchemaMismatch
from gemline.sources.landing import Landing

LINEAGE_TIME = "ingested_at"


def _content(df):
    return sorted(tuple(r) for r in df.drop(LINEAGE_TIME).collect())


def test_growing_landing_loads_each_file_once(spark, sf_small, tmp_path):
    lines = Landing(spark, sf_small).feed_lines()
    dataset, log = str(tmp_path / "raw"), str(tmp_path / "log")
    first = lines.filter(F.col("file_path").contains("/2017.txt/"))
    incremental.load_new_files(first, dataset, log)
    grown = lines.filter(~F.col("file_path").contains("/2019.csv/"))
    incremental.load_new_files(grown, dataset, log)
    entries = incremental.load_new_files(lines, dataset, log)
    again = incremental.load_new_files(lines, dataset, log)
    assert entries.count() == again.count() == lines.select("file_path").distinct().count()
    assert entries.groupBy("ingest_file_name").count().filter("count > 1").count() == 0
    loaded = incremental.read_loaded(spark, dataset)
    full = feeds.ingest_batch_feeds(lines, str(tmp_path / "full"))
    assert _content(loaded) == _content(full)
    per_file = {r["ingest_file_name"]: r["rows"] for r in entries.collect()}
    scanned = {
        r["ingest_file_name"]: r["count"]
        for scan in feeds.FEED_SCANS
        for r in scan(lines).groupBy("ingest_file_name").count().collect()
    }
    assert per_file == scanned


def test_stop_before_the_log_is_written_loses_and_doubles_nothing(spark, sf_small, tmp_path):
    lines = Landing(spark, sf_small).feed_lines()
    dataset, log = str(tmp_path / "raw"), str(tmp_path / "log")
    incremental.load_new_files(lines, dataset, log)
    # A run that stored rows but stopped before logging: remove the log only.
    stopped_log = str(tmp_path / "log_lost")
    incremental.load_new_files(lines, dataset, stopped_log)
    full = feeds.ingest_batch_feeds(lines, str(tmp_path / "full"))
    assert _content(incremental.read_loaded(spark, dataset)) == _content(full)


def test_file_with_other_columns_is_refused(spark, sf_small, tmp_path):
    lines = Landing(spark, sf_small).feed_lines()
    dataset, log = str(tmp_path / "raw"), str(tmp_path / "log")
    incremental.load_new_files(lines.filter(F.col("file_path").contains("/2017.txt/")), dataset, log)
    spark.read.parquet(dataset).withColumn("extra", F.lit(1)).write.mode("overwrite").parquet(str(tmp_path / "other"))
    with pytest.raises(SchemaMismatch):
        incremental.load_new_files(lines, str(tmp_path / "other"), str(tmp_path / "log2"))


def test_lines_of_a_large_file_are_not_gathered_in_one_task(spark):
    lines = spark.range(100).selectExpr("concat('raw/orders/batch/2017.txt/part-', id % 2) as file_path", "id as line_no", "'made up' as value")
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = incremental.new_files(lines, spark.createDataFrame([], incremental.LOG_SCHEMA))
        plan = lines.join(new, "file_path", "left_semi")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
