"""Distributed ranking and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemline.session import shared_root


def rank_desc(df: DataFrame, value: str, out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = 1 + the number of rows with a strictly greater ``value``.

    Rows with a NULL value get a NULL rank. A plain ``rank()`` window with no
    partition key moves every row into one task. Instead rows are
    range-partitioned by value, descending with NULLs last, so equal values
    share a partition, and ranked within each partition. Each rank is then
    shifted by the row count of all partitions that hold greater values; only
    one count per partition meets in one task. The partitioned rows are
    checkpointed once, so the input is computed a single time.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    order = F.col(value).desc_nulls_last()
    ranged = df.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id())
    local = F.when(F.col(value).isNotNull(), F.rank().over(Window.partitionBy("_part").orderBy(order)))
    ranked = ranged.withColumn("_local", local).checkpoint(eager=True)
    sizes = ranked.groupBy("_part").agg(F.count(value).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = ranked.join(F.broadcast(offsets), "_part")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")


def top_k(df: DataFrame, k: int, order: list[Column], out: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their position 1..k.

    ``orderBy().limit()`` plans as a per-task top-k merged once, so only
    ``k`` rows per task travel; the numbering then runs over ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))
