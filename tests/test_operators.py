"""Generic operators against brute-force answers and planted defects."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from gemline.operators.compare import diff
from gemline.operators.dedup import dedup
from gemline.operators.ranking import rank_desc, top_k
from gemline.sinks.datasets import SchemaMismatch, append_dataset, write_dataset


def test_rank_desc_matches_brute_force_with_ties_and_nulls(spark):
    rnd = random.Random(7)
    values = [rnd.choice([None, *range(40)]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["rank"] for r in rank_desc(df, "v", partitions=7).collect()}
    for i, v in enumerate(values):
        expected = None if v is None else 1 + sum(1 for w in values if w is not None and w > v)
        assert got[i] == expected


def test_rank_desc_agrees_with_window_rank(spark):
    df = spark.range(300).select(F.col("id"), (F.col("id") % 17).alias("v"))
    window = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc())))
    ours = rank_desc(df, "v", partitions=5)
    assert ours.join(window, ["id", "v"]).filter(F.col("rank") != F.col("r")).count() == 0


def test_top_k_orders_and_numbers(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", None), ("e", 1)], "k string, v int")
    rows = top_k(df, 3, [F.col("v").desc_nulls_last(), F.col("k")]).collect()
    assert [(r["rank"], r["k"]) for r in rows] == [(1, "b"), (2, "c"), (3, "a")]


def test_dedup_keeps_one_real_lineage_pair(spark):
    df = spark.createDataFrame(
        [("x", None, "f2", 2), ("x", None, "f1", 9), ("x", None, "f1", 3), ("y", 1, "f3", 1)],
        "a string, b int, ingest_file_name string, ingested_at int",
    )
    out = {(r["a"], r["b"]): (r["ingest_file_name"], r["ingested_at"]) for r in dedup(df, ["ingest_file_name", "ingested_at"]).collect()}
    assert out == {("x", None): ("f1", 3), ("y", 1): ("f3", 1)}


def test_diff_is_a_multiset_difference(spark):
    a = spark.createDataFrame([("NY", 2), ("NY", 2), (None, 1)], "s string, n int")
    b = spark.createDataFrame([("NY", 2), (None, 1), ("CA", 4)], "s string, n int")
    rows = sorted((r["side"], r["s"], r["n"]) for r in diff(a, b).collect())
    assert rows == [("only_actual", "NY", 2), ("only_expected", "CA", 4)]
    assert diff(a, a).count() == 0


def test_append_refuses_mismatched_columns(spark, tmp_path):
    path = str(tmp_path / "ds")
    base = spark.createDataFrame([("a", 1)], "k string, n int")
    write_dataset(base, path)
    append_dataset(spark.createDataFrame([(2, "b")], "n int, k string"), path)
    for bad in (
        spark.createDataFrame([("c",)], "k string"),
        spark.createDataFrame([("c", 1, 2)], "k string, n int, extra int"),
        spark.createDataFrame([("c", 1.7)], "k string, n double"),
    ):
        with pytest.raises(SchemaMismatch):
            append_dataset(bad, path)
    rows = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert rows == [("a", 1), ("b", 2)]


def test_skew_split_join_equals_plain_join_with_a_hot_key(spark):
    from gemline.operators.joins import hot_keys, join_dimension, skew_split_join

    rnd = random.Random(3)
    fact_rows = [(("hot" if rnd.random() < 0.34 else f"k{rnd.randrange(50)}") if rnd.random() > 0.02 else None, i) for i in range(3000)]
    fact = spark.createDataFrame(fact_rows, "k string, i int")
    dim = spark.createDataFrame([("hot", "H"), ("hot", "H2")] + [(f"k{j}", f"v{j}") for j in range(0, 50, 2)], "k string, v string")
    assert "hot" in hot_keys(fact, "k", 0.2)
    for how in ("inner", "left"):
        expected = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=repr)
        got = sorted(map(tuple, skew_split_join(fact, dim, "k", how, share=0.2).collect()), key=repr)
        assert got == expected
    forced = sorted(map(tuple, join_dimension(fact, dim, "k", limit=1).collect()), key=repr)
    assert forced == sorted(map(tuple, fact.join(dim, "k").collect()), key=repr)
