"""Physical plans: pruning, pushdown, one scan per rule set, no Python per row."""

from __future__ import annotations

import re

import pytest

from gemline import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_by_state_reads_one_column(spark, sf_small):
    text = plan(jobs.orders_by_state(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all(s == "struct<shipping_address_state:string>" for s in schemas)


def test_join_keys_are_pushed_to_the_scan(spark, sf_small):
    text = plan(jobs.monthly_sales_by_state(spark, sf_small))
    assert "PushedFilters: [IsNotNull(order_id)]" in text


def test_raw_rules_run_in_one_scan(spark, sf_small):
    text = plan(jobs.validate_batched_orders(spark, sf_small))
    assert len(re.findall(r"FileScan parquet", text)) == 1


def test_star_broadcasts_both_dimensions(spark, sf_small):
    text = plan(jobs.build_sales_star(spark, sf_small))
    assert text.count("BroadcastHashJoin") >= 2
    assert text.count("SortMergeJoin") <= 1


@pytest.mark.parametrize(
    "name",
    ["scan_fixed_width", "scan_csv", "scan_xml", "scan_json", "rep_leaderboard", "line_profit", "reject_bad_feed_rows",
     "approx_sale_price_quantiles", "sales_rep_history", "orphan_line_items"],
)
def test_no_python_evaluation(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_current_facts_join_without_a_shuffle_when_too_big_to_broadcast(spark, sf_small):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = plan(jobs.monthly_sales_by_state(spark, sf_small))
        star = plan(jobs.line_profit(spark, sf_small))
    finally:
        spark.conf.set(key, before)
    for t in (text, star):
        assert "SortMergeJoin" in t
        assert "hashpartitioning(order_id" not in t
