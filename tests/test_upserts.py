"""Streamed appends reach all their tables once; upserts show the newest file of each order."""

from __future__ import annotations

import json
from datetime import datetime
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from gemline.plans.catalog import with_problem
from gemline.sinks.tables import ensure_database
from gemline.streaming.sink import TableAppender, create_load_table

ROWS = "order_id string, product_id string, ingest_file_name string"
FILES = "orderId string, file_path string, arrived_at timestamp, products array<string>"


def _lines(files):
    return files.select(
        F.col("orderId").alias("order_id"), F.explode("products").alias("product_id"), F.col("file_path").alias("ingest_file_name")
    )


@pytest.fixture
def checkpoint(tmp_path):
    (tmp_path / "metadata").write_text(json.dumps({"id": "a-query"}))
    return str(tmp_path)


def _expected(*lines, without=("o1",)):
    kept = [(f"o{n}" if n else None, "old") for n in range(41) if f"o{n}" not in without]
    return sorted([*kept, *lines], key=str)


def test_a_stop_between_two_tables_leaves_every_row_in_both_once(spark, checkpoint):
    ensure_database(spark, "upserts")
    first, second = (f"upserts.{name}_{checkpoint.rsplit('/', 1)[1].strip('_')}" for name in ("first", "second"))
    for table in (first, second):
        create_load_table(spark, table, "id long")

    def stops(_rows):
        raise RuntimeError("stopped")

    batches = [spark.range(3), spark.range(3, 5)]
    TableAppender({first: lambda rows: rows, second: lambda rows: rows}, checkpoint)(batches[0], 0)
    with pytest.raises(RuntimeError):
        TableAppender({first: lambda rows: rows, second: stops}, checkpoint)(batches[1], 1)
    TableAppender({first: lambda rows: rows, second: lambda rows: rows}, checkpoint)(batches[1], 1)
    for table in (first, second):
        assert sorted(r["id"] for r in spark.table(table).collect()) == list(range(5))


def test_tables_without_an_order_are_written_at_once(spark, checkpoint):
    ensure_database(spark, "upserts")
    tables = [f"upserts.{name}_{checkpoint.rsplit('/', 1)[1].strip('_')}" for name in ("left", "right")]
    for table in tables:
        create_load_table(spark, table, "id long")
    both = Barrier(2)

    def rows(batch):
        both.wait(timeout=60)
        return batch

    TableAppender(dict.fromkeys(tables, rows), checkpoint, at_once=True)(spark.range(3), 0)
    for table in tables:
        assert sorted(r["id"] for r in spark.table(table).collect()) == [0, 1, 2]


def test_first_problem_of_an_order_file(spark):
    # Made-up orders, each with one fault more than the next.
    good = {"orderId": "o", "submittedAt": "2020-01-02T03:04:05Z", "customerID": "c", "salesRepId": "r", "shippingAddress": {}}
    bodies = {
        "{": "invalid_json",
        "[]": "invalid_json",
        json.dumps({**good, "orderId": None}): "no_order_id",
        json.dumps({**good, "submittedAt": "soon"}): "bad_submitted_at",
        json.dumps({**good, "salesRepId": None}): "missing_field",
        json.dumps(good): "no_products",
        json.dumps({**good, "products": []}): "no_products",
        json.dumps({**good, "products": ["odd", {"productId": "p"}]}): None,
    }
    found = with_problem(spark.createDataFrame([(body,) for body in bodies], "body string")).collect()
    assert {r["body"]: r["reason"] for r in found} == bodies
