"""Loaded and built tables, whose rows carry a load time, checked without it."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from gemline import jobs
from gemline.plans.expected_sql import TABLES
from gemline.plans.warehouse import Warehouse
from gemline.schemas import FEED_FIELDS
from tests.compare import diff_counts, duck

RAW = f"WITH {TABLES}\nSELECT {', '.join(FEED_FIELDS)}, ingest_file_name FROM raw"
ORDERS = f"WITH {TABLES}\nSELECT * FROM batch_orders"
ITEMS = f"WITH {TABLES}\nSELECT order_id, product_id, product_quantity, product_sold_price FROM batch_items"
REPS = f"WITH {TABLES}\nSELECT * FROM reps"


def _same(df, sql, landing):
    cur = duck(landing).execute(sql)
    cols = [d[0] for d in cur.description]
    problems = diff_counts(df.select(*cols).collect(), cur.fetchall())
    assert not problems, problems


def test_raw_dataset_content_and_single_load_time(spark, sf_medium):
    raw = jobs.ingest_batch_feeds(spark, sf_medium)
    _same(raw, RAW, sf_medium)
    assert raw.select("ingested_at").distinct().count() == 1
    first = raw.count()
    assert jobs.ingest_batch_feeds(spark, sf_medium).count() == first


def test_built_tables_content(spark, sf_medium):
    orders = jobs.build_orders(spark, sf_medium)
    _same(orders, ORDERS, sf_medium)
    _same(jobs.build_line_items(spark, sf_medium), ITEMS, sf_medium)
    reps = jobs.build_sales_reps(spark, sf_medium)
    _same(reps, REPS, sf_medium)
    raw = jobs.ingest_batch_feeds(spark, sf_medium).select("ingest_file_name").distinct()
    files = {r[0] for r in raw.collect()}
    assert {r[0] for r in orders.select("ingest_file_name").distinct().collect()} <= files


def test_scan_json_against_python_parsing(spark, sf_medium):
    events = duck(sf_medium).execute("SELECT file_path, any_value(body) FROM order_events GROUP BY 1").fetchall()
    expected = {}
    for path, body in events:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue

        def text(v):
            return v if isinstance(v, str) else None

        products = doc.get("products")
        if isinstance(products, list):
            products = tuple(
                (
                    text(p.get("productId")),
                    p.get("quantity") if isinstance(p.get("quantity"), int) and not isinstance(p.get("quantity"), bool) else None,
                    float(p["soldPrice"]) if isinstance(p.get("soldPrice"), (int, float)) and not isinstance(p.get("soldPrice"), bool) else None,
                )
                for p in products
            )
        else:
            products = None
        ship = doc.get("shippingAddress")
        ship = None if not isinstance(ship, dict) else tuple(text(ship.get(k)) for k in ("address", "attention", "city", "state", "zip"))
        expected[path] = (text(doc.get("customerID")), text(doc.get("orderId")), text(doc.get("salesRepId")), text(doc.get("submittedAt")), products, ship)
    got = {}
    for r in jobs.scan_json(spark, sf_medium).collect():
        products = None if r["products"] is None else tuple((p["productId"], p["quantity"], p["soldPrice"]) for p in r["products"])
        ship = None if r["shippingAddress"] is None else tuple(r["shippingAddress"])
        got[r["file_path"]] = (r["customerID"], r["orderId"], r["salesRepId"], r["submittedAt"], products, ship)
    assert got == expected


def test_check_ingest_date_passes_for_one_load(spark, sf_small):
    row = jobs.check_ingest_date(spark, sf_small).first()
    assert row["status"] == "passed" and row["expected"] == row["observed"] > 0


def test_rebuild_reports_every_table_and_keeps_counts(spark, sf_small):
    first = {r["table_name"]: r["rows"] for r in jobs.rebuild_all_tables(spark, sf_small).collect()}
    second = {r["table_name"]: r["rows"] for r in jobs.rebuild_all_tables(spark, sf_small).collect()}
    assert first == second
    assert set(first) == {"batched_orders", "sales_reps", "orders", "line_items", "products", "product_line_items"}
    assert first["batched_orders"] == jobs.scan_fixed_width(spark, sf_small).count() + jobs.scan_tsv(
        spark, sf_small
    ).count() + jobs.scan_csv(spark, sf_small).count()


def test_append_report_refuses_the_mismatched_feed(spark, sf_small):
    rows = {r["attempt"]: (r["accepted"], r["rows_after"]) for r in jobs.append_dataset_report(spark, sf_small).collect()}
    assert rows["2018"][0] is True and rows["2019_int_quantity"] == (False, rows["2018"][1])


def test_quality_report_overall_row(spark, sf_small):
    report = jobs.quality_report(spark, sf_small)
    overall = report.filter(F.col("check") == "all_passed").first()
    failing = report.filter((F.col("check") != "all_passed") & (F.col("status") != "passed")).count()
    assert overall["observed"] == failing
    assert overall["status"] == ("passed" if failing == 0 else "failed")


def test_a_question_about_line_items_does_not_build_orders(spark, sf_small):
    wh = Warehouse(spark, sf_small, database="only_line_items")
    assert wh.line_items_after_stream().count() == wh.line_items().count() + wh.streamed_line_items().count()
    assert not spark.catalog.tableExists("only_line_items.orders")
    assert wh.orders_after_stream().count() == wh.orders().count() + wh.streamed_orders().count()
