"""Table builds and questions on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from gemline.plans import questions, tables
from gemline.plans.catalog import catalog_price_check
from gemline.schemas import BATCHED_ORDERS, FEED_FIELDS

REP = {
    "sales_rep_id": "r" * 36,
    "sales_rep_ssn": "983-33-2766",
    "sales_rep_first_name": "Ann",
    "sales_rep_last_name": "Null",
    "sales_rep_address": "1 Main St",
    "sales_rep_city": "City",
    "sales_rep_state": "NC",
    "sales_rep_zip": "02134",
}


def _raw(spark, rows):
    """Raw rows from partial dicts; unspecified fields are NULL."""
    data = []
    for i, r in enumerate(rows):
        values = [r.get(f) for f in FEED_FIELDS]
        data.append((*values, r.get("ingest_file_name", f"raw/orders/batch/2017.txt/p{i}.txt"), None))
    return spark.createDataFrame(data, BATCHED_ORDERS)


def test_reps_split_by_ssn_form_and_merge_across_files(spark):
    plain = dict(REP, sales_rep_ssn="983332766")
    raw = _raw(spark, [REP, dict(REP, ingest_file_name="raw/orders/batch/2018.csv/x.csv"), plain, dict(REP, sales_rep_ssn=None)])
    reps = tables.build_sales_reps(raw).collect()
    assert len(reps) == 3
    flags = sorted((r["sales_rep_ssn"], r["_error_ssn_format"]) for r in reps if r["sales_rep_ssn"])
    assert flags == [(983332766, False), (983332766, True)]
    assert {r["sales_rep_zip"] for r in reps} == {2134}
    assert {r["sales_rep_last_name"] for r in reps} == {"Null"}
    hyphen = [r for r in reps if r["_error_ssn_format"] and r["sales_rep_ssn"]][0]
    assert hyphen["ingest_file_name"] == "raw/orders/batch/2017.txt/p0.txt"


def test_orders_collapse_resent_and_keep_variants(spark):
    order = {"submitted_at": "1491371609", "order_id": "o1", "shipping_address_state": "NC", "shipping_address_zip": "00501"}
    raw = _raw(spark, [order, order, dict(order, ingest_file_name="raw/orders/batch/2018.csv/x"), dict(order, shipping_address_state="CA"),
                       dict(order, submitted_at="bad")])
    rows = tables.build_orders(raw).collect()
    assert len(rows) == 3
    assert {r["submitted_yyyy_mm"] for r in rows} == {"2017-04", None}
    assert {r["shipping_address_zip"] for r in rows} == {501}


def test_line_items_keep_repeats(spark):
    line = {"order_id": "o1", "product_id": "p1", "product_quantity": "3", "product_sold_price": "10.005"}
    rows = tables.build_line_items(_raw(spark, [line, line, dict(line, product_quantity="3.0")])).collect()
    assert len(rows) == 3
    assert sorted((r["product_quantity"], r["product_sold_price"]) for r in rows if r["product_quantity"]) == [
        (3, Decimal("10.01")),
        (3, Decimal("10.01")),
    ]


def _products(spark):
    return spark.createDataFrame(
        [("p1", "green", "ring", "007", 100.0, 1.1, 0.9, 99.0, "small"), ("p2", "red", "band", "1", 50.0, 1.0, 1.0, None, "large"),
         ("p1", "green", "ring", "007", 100.0, 1.1, 0.9, 99.0, "small")],
        "product_id string, color string, model_name string, model_number string, base_price double, color_adj double, "
        "size_adj double, price double, size string",
    )


def test_products_drop_unpriced_and_join_doubles_repeated_elements(spark):
    products = tables.build_products(_products(spark))
    assert products.count() == 2
    items = spark.createDataFrame([("o1", "p1", 2, Decimal("120.00")), ("o2", "p2", 1, Decimal("60.00")), ("o3", "zz", 1, None)],
                                  "order_id string, product_id string, product_quantity int, product_sold_price decimal(10,2)")
    items = items.withColumn("ingest_file_name", F.lit("f")).withColumn("ingested_at", F.current_timestamp())
    pli = tables.product_line_items(items, products).collect()
    assert len(pli) == 2
    assert {(r["color_adj"], r["size_adj"], r["price"]) for r in pli} == {(Decimal("1.1"), Decimal("0.90"), Decimal("99.00"))}


def test_price_check_uses_exact_decimal_products(spark):
    scanned = spark.createDataFrame(
        [("a", 535.47, 1.0, 0.9, 481.92), ("b", 535.47, 1.0, 0.9, 481.95), ("c", 100.0, 1.1, 0.95, 104.5)],
        "product_id string, base_price double, color_adj double, size_adj double, price double",
    )
    rows = catalog_price_check(scanned).collect()
    assert [(r["product_id"], r["expected_price"]) for r in rows] == [("b", 481.92)]


def _star(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id string, product_id string, product_quantity int, product_sold_price decimal(10,2), color string, "
        "shipping_address_state string, _error_ssn_format boolean, sales_rep_id string, sales_rep_first_name string, "
        "sales_rep_last_name string, price double, size string",
    )


def test_price_stats_without_match_give_one_row_of_nulls(spark):
    star = _star(spark, [("o", "p", 1, Decimal("5.00"), "red", "NC", True, "r", "A", "B", 4.0, "small")])
    row = questions.sale_price_stats(star).first()
    assert row["lines"] == 0 and row["avg_price"] is None and row["min_price"] is None


def test_profit_can_be_negative_and_ranks_ties(spark):
    star = _star(
        spark,
        [("o1", "p", 2, Decimal("5.00"), "red", "NC", True, "r1", "A", "B", 6.004, "small"),
         ("o2", "p", 1, Decimal("9.00"), "red", "NC", True, "r2", "C", "D", 7.0, "small"),
         ("o3", "p", 1, Decimal("9.00"), "red", "NC", True, "r3", "E", "F", 7.0, "small"),
         ("o4", "p", None, Decimal("9.00"), "red", "NC", True, "r4", "G", "H", 7.0, "small")],
    )
    board = {r["sales_rep_id"]: (r["profit"], r["profit_rank"]) for r in questions.rep_leaderboard(star).collect()}
    assert board == {"r1": (Decimal("-2.00"), 3), "r2": (Decimal("2.00"), 1), "r3": (Decimal("2.00"), 1), "r4": (None, None)}
    top = questions.top_rep_by_profit(star).collect()
    assert [(r["sales_rep_id"], r["total_profit"]) for r in top] == [("r2", Decimal("2.00"))]


def test_orders_by_state_sorts_ties_by_state_with_null_last(spark):
    orders = spark.createDataFrame([("NY",), ("CA",), (None,), ("CA",), ("NY",), (None,), ("TX",)], "shipping_address_state string")
    rows = [tuple(r) for r in questions.orders_by_state(orders).collect()]
    assert rows == [("CA", 2), ("NY", 2), (None, 2), ("TX", 1)]


def test_rep_history_orders_versions(spark):
    moved = dict(REP, sales_rep_address="2 Side St")
    raw = _raw(
        spark,
        [dict(REP, submitted_at="100"), dict(moved, submitted_at="200"), dict(REP, sales_rep_ssn="983332766", submitted_at="50"),
         dict(REP, submitted_at="x")],
    )
    rows = sorted(tables.sales_rep_history(raw).collect(), key=lambda r: r["valid_from"])
    assert len(rows) == 2
    assert rows[0]["sales_rep_address"] == "1 Main St" and rows[0]["valid_to"] == rows[1]["valid_from"]
    assert rows[0]["is_current"] is False and rows[1]["is_current"] is True and rows[1]["valid_to"] is None


def test_approx_customers_within_five_percent_and_exact_when_small(spark):
    big = spark.range(20000).select(F.lit("CA").alias("shipping_address_state"), (F.col("id") % 7000).cast("string").alias("customer_id"))
    small = spark.range(300).select(
        F.when(F.col("id") % 3 == 0, F.lit("NC")).when(F.col("id") % 3 == 1, F.lit(None)).otherwise(F.lit("WV")).alias("shipping_address_state"),
        (F.col("id") % 97).cast("string").alias("customer_id"),
    )
    orders = big.unionByName(small).unionByName(spark.createDataFrame([("TX", None)], "shipping_address_state string, customer_id string"))
    got = {r["shipping_address_state"]: (r["customers"], r["orders"]) for r in questions.approx_customers_per_state(orders).collect()}
    exact = {
        r["shipping_address_state"]: (r["c"], r["n"])
        for r in orders.filter(F.col("customer_id").isNotNull())
        .groupBy("shipping_address_state")
        .agg(F.count_distinct("customer_id").alias("c"), F.count("*").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for state, (c, n) in exact.items():
        assert got[state][1] == n
        if c < 100:
            assert got[state][0] == c
        else:
            assert abs(got[state][0] - c) <= 0.05 * c
