"""Recommendations against the best sellers, and profiles of raw fields."""

from __future__ import annotations

from collections import defaultdict

from gemline import jobs
from gemline.plans.warehouse import Warehouse
from gemline.schemas import FEED_FIELDS


def test_recommendations_hit_the_last_order_like_best_sellers(spark, sf_medium):
    wh = Warehouse.open(spark, sf_medium)
    orders = {}
    for row in wh.orders_after_stream().select("order_id", "customer_id", "submitted_at").collect():
        if row["order_id"] and row["customer_id"]:
            when = str(row["submitted_at"] or "")
            orders.setdefault((row["order_id"], row["customer_id"]), []).append(when)
    customers = defaultdict(set)
    for order, customer in orders:
        customers[order].add(customer)
    bought = defaultdict(lambda: defaultdict(set))
    for row in wh.line_items_after_stream().select("order_id", "product_id").distinct().collect():
        for customer in customers.get(row["order_id"], ()):
            if row["product_id"]:
                bought[customer][max(orders[row["order_id"], customer]), row["order_id"]].add(row["product_id"])
    known = {r["product_id"] for r in wh.products().select("product_id").collect()}
    past, last = {}, {}
    for customer, baskets in bought.items():
        if len(baskets) > 1:
            last[customer] = baskets[max(baskets)]
            past[customer] = set().union(*(b for key, b in baskets.items() if key != max(baskets)))
    sold = defaultdict(int)
    for products in past.values():
        for product in products:
            sold[product] += 1
    best = sorted(known, key=lambda p: (-sold[p], p))
    expected = sum(len(set([p for p in best if p not in past[c]][:10]) & last[c]) for c in past)

    found = defaultdict(list)
    for row in jobs.recommend_products(spark, sf_medium).orderBy("customer_id", "rank").collect():
        found[row["customer_id"]].append(row)
    assert set(found) == set(past)
    hits = 0
    for customer, rows in found.items():
        products, scores = [r["product_id"] for r in rows], [r["score"] for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(products)) == 10 and set(products) <= known - past[customer]
        assert all(r["in_last_order"] == (r["product_id"] in last[customer]) for r in rows)
        hits += sum(r["in_last_order"] for r in rows)
    assert hits >= 0.75 * expected, (hits, expected)


def test_profile_of_raw_fields(spark, sf_medium):
    raw = jobs.ingest_batch_feeds(spark, sf_medium)
    rows = raw.select(*FEED_FIELDS).collect()
    report = jobs.profile_raw_orders(spark, sf_medium)
    assert report.columns == ["field", "filled", "missing", "distinct_values", "min_length", "max_length", "min_value", "max_value"]
    assert not spark.catalog.isCached("batched_orders") and spark.table("batched_orders").count() == len(rows)
    found = {r["field"]: r for r in report.collect()}
    assert list(found) and set(found) == set(FEED_FIELDS)
    for field, row in found.items():
        values = [r[field] for r in rows if r[field] is not None]
        lengths = [len(v) for v in values]
        assert tuple(row)[1:3] == (len(values), len(rows) - len(values))
        assert tuple(row)[4:] == (min(lengths), max(lengths), min(values), max(values))
        exact = len(set(values))
        assert row["distinct_values"] == exact if exact < 100 else abs(row["distinct_values"] - exact) <= 0.05 * exact
