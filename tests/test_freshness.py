"""Stored tables and the order stream take in everything that lands later."""

from __future__ import annotations

import os
import time

from gemline import jobs
from gemline.schemas import ORDER_EVENTS
from gemline.sources.landing import LANDING_SCHEMAS
from gemline.streaming.source import read_order_stream


def test_questions_follow_files_that_land_later(spark, sf_small, tmp_path):
    for name in LANDING_SCHEMAS:
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    landing = str(tmp_path)
    before = jobs.orders_by_state(spark, landing).groupBy().sum("count").first()[0]
    # Made-up order for the test.
    body = '{"orderId": "new", "submittedAt": "2020-01-02T00:00:00Z", "products": [], "shippingAddress": {"state": "NC"}}'
    late = spark.createDataFrame([("raw/orders/stream/new.json", None, body)], ORDER_EVENTS)
    late.write.mode("append").parquet(f"{landing}/order_events.parquet")
    assert jobs.orders_by_state(spark, landing).groupBy().sum("count").first()[0] == before + 1


def test_a_restarted_stream_takes_files_with_old_dates(spark, tmp_path):
    landing, checkpoint, out = tmp_path / "landing", str(tmp_path / "checkpoint"), str(tmp_path / "out")
    landing.mkdir()

    def drain() -> set[str]:
        query = read_order_stream(spark, str(landing), 10).select("body").writeStream.format("parquet")
        query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out).awaitTermination()
        return {r[0] for r in spark.read.parquet(out).collect()}

    (landing / "a.json").write_text("first")
    assert drain() == {"first"}
    (landing / "b.json").write_text("late")
    month_ago = time.time() - 30 * 24 * 3600
    os.utime(landing / "b.json", (month_ago, month_ago))
    assert drain() == {"first", "late"}
