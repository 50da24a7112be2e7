"""The raw landing, recorded as three tables.

``feed_lines`` holds one row per text line of the batch feed files,
``order_events`` one row per landed JSON order file, and ``catalog_xml`` one
row per ``<product>`` element of the catalogue. Each sits in a landing folder as
``<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gemline.schemas import CATALOG_XML, FEED_LINES, ORDER_EVENTS

LANDING_SCHEMAS = {"feed_lines": FEED_LINES, "order_events": ORDER_EVENTS, "catalog_xml": CATALOG_XML}


def landing_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one landing table from ``<root>/<name>.parquet`` by its fixed schema."""
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """A landing folder and the session that reads it."""

    spark: SparkSession
    root: str

    def feed_lines(self) -> DataFrame:
        return landing_table(self.spark, self.root, "feed_lines")

    def order_events(self) -> DataFrame:
        return landing_table(self.spark, self.root, "order_events")

    def catalog_xml(self) -> DataFrame:
        return landing_table(self.spark, self.root, "catalog_xml")
