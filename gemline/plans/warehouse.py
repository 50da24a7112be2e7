"""The stored tables of one landing folder.

A :class:`Warehouse` turns a landing folder into the raw dataset and the
managed tables, each built once per session and then read back from
storage, so later questions scan columnar tables instead of re-parsing text
and the query lineage stays short. Everything it writes lives in one run
folder under the shared checkpoint folder and in one database.

The order stream's rows are kept apart from the batch tables: the questions
that cover "batch and streamed" sales read the batch tables plus the typed
rows of a batch read of the landed order files, which is exactly what the
streaming jobs append (see :mod:`gemline.streaming`).
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.plans import feeds, tables
from gemline.plans.catalog import scan_xml
from gemline.schemas import LINE_ITEMS, ORDERS
from gemline.session import new_run_folder, safe_name, use_utc
from gemline.sinks.datasets import write_dataset
from gemline.sinks.tables import ensure_database, save_bucketed_table, save_table
from gemline.sources.datasets import read_table
from gemline.sources.json import read_order_events
from gemline.sources.landing import Landing

BATCH_LOAD = "batch"
# Line items per bucket of the current fact tables; both facts share the count.
ROWS_PER_FACT_BUCKET = 2_000_000
MIN_FACT_BUCKETS = 8

# What is stored from each landing table, directly or through other tables.
MADE_FROM = {
    "feed_lines": {
        "batched_orders",
        "sales_reps",
        "orders",
        "line_items",
        "product_line_items",
        "sales_rep_scd",
        "orders_current",
        "line_items_current",
    },
    "order_events": {"streamed", "orders_current", "line_items_current"},
    "catalog_xml": {"products", "product_line_items"},
}

_LOCK = threading.Lock()
_OPEN: dict[tuple[str, str], Warehouse] = {}


def default_database(landing_root: str) -> str:
    """A database name of its own for each landing folder."""
    path = os.path.abspath(landing_root) if "://" not in landing_root else landing_root
    digest = hashlib.sha1(path.encode()).hexdigest()[:8]
    return f"gemline_{safe_name(os.path.basename(path.rstrip('/')))}_{digest}"


class Warehouse:
    """Builds, stores and serves the tables of one landing folder."""

    def __init__(self, spark: SparkSession, landing_root: str, database: str | None = None, root: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.landing = Landing(spark, landing_root)
        self.database = database or default_database(landing_root)
        self.root = root or new_run_folder(spark, self.database)
        ensure_database(spark, self.database, f"{self.root}/{self.database}.db")
        self.loaded_at: datetime | None = None
        self._built: set[str] = set()
        self._seen: dict[str, tuple] = {}

    @classmethod
    def open(cls, spark: SparkSession, landing_root: str) -> Warehouse:
        """The session's warehouse for a landing folder, made on first use."""
        key = (spark.sparkContext.applicationId, os.path.abspath(landing_root))
        with _LOCK:
            wh = _OPEN.get(key)
            if wh is None or not wh._alive():
                wh = cls(spark, landing_root)
                _OPEN[key] = wh
            use_utc(spark)
            wh._follow_landing()
            return wh

    def _alive(self) -> bool:
        return self.spark.catalog.databaseExists(self.database)

    def _follow_landing(self) -> None:
        """Forgets what was built from landing tables whose files have changed since."""
        for name, made in MADE_FROM.items():
            files = self.spark.read.format("binaryFile").load(f"{self.landing.root.rstrip('/')}/{name}.parquet")
            now = files.agg(F.count("*"), F.max("modificationTime"), F.sum("length"), F.sum(F.hash("path"))).first()
            if self._seen.setdefault(name, now) != now:
                self._built -= made
                self._seen[name] = now

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _need(self, name: str, rebuild: bool) -> bool:
        if rebuild or name not in self._built:
            return True
        return False

    def _table_or_none(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # Raw dataset -------------------------------------------------------

    def batched_orders(self, rebuild: bool = False) -> DataFrame:
        """The raw order-line dataset loaded from the three feeds."""
        if self._need("batched_orders", rebuild):
            self.loaded_at = feeds.load_time()
            feeds.ingest_batch_feeds(self.landing.feed_lines(), self.path("batched_orders"), self.loaded_at)
            self._built -= MADE_FROM["feed_lines"]
            self._built.add("batched_orders")
        return self.spark.read.parquet(self.path("batched_orders"))

    # Managed tables ----------------------------------------------------

    def _save(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, rebalance: bool = True
    ) -> None:
        save_table(df, self.database, name, partition_by, rebalance=rebalance)
        self._built.add(name)
        self._built.discard(f"{name}_current")

    def sales_reps(self, rebuild: bool = False) -> DataFrame:
        if self._need("sales_reps", rebuild) or not self._table_or_none("sales_reps"):
            self._save("sales_reps", tables.build_sales_reps(self.batched_orders()))
        return read_table(self.spark, self.table("sales_reps"))

    def orders(self, rebuild: bool = False) -> DataFrame:
        """Orders, stored by submission month; ``load_id`` marks the load."""
        if self._need("orders", rebuild) or not self._table_or_none("orders"):
            df = tables.build_orders(self.batched_orders()).withColumn("load_id", F.lit(BATCH_LOAD))
            self._save("orders", df, ["submitted_yyyy_mm", "load_id"])
        return read_table(self.spark, self.table("orders")).select(*ORDERS.fieldNames())

    def line_items(self, rebuild: bool = False) -> DataFrame:
        if self._need("line_items", rebuild) or not self._table_or_none("line_items"):
            df = tables.build_line_items(self.batched_orders()).withColumn("load_id", F.lit(BATCH_LOAD))
            # One load is one partition, so there is nothing to gather by it.
            self._save("line_items", df, ["load_id"], rebalance=False)
        return read_table(self.spark, self.table("line_items")).select(*LINE_ITEMS.fieldNames())

    def scanned_products(self) -> DataFrame:
        """Every catalogue element, typed (not stored; one cheap pass)."""
        return scan_xml(self.landing.catalog_xml())

    def products(self, rebuild: bool = False) -> DataFrame:
        if self._need("products", rebuild) or not self._table_or_none("products"):
            self._save("products", tables.build_products(self.scanned_products()))
        return read_table(self.spark, self.table("products"))

    def product_line_items(self, rebuild: bool = False) -> DataFrame:
        if self._need("product_line_items", rebuild) or not self._table_or_none("product_line_items"):
            self._save("product_line_items", tables.product_line_items(self.line_items(), self.products()))
        return read_table(self.spark, self.table("product_line_items"))

    def sales_rep_history(self, rebuild: bool = False) -> DataFrame:
        if self._need("sales_rep_scd", rebuild) or not self._table_or_none("sales_rep_scd"):
            self._save("sales_rep_scd", tables.sales_rep_history(self.batched_orders()))
        return read_table(self.spark, self.table("sales_rep_scd"))

    # Streamed rows -----------------------------------------------------

    def _stream_rows(self) -> None:
        if "streamed" in self._built:
            return
        parsed = read_order_events(self.landing.order_events())
        when = F.lit(feeds.load_time()).cast("timestamp")
        write_dataset(tables.stream_order_rows(parsed, when), self.path("streamed_orders"))
        write_dataset(tables.stream_line_item_rows(parsed, when), self.path("streamed_line_items"))
        self._built.add("streamed")

    def streamed_orders(self) -> DataFrame:
        """Order rows of the landed order files, one per valid file."""
        self._stream_rows()
        return self.spark.read.parquet(self.path("streamed_orders"))

    def streamed_line_items(self) -> DataFrame:
        """Line-item rows of the landed order files."""
        self._stream_rows()
        return self.spark.read.parquet(self.path("streamed_line_items"))

    def _current(self, name: str, batch: Callable[[], DataFrame], streamed: Callable[[], DataFrame]) -> DataFrame:
        """Batch plus streamed rows of one fact, stored in buckets by order id when first asked for.

        The questions over batch and streamed sales join line items to orders
        on order_id; with both tables bucketed and sorted the same way, that
        join reads co-located buckets and shuffles nothing. A question about
        one fact does not build the other.
        """
        stored = f"{name}_current"
        if stored not in self._built or not self._table_or_none(stored):
            rows = self.line_items().count() + self.streamed_line_items().count()
            buckets = max(MIN_FACT_BUCKETS, -(-rows // ROWS_PER_FACT_BUCKET))
            save_bucketed_table(batch().unionByName(streamed()), self.database, stored, "order_id", buckets)
            self._built.add(stored)
        return self.spark.table(self.table(stored))

    def orders_after_stream(self) -> DataFrame:
        """Batch orders plus streamed orders, bucketed by order id."""
        return self._current("orders", self.orders, self.streamed_orders).select(*ORDERS.fieldNames())

    def line_items_after_stream(self) -> DataFrame:
        """Batch line items plus streamed line items, bucketed by order id."""
        return self._current("line_items", self.line_items, self.streamed_line_items).select(*LINE_ITEMS.fieldNames())

    def star(self) -> DataFrame:
        """The sales star over the batch tables."""
        return tables.sales_star(self.line_items(), self.orders(), self.sales_reps(), self.products())

    def star_after_stream(self) -> DataFrame:
        """The sales star over the tables after streaming."""
        return tables.sales_star(
            self.line_items_after_stream(), self.orders_after_stream(), self.sales_reps(), self.products()
        )
