"""Stored tables that are brought up to date as files land, and last between sessions.

Every table only grows: a refresh takes the files that landed since the last
one and appends what they add, in a partition named after the refresh. Rows
that are there are never read to be written again. A join grows as well: to the
old product lines it adds new lines with any product, and old lines with new
products.

A record of the files taken completes a refresh. Readers pass over what an
unfinished one has left, and the next refresh replaces it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gemline.plans import tables
from gemline.plans.catalog import scan_xml
from gemline.plans.feeds import FEED_SCANS, batch_feed_lines, load_time, with_lineage
from gemline.schemas import BATCHED_ORDERS, LINE_ITEMS, LINEAGE_FIELDS, ORDERS, PRODUCT_LINE_ITEMS, PRODUCTS, SALES_REPS
from gemline.sinks.datasets import stored_schema
from gemline.sources.json import read_order_events

FILES = "refreshed_files"
FEEDS, ORDER_FILES, CATALOGUE, LINES = "feeds", "order_files", "catalogue", "line_items"

#: The tables in the order in which a refresh fills them.
SCHEMAS = {
    "batched_orders": BATCHED_ORDERS,
    "sales_reps": SALES_REPS,
    "orders": ORDERS,
    "line_items": LINE_ITEMS,
    "products": PRODUCTS,
    "product_line_items": PRODUCT_LINE_ITEMS,
}
_FILES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType())])


class TableStore:
    """The tables below ``root``, a folder that stays when the session ends.

    One refresh may run at a time; any number of readers may run beside it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _parts(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows of a table, with what brought them (``source``) and in which refresh (``load``)."""
        path = f"{self.root}/{name}"
        full = T.StructType([*schema.fields, T.StructField("source", T.StringType()), T.StructField("load", T.IntegerType())])
        if stored_schema(self.spark, path) is None:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(path)

    def _taken(self) -> DataFrame:
        return self._parts(FILES, _FILES_SCHEMA)

    def last_load(self) -> int:
        """Number of the last complete refresh, 0 before the first."""
        return self._taken().agg(F.max("load")).first()[0] or 0

    def table(self, name: str) -> DataFrame:
        """A stored table as the last complete refresh left it."""
        return self._parts(name, SCHEMAS[name]).filter(F.col("load") <= self.last_load()).drop("source", "load")

    def row_counts(self) -> DataFrame:
        """``table_name, rows`` of every table."""
        each = [self.table(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name in SCHEMAS]
        return reduce(DataFrame.union, each)

    def _add(self, name: str, rows: DataFrame, source: str, load: int) -> None:
        by = ["source", "load"]
        if name == "orders":
            by.append("submitted_yyyy_mm")
            rows = rows.hint("rebalance", "submitted_yyyy_mm")
        marked = rows.withColumns({"source": F.lit(source), "load": F.lit(load)})
        self._write(name, marked, by)

    def _write(self, name: str, rows: DataFrame, by: list[str]) -> None:
        """Writes the partitions that ``rows`` has, and leaves all others."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(f"{self.root}/{name}")

    def _add_distinct(self, name: str, rows: DataFrame, load: int) -> None:
        """Adds the records from feeds that no earlier feed file has brought; lineage doesn't count."""
        earlier = self._parts(name, SCHEMAS[name]).filter((F.col("source") == FEEDS) & (F.col("load") < load))
        columns = [c for c in rows.columns if c not in LINEAGE_FIELDS]
        earlier = earlier.select(*[F.col(c).alias(f"_{c}") for c in columns])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
        self._add(name, rows.join(earlier, same, "left_anti"), FEEDS, load)

    def refresh(self, feed_lines: DataFrame, order_events: DataFrame, catalog_xml: DataFrame) -> dict[str, int]:
        """Takes all files that landed since the last refresh; returns their number for each source.

        A file is known by its path and taken once. Tables that no new file
        affects are left as they are.
        """
        landed = {FEEDS: batch_feed_lines(feed_lines), ORDER_FILES: order_events, CATALOGUE: catalog_xml}
        last = self.last_load()
        load = last + 1
        taken = self._taken().filter(F.col("load") <= last)
        new_rows, counts = {}, {}
        for source, rows in landed.items():
            known = taken.filter(F.col("source") == source).select("file_path")
            new_rows[source] = rows.join(known, "file_path", "left_anti")
            counts[source] = new_rows[source].select("file_path").distinct().count()
        if not any(counts.values()):
            return counts

        when = load_time()
        if counts[FEEDS]:
            scans = [with_lineage(scan(new_rows[FEEDS]).drop("line_no"), when) for scan in FEED_SCANS]
            self._add("batched_orders", reduce(DataFrame.unionByName, scans), FEEDS, load)
            raw = self._parts("batched_orders", BATCHED_ORDERS).filter(F.col("load") == load).drop("source", "load")
            self._add_distinct("sales_reps", tables.build_sales_reps(raw), load)
            self._add_distinct("orders", tables.build_orders(raw), load)
            self._add("line_items", tables.build_line_items(raw), FEEDS, load)
        if counts[ORDER_FILES]:
            parsed, at = read_order_events(new_rows[ORDER_FILES]), F.lit(when).cast("timestamp")
            self._add("orders", tables.stream_order_rows(parsed, at), ORDER_FILES, load)
            self._add("line_items", tables.stream_line_item_rows(parsed, at), ORDER_FILES, load)
        if counts[CATALOGUE]:
            self._add("products", tables.build_products(scan_xml(new_rows[CATALOGUE])), CATALOGUE, load)
        self._add_product_lines(load, bool(counts[FEEDS] or counts[ORDER_FILES]), bool(counts[CATALOGUE]))
        # One partition, written last: either all files of the refresh count as taken or none.
        files = [rows.select("file_path", F.lit(source).alias("source")) for source, rows in new_rows.items()]
        record = reduce(DataFrame.union, files).distinct().withColumn("load", F.lit(load))
        self._write(FILES, record, ["load"])
        return counts

    def _add_product_lines(self, load: int, new_lines: bool, new_products: bool) -> None:
        lines, products = (
            self._parts(name, SCHEMAS[name]).filter(F.col("load") <= load).drop("source") for name in ("line_items", "products")
        )
        if new_lines:
            added = lines.filter(F.col("load") == load).drop("load")
            self._add("product_line_items", tables.product_line_items(added, products.drop("load")), LINES, load)
        if new_products:
            old, added = lines.filter(F.col("load") < load).drop("load"), products.filter(F.col("load") == load).drop("load")
            self._add("product_line_items", tables.product_line_items(old, added), CATALOGUE, load)
