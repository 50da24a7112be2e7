"""Catalogue and stream-landing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.functions.parse import parse_iso_timestamp
from gemline.sources.json import is_json_object, parse_orders
from gemline.sources.xml import read_product_elements

PRODUCT_COLUMNS = [
    "product_id",
    "color",
    "model_name",
    "model_number",
    "base_price",
    "color_adj",
    "size_adj",
    "price",
    "size",
]


def scan_xml(catalog_xml: DataFrame) -> DataFrame:
    """One typed row per catalogue element."""
    return read_product_elements(catalog_xml)


def catalog_duplicates(scanned: DataFrame) -> DataFrame:
    """Product ids listed in more than one element, and whether copies agree."""
    rows = scanned.filter(F.col("product_id").isNotNull())
    grouped = rows.groupBy("product_id").agg(
        F.count("*").alias("elements"),
        (F.count_distinct(F.struct(*PRODUCT_COLUMNS)) == 1).alias("identical"),
    )
    return grouped.filter(F.col("elements") > 1)


def catalog_price_check(scanned: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Elements whose price is off base price x colour x size adjustment.

    The product is formed in decimal from the values as written, so the
    comparison does not depend on binary rounding of doubles.
    """
    rows = scanned.filter(
        F.col("price").isNotNull()
        & F.col("base_price").isNotNull()
        & F.col("color_adj").isNotNull()
        & F.col("size_adj").isNotNull()
    )
    product = (
        F.col("base_price").try_cast("decimal(18,6)")
        * F.col("color_adj").try_cast("decimal(12,6)")
        * F.col("size_adj").try_cast("decimal(12,6)")
    )
    expected = F.round(product, 2)
    off = F.abs(F.col("price").try_cast("decimal(18,6)") - expected) > F.lit(tolerance).cast("decimal(4,2)")
    return rows.filter(off).select("product_id", "price", expected.cast("double").alias("expected_price"))


def unpriced_products(scanned: DataFrame, line_items: DataFrame) -> DataFrame:
    """Catalogue elements without a price, with the lines sold of each."""
    unpriced = scanned.filter(F.col("price").isNull()).select("product_id", "model_name", "model_number")
    ids = unpriced.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    sold = (
        line_items.select("product_id")
        .join(F.broadcast(ids), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count("*").alias("lines_sold"))
    )
    return unpriced.join(sold, "product_id", "left").select(
        "product_id", "model_name", "model_number", F.coalesce("lines_sold", F.lit(0)).cast("bigint").alias("lines_sold")
    )


def landed_files(order_events: DataFrame) -> DataFrame:
    """Each landed order file once.

    A file listed twice appears as identical rows, so a plain ``distinct``
    (a hash aggregate) removes the repeats.
    """
    return order_events.distinct()


def late_stream_orders(order_events: DataFrame, hours: int = 24) -> DataFrame:
    """Order files that landed more than ``hours`` after submission."""
    parsed = parse_orders(landed_files(order_events).select("file_path", "arrived_at", "body"))
    rows = parsed.select(
        "file_path",
        F.col("orderId").alias("order_id"),
        parse_iso_timestamp("submittedAt").alias("submitted_at"),
        "arrived_at",
    ).filter(F.col("submitted_at").isNotNull())
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("submitted_at")
    late = rows.filter(delay_us > F.lit(hours * 3_600_000_000))
    return late.withColumn("delay_hours", F.floor(delay_us / F.lit(3_600_000_000)).cast("bigint"))


def with_problem(files: DataFrame) -> DataFrame:
    """Adds ``reason``: the first problem that keeps an order file (``body``) from making a complete order.

    NULL for a good file. A product list counts as present whatever its elements are.
    """
    order = F.col("_order")

    def missing(field: str) -> F.Column:
        value = F.try_variant_get(order, f"$.{field}", "variant")
        return value.isNull() | F.is_variant_null(value)

    submitted = parse_iso_timestamp(F.try_variant_get(order, "$.submittedAt", "string"))
    products = F.try_variant_get(order, "$.products", "array<variant>")
    reason = (
        F.when(~is_json_object("body"), "invalid_json")
        .when(missing("orderId"), "no_order_id")
        .when(submitted.isNull(), "bad_submitted_at")
        .when(missing("customerID") | missing("salesRepId") | missing("shippingAddress"), "missing_field")
        .when(products.isNull() | (F.size(products) == 0), "no_products")
    )
    return files.withColumn("_order", F.try_parse_json("body")).withColumn("reason", reason).drop("_order")


def stream_bad_records(order_events: DataFrame) -> DataFrame:
    """Landed order files with a problem, one row per file, first reason."""
    files = with_problem(landed_files(order_events)).select("file_path", "arrived_at", "reason")
    return files.filter(F.col("reason").isNotNull())


def stream_arrival_lag(order_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC arrival day: landed files, and how long after submission they landed.

    ``late_files`` counts files that landed more than a day after submission;
    the median and 90th percentile delays, in minutes, come from a mergeable
    quantile sketch per day. Files whose submission time is unreadable count
    in ``files`` only.
    """
    parsed = parse_orders(landed_files(order_events).select("file_path", "arrived_at", "body"))
    delay_min = (F.unix_micros("arrived_at") - F.unix_micros(parse_iso_timestamp("submittedAt"))) / F.lit(60_000_000)
    rows = parsed.select(F.to_date("arrived_at").alias("day"), delay_min.alias("delay_minutes"))
    q = F.percentile_approx("delay_minutes", [0.5, 0.9], accuracy)
    return rows.groupBy("day").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("delay_minutes") > 24 * 60).cast("bigint").alias("late_files"),
        q.alias("q"),
    ).select("day", "files", "late_files", F.get("q", 0).alias("p50_delay_minutes"), F.get("q", 1).alias("p90_delay_minutes"))
