"""Runnable jobs, one per report or table, each given a landing folder.

Every job takes ``(spark, landing_root)``: the folder holding the landing
tables ``feed_lines``, ``order_events`` and ``catalog_xml``. It opens the
session's :class:`~gemline.plans.warehouse.Warehouse` for that folder, which
builds the stored tables it needs once, and returns a DataFrame. Jobs that
"build" a table rebuild it; questions reuse what is already built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.operators.compare import diff
from gemline.operators.quality import profile_fields
from gemline.plans import baskets, catalog, checks, feeds, incremental, questions, refresh, tables
from gemline.plans.warehouse import Warehouse
from gemline.sinks.datasets import SchemaMismatch, append_dataset, write_dataset
from gemline.schemas import FEED_FIELDS
from gemline.session import use_utc
from gemline.sinks.tables import cached_view, publish_view, save_table
from gemline.sources.files import CATALOGUE, read_feed_files, read_order_files
from gemline.sources.json import read_order_events
from gemline.sources.landing import Landing
from gemline.sources.xml import read_product_elements, read_product_files


def _wh(spark: SparkSession, landing_root: str) -> Warehouse:
    return Warehouse.open(spark, landing_root)


# Scans ------------------------------------------------------------------


def scan_fixed_width(spark: SparkSession, landing_root: str) -> DataFrame:
    """The fixed-width 2017 feed parsed into the nineteen cleaned fields."""
    return feeds.scan_fixed_width(_wh(spark, landing_root).landing.feed_lines())


def scan_tsv(spark: SparkSession, landing_root: str) -> DataFrame:
    """The tab-separated 2018 feed parsed into the nineteen cleaned fields."""
    return feeds.scan_tsv(_wh(spark, landing_root).landing.feed_lines())


def scan_csv(spark: SparkSession, landing_root: str) -> DataFrame:
    """The comma-separated 2019 feed parsed into the nineteen cleaned fields."""
    return feeds.scan_csv(_wh(spark, landing_root).landing.feed_lines())


def scan_xml(spark: SparkSession, landing_root: str) -> DataFrame:
    """The catalogue's product elements as typed rows."""
    return _wh(spark, landing_root).scanned_products()


def scan_json(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landed order files read in batch by the fixed order schema."""
    return read_order_events(_wh(spark, landing_root).landing.order_events())


# Loads and table builds -------------------------------------------------


def ingest_batch_feeds(spark: SparkSession, landing_root: str) -> DataFrame:
    """Loads the three feeds into the raw dataset (replacing it) and reads it back."""
    return _wh(spark, landing_root).batched_orders(rebuild=True)


def build_sales_reps(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rebuilds the sales_reps table and reads it back."""
    return _wh(spark, landing_root).sales_reps(rebuild=True)


def build_orders(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rebuilds the month-partitioned orders table and reads it back."""
    return _wh(spark, landing_root).orders(rebuild=True)


def build_line_items(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rebuilds the line_items table and reads it back."""
    return _wh(spark, landing_root).line_items(rebuild=True)


def build_products(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rebuilds the products table and reads it back."""
    return _wh(spark, landing_root).products(rebuild=True)


def build_product_line_items(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rebuilds product_line_items and reads it back."""
    return _wh(spark, landing_root).product_line_items(rebuild=True)


def build_sales_star(spark: SparkSession, landing_root: str) -> DataFrame:
    """The four batch tables denormalized at line-item grain."""
    return _wh(spark, landing_root).star()


def sales_rep_history(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rebuilds the rep history table sales_rep_scd and reads it back."""
    return _wh(spark, landing_root).sales_rep_history(rebuild=True)


def rebuild_all_tables(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rebuilds every batch table, keeps the validation reports, reports sizes."""
    wh = _wh(spark, landing_root)
    built = {
        "batched_orders": wh.batched_orders(rebuild=True),
        "sales_reps": wh.sales_reps(rebuild=True),
        "orders": wh.orders(rebuild=True),
        "line_items": wh.line_items(rebuild=True),
        "products": wh.products(rebuild=True),
        "product_line_items": wh.product_line_items(rebuild=True),
    }
    reports = {
        "validate_batched_orders": checks.validate_batched_orders(built["batched_orders"]),
        "validate_built_tables": checks.validate_built_tables(
            built["batched_orders"], built["sales_reps"], built["orders"], built["line_items"]
        ),
        "validate_products": checks.validate_products(wh.scanned_products(), built["products"]),
    }
    for name, report in reports.items():
        save_table(report, wh.database, name)
    counts = None
    for name, df in built.items():
        one = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Feed reports -----------------------------------------------------------


def reject_bad_feed_rows(spark: SparkSession, landing_root: str) -> DataFrame:
    """Raw rows that cannot be typed, with reasons, written to a quarantine."""
    wh = _wh(spark, landing_root)
    return feeds.quarantine(feeds.reject_bad_rows(wh.batched_orders()), wh.path("quarantine/feed_rows"))


def duplicate_line_items(spark: SparkSession, landing_root: str) -> DataFrame:
    """Order lines delivered more than once, identical in every field."""
    return feeds.duplicate_lines(_wh(spark, landing_root).batched_orders())


def late_feed_rows(spark: SparkSession, landing_root: str) -> DataFrame:
    """Orders delivered in a later year's file than their submission year."""
    return feeds.late_rows(_wh(spark, landing_root).batched_orders())


def rep_ssn_format_conflicts(spark: SparkSession, landing_root: str) -> DataFrame:
    """Reps whose SSN arrived both with and without hyphens."""
    return feeds.ssn_format_conflicts(_wh(spark, landing_root).batched_orders())


def feed_load_report(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per landed feed file: lines, loaded and rejected rows, distinct orders."""
    wh = _wh(spark, landing_root)
    raw = wh.batched_orders()
    return feeds.load_report(wh.landing.feed_lines(), raw, feeds.reject_bad_rows(raw))


def append_dataset_report(spark: SparkSession, landing_root: str) -> DataFrame:
    """Appends feeds to a fresh dataset with the schema check, and reports.

    The 2018 feed matches and is appended; the 2019 feed with its quantity
    as an integer does not and is refused, leaving the dataset unchanged.
    One row per attempt: feed, accepted, and the dataset's rows after it.
    """
    wh = _wh(spark, landing_root)
    lines = wh.landing.feed_lines()
    path = wh.path("append_check")
    when = feeds.load_time()
    write_dataset(feeds.with_lineage(feeds.scan_fixed_width(lines).drop("line_no"), when), path)
    attempts = [
        ("2018", feeds.with_lineage(feeds.scan_tsv(lines).drop("line_no"), when)),
        (
            "2019_int_quantity",
            feeds.with_lineage(feeds.scan_csv(lines).drop("line_no"), when).withColumn(
                "product_quantity", F.col("product_quantity").try_cast("int")
            ),
        ),
    ]
    rows = []
    for name, frame in attempts:
        try:
            append_dataset(frame, path)
            accepted = True
        except SchemaMismatch:
            accepted = False
        rows.append((name, accepted, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "attempt string, accepted boolean, rows_after bigint")


def incremental_feed_load(spark: SparkSession, landing_root: str) -> DataFrame:
    """Loads feed files not loaded before; a second run finds nothing new.

    Returns the load log: one row per loaded file with its row count.
    """
    wh = _wh(spark, landing_root)
    lines = wh.landing.feed_lines()
    dataset, log = wh.path("incremental/batched_orders"), wh.path("incremental/load_log")
    incremental.load_new_files(lines, dataset, log)
    return incremental.load_new_files(lines, dataset, log).select("ingest_file_name", "rows")


def refresh_tables(spark: SparkSession, landing_root: str, store: str) -> DataFrame:
    """Brings the tables stored in the folder ``store`` up to date with a landing folder.

    Returns each table's name and row count. The tables last between sessions,
    so a later run takes only what has landed since; read them with
    :class:`~gemline.plans.refresh.TableStore`.
    """
    use_utc(spark)
    landing, kept = Landing(spark, landing_root), refresh.TableStore(spark, store)
    kept.refresh(landing.feed_lines(), landing.order_events(), landing.catalog_xml())
    return kept.row_counts()


# Quality and reconciliation ---------------------------------------------


def validate_batched_orders(spark: SparkSession, landing_root: str) -> DataFrame:
    """69 data-quality rule rows over the raw dataset."""
    return checks.validate_batched_orders(_wh(spark, landing_root).batched_orders())


def validate_built_tables(spark: SparkSession, landing_root: str) -> DataFrame:
    """Failed parses, row counts and monthly coverage of the built tables."""
    wh = _wh(spark, landing_root)
    return checks.validate_built_tables(wh.batched_orders(), wh.sales_reps(), wh.orders(), wh.line_items())


def validate_products(spark: SparkSession, landing_root: str) -> DataFrame:
    """Products count and adjustment extremes."""
    wh = _wh(spark, landing_root)
    return checks.validate_products(wh.scanned_products(), wh.products())


def quality_report(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rules for the feeds, landed order files and catalogue, one pass each, with an overall result."""
    wh = _wh(spark, landing_root)
    return checks.quality_report(wh.batched_orders(), wh.landing.order_events(), wh.scanned_products())


def reconcile_counts(spark: SparkSession, landing_root: str) -> DataFrame:
    """Row and key counts from landing to tables."""
    wh = _wh(spark, landing_root)
    return checks.reconcile_counts(
        wh.landing.feed_lines(),
        wh.batched_orders(),
        wh.line_items(),
        wh.orders(),
        wh.sales_reps(),
        wh.scanned_products(),
        wh.products(),
    )


def check_month_partitions(spark: SparkSession, landing_root: str) -> DataFrame:
    """Missing and unexpected months of the orders table."""
    return checks.month_coverage(_wh(spark, landing_root).orders())


def landing_inventory(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed files and rows per landing folder."""
    landing = _wh(spark, landing_root).landing
    return checks.landing_inventory(landing.feed_lines(), landing.order_events(), landing.catalog_xml())


def check_ingest_date(spark: SparkSession, landing_root: str) -> DataFrame:
    """Loads the feeds once and checks every row carries that load's day."""
    wh = _wh(spark, landing_root)
    raw = wh.batched_orders(rebuild=True)
    return checks.check_ingest_date(raw, wh.loaded_at.date())


def compare_results(spark: SparkSession, landing_root: str) -> DataFrame:
    """Orders per state after streaming against the batch-only answer."""
    wh = _wh(spark, landing_root)
    actual = questions.orders_by_state(wh.orders_after_stream())
    expected = questions.orders_by_state(wh.orders())
    return diff(actual, expected)


# Catalogue --------------------------------------------------------------


def catalog_duplicates(spark: SparkSession, landing_root: str) -> DataFrame:
    """Products listed more than once and whether the copies agree."""
    return catalog.catalog_duplicates(_wh(spark, landing_root).scanned_products())


def catalog_price_check(spark: SparkSession, landing_root: str) -> DataFrame:
    """Products whose price disagrees with base price times adjustments."""
    return catalog.catalog_price_check(_wh(spark, landing_root).scanned_products())


def unpriced_products(spark: SparkSession, landing_root: str) -> DataFrame:
    """Unpriced catalogue products and how many lines sold them."""
    wh = _wh(spark, landing_root)
    return catalog.unpriced_products(wh.scanned_products(), wh.line_items_after_stream())


# Stream landing in batch --------------------------------------------------


def late_stream_orders(spark: SparkSession, landing_root: str) -> DataFrame:
    """Order files that landed more than a day after submission."""
    return catalog.late_stream_orders(_wh(spark, landing_root).landing.order_events())


def stream_bad_records(spark: SparkSession, landing_root: str) -> DataFrame:
    """Order files that cannot make a complete order, written to a quarantine."""
    wh = _wh(spark, landing_root)
    bad = catalog.stream_bad_records(wh.landing.order_events())
    return feeds.quarantine(bad, wh.path("quarantine/order_files"))


# Questions ----------------------------------------------------------------


def orders_by_state(spark: SparkSession, landing_root: str) -> DataFrame:
    """Orders per shipping state after streaming, published as question_1_results."""
    result = questions.orders_by_state(_wh(spark, landing_root).orders_after_stream())
    return publish_view(result, "question_1_results")


def sale_price_stats(spark: SparkSession, landing_root: str) -> DataFrame:
    """Sold-price statistics of green products shipped to NC by flagged reps."""
    result = questions.sale_price_stats(_wh(spark, landing_root).star_after_stream())
    return publish_view(result, "question_2_results")


def top_rep_by_profit(spark: SparkSession, landing_root: str) -> DataFrame:
    """The rep with the largest summed profit."""
    result = questions.top_rep_by_profit(_wh(spark, landing_root).star_after_stream())
    return publish_view(result, "question_3_results")


def sale_price_stats_grid(spark: SparkSession, landing_root: str) -> DataFrame:
    """Sold-price statistics per colour, state and SSN flag."""
    return questions.sale_price_stats_grid(_wh(spark, landing_root).star_after_stream())


def rep_leaderboard(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every rep ranked by total profit, with orders, units and revenue."""
    return questions.rep_leaderboard(_wh(spark, landing_root).star_after_stream())


def line_profit(spark: SparkSession, landing_root: str) -> DataFrame:
    """Profit of every sold line against the catalogue price."""
    return questions.line_profits(_wh(spark, landing_root).star_after_stream())


def profit_by_color_size(spark: SparkSession, landing_root: str) -> DataFrame:
    """Units, revenue and profit per colour and size."""
    return questions.profit_by_color_size(_wh(spark, landing_root).star_after_stream())


def approx_sale_price_quantiles(spark: SparkSession, landing_root: str) -> DataFrame:
    """Approximate sold-price quartiles per colour."""
    return questions.approx_sale_price_quantiles(_wh(spark, landing_root).star_after_stream())


def monthly_sales_by_state(spark: SparkSession, landing_root: str) -> DataFrame:
    """Monthly orders, units and revenue per shipping state."""
    wh = _wh(spark, landing_root)
    return questions.monthly_sales_by_state(wh.line_items_after_stream(), wh.orders_after_stream())


def top_products_by_revenue(spark: SparkSession, landing_root: str) -> DataFrame:
    """The ten products with the largest revenue."""
    return questions.top_products_by_revenue(_wh(spark, landing_root).line_items_after_stream())


def order_totals(spark: SparkSession, landing_root: str) -> DataFrame:
    """Lines, units and amount per order."""
    return questions.order_totals(_wh(spark, landing_root).line_items_after_stream())


def customer_order_summary(spark: SparkSession, landing_root: str) -> DataFrame:
    """Orders, first and last order time and states shipped to, per customer."""
    return questions.customer_order_summary(_wh(spark, landing_root).orders_after_stream())


def approx_customers_per_state(spark: SparkSession, landing_root: str) -> DataFrame:
    """Approximate distinct customers per shipping state."""
    return questions.approx_customers_per_state(_wh(spark, landing_root).orders_after_stream())


def orphan_line_items(spark: SparkSession, landing_root: str) -> DataFrame:
    """Line items the sales joins drop, with the reason."""
    wh = _wh(spark, landing_root)
    return questions.orphan_line_items(
        wh.line_items_after_stream(), wh.orders_after_stream(), wh.scanned_products(), wh.products()
    )



def rep_monthly_profit(spark: SparkSession, landing_root: str) -> DataFrame:
    """Orders, units, revenue and profit per rep and month."""
    return questions.rep_monthly_profit(_wh(spark, landing_root).star_after_stream())


def repeat_customers(spark: SparkSession, landing_root: str) -> DataFrame:
    """Customers who ordered in more than one month."""
    return questions.repeat_customers(_wh(spark, landing_root).orders_after_stream())


def stream_arrival_lag(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed order files per arrival day with their delay after submission."""
    return catalog.stream_arrival_lag(_wh(spark, landing_root).landing.order_events())


def product_mix_by_state(spark: SparkSession, landing_root: str) -> DataFrame:
    """Units per colour and size in each state, with their share of the state."""
    return questions.product_mix_by_state(_wh(spark, landing_root).star_after_stream())


def sales_star_as_of(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every sold line once, with the rep's details as valid when it was ordered."""
    wh = _wh(spark, landing_root)
    elements = read_product_elements(wh.landing.catalog_xml(), keep=("file_path", "element_no"))
    return tables.sales_star_as_of(wh.line_items_after_stream(), wh.orders_after_stream(), wh.sales_rep_history(), elements)


def products_bought_together(spark: SparkSession, landing_root: str) -> DataFrame:
    """Pairs of products that share an order, with shares and lift."""
    return baskets.products_bought_together(_wh(spark, landing_root).line_items_after_stream())


def recommend_products(spark: SparkSession, landing_root: str) -> DataFrame:
    """Ten products for each customer's next order, tried on the last one."""
    wh = _wh(spark, landing_root)
    return baskets.recommend_products(wh.line_items_after_stream(), wh.orders_after_stream(), wh.products())


def profile_raw_orders(spark: SparkSession, landing_root: str) -> DataFrame:
    """Profile of every raw field; the data-quality report is saved from the same cached view."""
    wh = _wh(spark, landing_root)
    with cached_view(wh.batched_orders(), "batched_orders") as raw:
        save_table(checks.validate_batched_orders(raw), wh.database, "validate_batched_orders")
        save_table(profile_fields(raw, FEED_FIELDS), wh.database, "profile_raw_orders")
    return spark.table(wh.table("profile_raw_orders"))


def load_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sold lines with their products, from a folder of landed files; see :mod:`gemline.sources.files`."""
    use_utc(spark)
    products = read_product_files(spark, f"{folder}/{CATALOGUE}")
    return tables.landed_sales(read_feed_files(spark, folder), read_order_files(spark, folder), products)
