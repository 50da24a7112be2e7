"""Batch feed jobs: scan the three yearly feeds, load them, and report on them.

The feeds arrive as text files recorded line by line in the landing table
``feed_lines`` (file_path, line_no, value). Each scan selects its feed's
folder, parses the lines into the nineteen order-line fields as cleaned
strings, and carries the file path as lineage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.functions.parse import (
    DECIMAL_TEXT,
    FIVE_DIGITS,
    INTEGER_TEXT,
    epoch_year,
    has_separator,
    to_cents,
)
from gemline.functions.text import is_blank
from gemline.schemas import FEED_FIELDS, FEED_FOLDERS, FIXED_WIDTH_LAYOUT
from gemline.sinks.datasets import append_dataset, write_dataset
from gemline.sources.delimited import read_csv, read_tsv
from gemline.sources.fixed_width import read_fixed_width

SCAN_COLUMNS = [*FEED_FIELDS, "ingest_file_name", "line_no"]


def in_folder(path: Column | str, folder: str) -> Column:
    """True when the path lies in a folder named ``folder`` ('2017.txt/')."""
    p = F.col(path) if isinstance(path, str) else path
    return p.contains(f"/{folder}")


def _as_scan(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("file_path", "ingest_file_name").select(*SCAN_COLUMNS)


def scan_fixed_width(feed_lines: DataFrame) -> DataFrame:
    """The 2017 feed: fixed-width lines, no header; blank lines skipped."""
    lines = feed_lines.filter(in_folder("file_path", FEED_FOLDERS[2017]))
    return _as_scan(read_fixed_width(lines, FIXED_WIDTH_LAYOUT))


def scan_tsv(feed_lines: DataFrame) -> DataFrame:
    """The 2018 feed: tab-separated despite its extension, one header per file."""
    lines = feed_lines.filter(in_folder("file_path", FEED_FOLDERS[2018]))
    return _as_scan(read_tsv(lines, FEED_FIELDS))


def scan_csv(feed_lines: DataFrame) -> DataFrame:
    """The 2019 feed: comma-separated with quoting and a camelCase header.

    Fields map by position, so the camelCase names need no lookup.
    """
    lines = feed_lines.filter(in_folder("file_path", FEED_FOLDERS[2019]))
    return _as_scan(read_csv(lines, FEED_FIELDS))


FEED_SCANS = (scan_fixed_width, scan_tsv, scan_csv)


def with_lineage(df: DataFrame, loaded_at: datetime, file_col: str = "ingest_file_name") -> DataFrame:
    """Adds ``ingested_at``, one load time for the whole run."""
    return df.withColumn("ingested_at", F.lit(loaded_at).cast("timestamp")).withColumnRenamed(
        file_col, "ingest_file_name"
    )


def load_time() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def ingest_batch_feeds(feed_lines: DataFrame, path: str, loaded_at: datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """Loads the three feeds into one raw dataset at ``path`` and reads it back.

    The 2017 feed replaces any earlier copy; the 2018 and 2019 feeds are
    appended, each refused if its columns differ from the dataset's. Every
    row carries its source file and the run's load time. Running it again
    replaces the dataset instead of doubling it.
    """
    when = loaded_at or load_time()
    spark = feed_lines.sparkSession
    for i, scan in enumerate(FEED_SCANS):
        rows = with_lineage(scan(feed_lines).drop("line_no"), when)
        if i == 0:
            write_dataset(rows, path, fmt)
        else:
            append_dataset(rows, path, fmt)
    return spark.read.format(fmt).load(path)


# Problems that keep a raw order line from becoming typed table rows, in
# alphabetical order.
ID_FIELDS = ("order_id", "customer_id", "sales_rep_id", "product_id")


def problems(raw: DataFrame) -> Column:
    """Sorted distinct problem names of one raw row; empty when it is clean."""

    def present_and_not(col: str, pattern: str) -> Column:
        return F.col(col).isNotNull() & ~F.col(col).rlike(pattern)

    bad_id = F.lit(False)
    for c in ID_FIELDS:
        bad_id = bad_id | F.col(c).isNull() | (F.length(c) != 36)
    checks = [
        ("bad_epoch", present_and_not("submitted_at", INTEGER_TEXT)),
        ("bad_id", bad_id),
        (
            "bad_price",
            F.col("product_sold_price").isNotNull()
            & (~F.col("product_sold_price").rlike(DECIMAL_TEXT) | to_cents("product_sold_price").isNull()),
        ),
        ("bad_quantity", present_and_not("product_quantity", INTEGER_TEXT)),
        ("bad_zip", present_and_not("sales_rep_zip", FIVE_DIGITS) | present_and_not("shipping_address_zip", FIVE_DIGITS)),
    ]
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))


def reject_bad_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with at least one problem, with the list of problem names."""
    out = raw.select(*FEED_FIELDS, "ingest_file_name", problems(raw).alias("reasons"))
    return out.filter(F.size("reasons") > 0)


def quarantine(rejected: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Writes rejected rows to a quarantine dataset and reads them back."""
    write_dataset(rejected, path, fmt)
    return rejected.sparkSession.read.format(fmt).load(path)


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Order lines delivered more than once, identical in all nineteen fields.

    Lineage is ignored and NULL equals NULL. ``files`` counts the distinct
    source files of the copies.
    """
    grouped = raw.groupBy(*FEED_FIELDS).agg(
        F.count("*").alias("copies"), F.count_distinct("ingest_file_name").alias("files")
    )
    return grouped.filter(F.col("copies") > 1).select("order_id", "product_id", "submitted_at", "copies", "files")


def file_year(path: Column | str) -> Column:
    """The feed year (2017, 2018 or 2019) from a path's feed folder."""
    p = F.col(path) if isinstance(path, str) else path
    year = F.lit(None).cast("int")
    for y, folder in FEED_FOLDERS.items():
        year = F.when(in_folder(p, folder), F.lit(y)).otherwise(year)
    return year


def late_rows(raw: DataFrame) -> DataFrame:
    """Orders found in a later year's file than the year they were submitted."""
    typed = raw.filter(F.col("submitted_at").rlike(INTEGER_TEXT)).select(
        "order_id",
        epoch_year("submitted_at").cast("int").alias("submitted_year"),
        file_year("ingest_file_name").alias("file_year"),
    )
    late = typed.filter(F.col("file_year") > F.col("submitted_year"))
    return late.groupBy("order_id", "submitted_year", "file_year").agg(F.count("*").alias("lines"))


def batch_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Feed lines of the three batch feed folders."""
    cond = F.lit(False)
    for folder in FEED_FOLDERS.values():
        cond = cond | in_folder("file_path", folder)
    return feed_lines.filter(cond)


def load_report(feed_lines: DataFrame, raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per feed file: lines landed, rows loaded and rejected, distinct orders."""
    lines = batch_feed_lines(feed_lines).groupBy("file_path").agg(F.count("*").alias("lines"))
    loaded = raw.groupBy(F.col("ingest_file_name").alias("file_path")).agg(
        F.count("*").alias("loaded"), F.count_distinct("order_id").alias("orders")
    )
    bad = rejected.groupBy(F.col("ingest_file_name").alias("file_path")).agg(F.count("*").alias("rejected"))
    out = lines.join(loaded, "file_path", "left").join(bad, "file_path", "left")
    return out.select(
        "file_path",
        "lines",
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


def ssn_format_conflicts(raw: DataFrame) -> DataFrame:
    """Reps whose SSN arrived both with and without hyphens."""
    rows = raw.filter(F.col("sales_rep_id").isNotNull() & F.col("sales_rep_ssn").isNotNull())
    hyphen = has_separator("sales_rep_ssn")
    counts = rows.groupBy("sales_rep_id").agg(
        F.count_if(hyphen).cast("bigint").alias("hyphen_lines"),
        F.count_if(~hyphen).cast("bigint").alias("plain_lines"),
    )
    return counts.filter((F.col("hyphen_lines") > 0) & (F.col("plain_lines") > 0))


def expected_loaded_lines(feed_lines: DataFrame) -> Column:
    """Aggregate: batch feed lines that are neither blank nor a delimited header."""
    header = (F.col("line_no") == 1) & (
        in_folder("file_path", FEED_FOLDERS[2018]) | in_folder("file_path", FEED_FOLDERS[2019])
    )
    batch = in_folder("file_path", FEED_FOLDERS[2017]) | in_folder("file_path", FEED_FOLDERS[2018]) | in_folder(
        "file_path", FEED_FOLDERS[2019]
    )
    return F.count_if(batch & ~is_blank("value") & ~header).cast("bigint")
