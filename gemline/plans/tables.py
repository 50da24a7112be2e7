"""Table builds: the rep and product dimensions, the order and line-item facts.

Each build is a pure ``DataFrame -> DataFrame`` function; the jobs save the
results as managed tables. Casting never throws: a value that cannot be
typed becomes NULL and is counted by the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemline.functions.money import catalogue_price, line_profit
from gemline.functions.parse import (
    digits_to_long,
    from_epoch,
    has_separator,
    month_key,
    parse_iso_timestamp,
    to_cents,
    to_int,
)
from gemline.operators.dedup import dedup
from gemline.operators.joins import join_dimension
from gemline.schemas import LINE_ITEMS, LINEAGE_FIELDS, ORDERS, PRODUCTS, SALES_REPS


def build_sales_reps(raw: DataFrame) -> DataFrame:
    """One row per distinct rep record.

    The hyphen flag is taken from the raw SSN before cleaning, and it is part
    of the record, so a rep seen in both SSN forms gives two rows.
    """
    reps = raw.select(
        "sales_rep_id",
        digits_to_long("sales_rep_ssn").alias("sales_rep_ssn"),
        "sales_rep_first_name",
        "sales_rep_last_name",
        "sales_rep_address",
        "sales_rep_city",
        "sales_rep_state",
        to_int("sales_rep_zip").alias("sales_rep_zip"),
        has_separator("sales_rep_ssn").alias("_error_ssn_format"),
        *LINEAGE_FIELDS,
    )
    return dedup(reps, LINEAGE_FIELDS).select(*SALES_REPS.fieldNames())


def build_orders(raw: DataFrame) -> DataFrame:
    """One row per distinct order record, with its submission month.

    An order re-sent in a later file collapses to one row; an order whose
    fields differ between its lines keeps a row per variant.
    """
    orders = raw.select(
        from_epoch("submitted_at").alias("submitted_at"),
        "order_id",
        "customer_id",
        "sales_rep_id",
        "shipping_address_attention",
        "shipping_address_address",
        "shipping_address_city",
        "shipping_address_state",
        to_int("shipping_address_zip").alias("shipping_address_zip"),
        *LINEAGE_FIELDS,
    )
    deduped = dedup(orders, LINEAGE_FIELDS)
    return deduped.withColumn("submitted_yyyy_mm", month_key("submitted_at")).select(*ORDERS.fieldNames())


def build_line_items(raw: DataFrame) -> DataFrame:
    """One typed row per raw order line; repeated lines stay repeated."""
    return raw.select(
        "order_id",
        "product_id",
        to_int("product_quantity").alias("product_quantity"),
        to_cents("product_sold_price").alias("product_sold_price"),
        *LINEAGE_FIELDS,
    )


def build_products(scanned: DataFrame) -> DataFrame:
    """Catalogue rows that have a price; a repeated element stays repeated."""
    return scanned.filter(F.col("price").isNotNull()).select(*PRODUCTS.fieldNames())


def product_line_items(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line items with their product's attributes and decimal catalogue prices.

    Unknown and unpriced products drop out; a product listed twice doubles
    its lines. The catalogue is a dimension and is broadcast when small.
    """
    joined = join_dimension(line_items.drop(*LINEAGE_FIELDS), products, "product_id")
    return joined.select(
        "order_id",
        "product_id",
        "product_quantity",
        "product_sold_price",
        "color",
        "model_name",
        "model_number",
        catalogue_price("base_price").alias("base_price"),
        F.col("color_adj").try_cast("decimal(10,1)").alias("color_adj"),
        F.col("size_adj").try_cast("decimal(10,2)").alias("size_adj"),
        catalogue_price("price").alias("price"),
        "size",
    )


STAR_COLUMNS = [
    "order_id",
    "product_id",
    "product_quantity",
    "product_sold_price",
    "submitted_at",
    "submitted_yyyy_mm",
    "customer_id",
    "sales_rep_id",
    "shipping_address_state",
    "sales_rep_first_name",
    "sales_rep_last_name",
    "_error_ssn_format",
    "color",
    "size",
    "price",
]


def sales_star(line_items: DataFrame, orders: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    """All four tables at line-item grain, by inner equality joins.

    NULL keys match nothing. The two facts meet in one shuffled join on
    order_id; reps and products are dimensions joined by broadcast, so the
    hot rep and the popular products never pile up in one task.
    """
    li = line_items.select("order_id", "product_id", "product_quantity", "product_sold_price")
    o = orders.select(
        "order_id", "submitted_at", "submitted_yyyy_mm", "customer_id", "sales_rep_id", "shipping_address_state"
    )
    r = reps.select("sales_rep_id", "sales_rep_first_name", "sales_rep_last_name", "_error_ssn_format")
    p = products.select("product_id", "color", "size", "price")
    star = li.join(o, "order_id")
    star = join_dimension(star, r, "sales_rep_id")
    star = join_dimension(star, p, "product_id")
    return star.select(*STAR_COLUMNS)


REP_VERSION_COLUMNS = [
    "sales_rep_id",
    "sales_rep_ssn",
    "sales_rep_first_name",
    "sales_rep_last_name",
    "sales_rep_address",
    "sales_rep_city",
    "sales_rep_state",
    "sales_rep_zip",
]


def sales_rep_history(raw: DataFrame) -> DataFrame:
    """Type-2 history of rep attributes with validity periods.

    A version is a distinct attribute combination of a rep (both SSN forms
    are one value); it is valid from its earliest submission until the next
    version's start. Rows are first collapsed to versions, so the window per
    rep runs over a handful of versions even for the busiest rep.
    """
    rows = raw.select(
        "sales_rep_id",
        digits_to_long("sales_rep_ssn").alias("sales_rep_ssn"),
        "sales_rep_first_name",
        "sales_rep_last_name",
        "sales_rep_address",
        "sales_rep_city",
        "sales_rep_state",
        to_int("sales_rep_zip").alias("sales_rep_zip"),
        from_epoch("submitted_at").alias("submitted_at"),
    ).filter(F.col("sales_rep_id").isNotNull() & F.col("submitted_at").isNotNull())
    versions = rows.groupBy(*REP_VERSION_COLUMNS).agg(F.min("submitted_at").alias("valid_from"))
    order = [F.col("valid_from").asc()] + [F.col(c).asc_nulls_first() for c in REP_VERSION_COLUMNS[1:]]
    w = Window.partitionBy("sales_rep_id").orderBy(*order)
    nxt = F.lead("valid_from").over(w)
    last = F.lead(F.lit(1)).over(w).isNull()
    return versions.select(*REP_VERSION_COLUMNS, "valid_from", nxt.alias("valid_to"), last.alias("is_current"))


# Streamed orders share the table builds' typing.


def stream_order_rows(parsed: DataFrame, loaded_at: F.Column | None = None) -> DataFrame:
    """Order rows from parsed order files, typed as the orders table."""
    ingested = loaded_at if loaded_at is not None else F.current_timestamp()
    ship = F.col("shippingAddress")
    submitted = parse_iso_timestamp("submittedAt")
    return parsed.select(
        submitted.alias("submitted_at"),
        month_key(submitted).alias("submitted_yyyy_mm"),
        F.col("orderId").alias("order_id"),
        F.col("customerID").alias("customer_id"),
        F.col("salesRepId").alias("sales_rep_id"),
        ship["attention"].alias("shipping_address_attention"),
        ship["address"].alias("shipping_address_address"),
        ship["city"].alias("shipping_address_city"),
        ship["state"].alias("shipping_address_state"),
        to_int(ship["zip"]).alias("shipping_address_zip"),
        F.col("file_path").alias("ingest_file_name"),
        ingested.cast("timestamp").alias("ingested_at"),
    )


def stream_line_item_rows(parsed: DataFrame, loaded_at: F.Column | None = None) -> DataFrame:
    """One line-item row per element of each order's products, in order.

    NULL or empty product lists give no rows; repeated products stay.
    """
    ingested = loaded_at if loaded_at is not None else F.current_timestamp()
    items = parsed.select("orderId", "file_path", F.explode("products").alias("p"))
    return items.select(
        F.col("orderId").alias("order_id"),
        F.col("p.productId").alias("product_id"),
        F.col("p.quantity").try_cast("int").alias("product_quantity"),
        F.col("p.soldPrice").try_cast("decimal(10,2)").alias("product_sold_price"),
        F.col("file_path").alias("ingest_file_name"),
        ingested.cast("timestamp").alias("ingested_at"),
    ).select(*LINE_ITEMS.fieldNames())


def landed_sales(raw: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold line of feed lines and parsed order files, with colour, size and price of its product.

    A line of an unknown or unpriced product keeps its row; a product that is
    listed twice doubles its lines.
    """
    loaded = F.current_timestamp()
    items = build_line_items(raw.withColumn("ingested_at", loaded)).unionByName(stream_line_item_rows(orders, loaded))
    known = build_products(products).select("product_id", "color", "size", catalogue_price("price").alias("price"))
    return join_dimension(items, known, "product_id", "left").select(
        "ingest_file_name", "order_id", "product_id", "product_quantity", "product_sold_price", "color", "size", "price"
    )


def sales_star_as_of(line_items: DataFrame, orders: DataFrame, reps: DataFrame, elements: DataFrame) -> DataFrame:
    """Every sold line once, with the rep's details as they were when its order was submitted.

    Each side is first reduced to one row for each id, so no join can multiply or
    drop a line: an order to its latest version, a rep to the list of versions
    (from :func:`sales_rep_history`), a product to its first catalogue element
    by file and place. Columns without a match are NULL.
    """
    version = F.struct("submitted_at", "customer_id", "sales_rep_id", "shipping_address_state")
    latest = orders.groupBy("order_id").agg(F.max(version).alias("order"))
    period = F.struct("valid_from", "valid_to", "sales_rep_last_name", "sales_rep_address", "sales_rep_city")
    versions = reps.groupBy("sales_rep_id").agg(F.collect_list(period).alias("versions"))
    first = elements.groupBy("product_id").agg(
        F.min_by(F.struct("color", "size", catalogue_price("price").alias("price")), F.struct("file_path", "element_no")).alias("product")
    )

    star = line_items.join(latest, "order_id", "left").select(
        "order_id", "product_id", "product_quantity", "product_sold_price", "order.*"
    )
    at = F.col("submitted_at")
    valid = F.filter("versions", lambda v: (v["valid_from"] <= at) & (v["valid_to"].isNull() | (at < v["valid_to"])))
    star = join_dimension(star, versions, "sales_rep_id", "left").withColumn("rep", F.get(valid, F.lit(0)))
    star = join_dimension(star, first, "product_id", "left")
    return star.select(
        "order_id",
        "product_id",
        "product_quantity",
        "product_sold_price",
        "submitted_at",
        "customer_id",
        "shipping_address_state",
        "sales_rep_id",
        "rep.sales_rep_last_name",
        "rep.sales_rep_address",
        "rep.sales_rep_city",
        "product.color",
        "product.size",
        "product.price",
        line_profit("product_sold_price", "product.price", "product_quantity").alias("profit"),
    )
