"""Table schemas shared by the batch jobs, the stream and the checks.

Every stored table has a fixed schema here. Raw feed fields stay strings until
the table builds type them, so a bad value is kept and reported instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nineteen fields of one order line, in feed order, with their width in the
# fixed-width 2017 feed. Positions are 1-based and consecutive (409 characters).
FIXED_WIDTH_LAYOUT: list[tuple[str, int]] = [
    ("submitted_at", 15),
    ("order_id", 40),
    ("customer_id", 40),
    ("sales_rep_id", 40),
    ("sales_rep_ssn", 15),
    ("sales_rep_first_name", 15),
    ("sales_rep_last_name", 15),
    ("sales_rep_address", 40),
    ("sales_rep_city", 20),
    ("sales_rep_state", 2),
    ("sales_rep_zip", 5),
    ("shipping_address_attention", 30),
    ("shipping_address_address", 40),
    ("shipping_address_city", 20),
    ("shipping_address_state", 2),
    ("shipping_address_zip", 5),
    ("product_id", 40),
    ("product_quantity", 5),
    ("product_sold_price", 20),
]

FEED_FIELDS: list[str] = [name for name, _ in FIXED_WIDTH_LAYOUT]


def fixed_width_positions(layout: list[tuple[str, int]] = FIXED_WIDTH_LAYOUT) -> dict[str, tuple[int, int]]:
    """Turns consecutive widths into ``name -> (start, length)``, 1-based."""
    positions: dict[str, tuple[int, int]] = {}
    start = 1
    for name, width in layout:
        positions[name] = (start, width)
        start += width
    return positions


LINEAGE_FIELDS: list[str] = ["ingest_file_name", "ingested_at"]

# Landing folders of the three yearly feeds, as they appear inside file paths.
FEED_FOLDERS: dict[int, str] = {2017: "2017.txt/", 2018: "2018.csv/", 2019: "2019.csv/"}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BATCHED_ORDERS = _struct(
    [(f, T.StringType()) for f in FEED_FIELDS]
    + [("ingest_file_name", T.StringType()), ("ingested_at", T.TimestampType())]
)

SALES_REPS = _struct(
    [
        ("sales_rep_id", T.StringType()),
        ("sales_rep_ssn", T.LongType()),
        ("sales_rep_first_name", T.StringType()),
        ("sales_rep_last_name", T.StringType()),
        ("sales_rep_address", T.StringType()),
        ("sales_rep_city", T.StringType()),
        ("sales_rep_state", T.StringType()),
        ("sales_rep_zip", T.IntegerType()),
        ("_error_ssn_format", T.BooleanType()),
        ("ingest_file_name", T.StringType()),
        ("ingested_at", T.TimestampType()),
    ]
)

ORDERS = _struct(
    [
        ("submitted_at", T.TimestampType()),
        ("submitted_yyyy_mm", T.StringType()),
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("sales_rep_id", T.StringType()),
        ("shipping_address_attention", T.StringType()),
        ("shipping_address_address", T.StringType()),
        ("shipping_address_city", T.StringType()),
        ("shipping_address_state", T.StringType()),
        ("shipping_address_zip", T.IntegerType()),
        ("ingest_file_name", T.StringType()),
        ("ingested_at", T.TimestampType()),
    ]
)

LINE_ITEMS = _struct(
    [
        ("order_id", T.StringType()),
        ("product_id", T.StringType()),
        ("product_quantity", T.IntegerType()),
        ("product_sold_price", T.DecimalType(10, 2)),
        ("ingest_file_name", T.StringType()),
        ("ingested_at", T.TimestampType()),
    ]
)

PRODUCTS = _struct(
    [
        ("product_id", T.StringType()),
        ("color", T.StringType()),
        ("model_name", T.StringType()),
        ("model_number", T.StringType()),
        ("base_price", T.DoubleType()),
        ("color_adj", T.DoubleType()),
        ("size_adj", T.DoubleType()),
        ("price", T.DoubleType()),
        ("size", T.StringType()),
    ]
)

PRODUCT_LINE_ITEMS = _struct(
    [
        ("order_id", T.StringType()),
        ("product_id", T.StringType()),
        ("product_quantity", T.IntegerType()),
        ("product_sold_price", T.DecimalType(10, 2)),
        ("color", T.StringType()),
        ("model_name", T.StringType()),
        ("model_number", T.StringType()),
        ("base_price", T.DecimalType(10, 2)),
        ("color_adj", T.DecimalType(10, 1)),
        ("size_adj", T.DecimalType(10, 2)),
        ("price", T.DecimalType(10, 2)),
        ("size", T.StringType()),
    ]
)

# One product element of the XML catalogue, as read by from_xml: attributes
# carry a leading underscore, the price element nests its attributes and amount.
# Numbers are read as text, since a bad one would blank the fields after it.
PRODUCT_XML = _struct(
    [
        ("_product_id", T.StringType()),
        ("color", T.StringType()),
        ("model_name", T.StringType()),
        ("model_number", T.StringType()),
        ("size", T.StringType()),
        (
            "price",
            _struct(
                [
                    ("_base_price", T.StringType()),
                    ("_color_adj", T.StringType()),
                    ("_size_adj", T.StringType()),
                    ("amount", T.StringType()),
                ]
            ),
        ),
    ]
)

# One streamed order file. Field names are matched exactly, case included.
ORDER_JSON = _struct(
    [
        ("customerID", T.StringType()),
        ("orderId", T.StringType()),
        ("salesRepId", T.StringType()),
        ("submittedAt", T.StringType()),
        (
            "products",
            T.ArrayType(
                _struct(
                    [
                        ("productId", T.StringType()),
                        ("quantity", T.LongType()),
                        ("soldPrice", T.DoubleType()),
                    ]
                )
            ),
        ),
        (
            "shippingAddress",
            _struct(
                [
                    ("address", T.StringType()),
                    ("attention", T.StringType()),
                    ("city", T.StringType()),
                    ("state", T.StringType()),
                    ("zip", T.StringType()),
                ]
            ),
        ),
    ]
)

# The landing tables that record raw files line by line, file by file and
# element by element.
FEED_LINES = _struct([("file_path", T.StringType()), ("line_no", T.LongType()), ("value", T.StringType())])
ORDER_EVENTS = _struct([("file_path", T.StringType()), ("arrived_at", T.TimestampType()), ("body", T.StringType())])
CATALOG_XML = _struct([("file_path", T.StringType()), ("element_no", T.LongType()), ("xml", T.StringType())])

# Valid character lengths of cleaned raw fields.
FIELD_LENGTHS: dict[str, tuple[int, ...]] = {
    "submitted_at": (10,),
    "order_id": (36,),
    "customer_id": (36,),
    "sales_rep_id": (36,),
    "sales_rep_ssn": (9, 11),
    "sales_rep_state": (2,),
    "sales_rep_zip": (5,),
    "shipping_address_zip": (5,),
    "product_id": (36,),
}

# Month range of the batch history.
FIRST_MONTH = "2017-01"
LAST_MONTH = "2019-12"


def same_columns(a: T.StructType, b: T.StructType) -> bool:
    """True when both schemas hold the same (name, type) pairs, in any order.

    Nullability is ignored: Spark marks most read-back columns nullable.
    """

    def pairs(s: T.StructType) -> set[tuple[str, str]]:
        return {(f.name, f.dataType.simpleString()) for f in s.fields}

    return pairs(a) == pairs(b)
