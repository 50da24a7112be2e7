"""Feed parsing and typing on hand-built rows, odd ones included."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gemline.functions import parse
from gemline.functions.text import clean_string
from gemline.plans import feeds
from gemline.schemas import FEED_FIELDS, FIXED_WIDTH_LAYOUT, fixed_width_positions
from gemline.sources.json import parse_orders
from gemline.sources.xml import read_product_elements

LINES = "file_path string, line_no bigint, value string"


def _fixed(values: dict[str, str]) -> str:
    """A fixed-width line; each value is placed left-padded in its field."""
    out = []
    for name, width in FIXED_WIDTH_LAYOUT:
        out.append(values.get(name, "")[:width].rjust(width))
    return "".join(out)


def test_fixed_width_fields_padding_and_short_lines(spark):
    full = _fixed({"submitted_at": "1491371609", "sales_rep_last_name": "Wentoövarquin", "product_id": "p" * 40})
    right_padded = full[:15] + "abc".ljust(40) + full[55:]
    short = full[:130]
    rows = [
        ("raw/orders/batch/2017.txt/part-0.txt", 1, full),
        ("raw/orders/batch/2017.txt/part-0.txt", 2, right_padded),
        ("raw/orders/batch/2017.txt/part-0.txt", 3, short),
        ("raw/orders/batch/2017.txt/part-0.txt", 4, "   "),
        ("raw/orders/batch/2017.txt/part-0.txt", 5, ""),
        ("raw/orders/batch/2018.csv/part-0.csv", 1, full),
    ]
    out = {r["line_no"]: r for r in feeds.scan_fixed_width(spark.createDataFrame(rows, LINES)).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1]["submitted_at"] == "1491371609"
    assert out[1]["sales_rep_last_name"] == "Wentoövarquin"
    assert out[1]["product_id"] == "p" * 40
    assert out[1]["order_id"] is None
    assert out[2]["order_id"] == "abc"
    assert out[3]["product_sold_price"] is None
    assert out[1]["ingest_file_name"].endswith("part-0.txt")


def test_positions_are_consecutive_and_cover_the_line():
    pos = fixed_width_positions()
    assert pos["submitted_at"] == (1, 15)
    assert pos["product_sold_price"] == (390, 20)
    assert sum(w for _, w in FIXED_WIDTH_LAYOUT) == 409


def test_tsv_nulls_padding_and_missing_fields(spark):
    header = "\t".join(FEED_FIELDS)
    values = ["1533825790", " null ", "Null", "null", "", " x y ", "NULL"] + ["v"] * 12
    rows = [
        ("raw/orders/batch/2018.csv/part-0.csv", 1, header),
        ("raw/orders/batch/2018.csv/part-0.csv", 2, "\t".join(values)),
        ("raw/orders/batch/2018.csv/part-0.csv", 3, "1\t2"),
        ("raw/orders/batch/2018.csv/part-0.csv", 4, "  "),
    ]
    out = {r["line_no"]: r for r in feeds.scan_tsv(spark.createDataFrame(rows, LINES)).collect()}
    assert sorted(out) == [2, 3]
    r = out[2]
    assert r["order_id"] is None and r["customer_id"] == "Null" and r["sales_rep_id"] is None
    assert r["sales_rep_ssn"] is None and r["sales_rep_first_name"] == "x y" and r["sales_rep_last_name"] == "NULL"
    assert out[3]["order_id"] == "2" and out[3]["customer_id"] is None


def test_csv_quoting(spark):
    rows = [
        ("raw/orders/batch/2019.csv/part-0.csv", 1, "submittedAt,orderId,customerId"),
        ("raw/orders/batch/2019.csv/part-0.csv", 2, '1,"a, b","say ""hi""",""," null ",tail'),
    ]
    r = feeds.scan_csv(spark.createDataFrame(rows, LINES)).collect()[0]
    assert r["order_id"] == "a, b"
    assert r["customer_id"] == 'say "hi"'
    assert r["sales_rep_id"] is None
    assert r["sales_rep_ssn"] is None
    assert r["sales_rep_first_name"] == "tail"
    assert r["product_sold_price"] is None


def test_cleaning_keeps_tabs_and_only_trims_spaces(spark):
    df = spark.createDataFrame([(" a ",), ("\ta",), ("null",), ("NULL",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(clean_string("v")).collect()]
    assert got == ["a", "\ta", None, "NULL", None, None]


@pytest.mark.parametrize(
    "text,as_int,as_cents",
    [
        ("02134", 2134, Decimal("2134.00")),
        ("3.0", None, Decimal("3.00")),
        ("x", None, None),
        ("-7", -7, Decimal("-7.00")),
        ("+8", 8, Decimal("8.00")),
        ("1.005", None, Decimal("1.01")),
        ("-1.005", None, Decimal("-1.01")),
        ("99999999.99", None, Decimal("99999999.99")),
        ("99999999.995", None, None),
        ("123456789", 123456789, None),
        ("1e3", None, None),
        ("99999999999", None, None),
        (None, None, None),
    ],
)
def test_strict_numbers(spark, text, as_int, as_cents):
    row = spark.createDataFrame([(text,)], "v string").select(parse.to_int("v"), parse.to_cents("v")).first()
    assert row[0] == as_int
    assert row[1] == as_cents


def test_epochs_and_iso_times(spark):
    df = spark.createDataFrame(
        [("1491371609", "2020-01-03T08:14:13Z"), ("abc", "2020-02-21T00:19:45.838+00:00"), ("99999999999999999", "2020-01-17 18:37:01"),
         ("1577836799", "2020-01-03"), (None, "")],
        "e string, s string",
    )
    rows = df.select(parse.from_epoch("e").cast("string"), parse.month_key(parse.from_epoch("e")), parse.parse_iso_timestamp("s").cast("string")).collect()
    assert rows[0][0] == "2017-04-05 05:53:29" and rows[0][1] == "2017-04"
    assert rows[1][0] is None and rows[1][2] == "2020-02-21 00:19:45.838"
    assert rows[2][0] is None and rows[2][2] == "2020-01-17 18:37:01"
    assert rows[3][1] == "2019-12" and rows[3][2] is None
    assert rows[4][0] is None and rows[4][2] is None


def test_ssn_flag_before_cleaning(spark):
    df = spark.createDataFrame([("983-33-2766",), ("983332766",), (None,), ("12-x",)], "s string")
    rows = df.select(parse.has_separator("s"), parse.digits_to_long("s")).collect()
    assert [tuple(r) for r in rows] == [(True, 983332766), (False, 983332766), (False, None), (True, None)]


def test_json_wrong_type_leaf_and_invalid_bodies(spark):
    # Order bodies made up for the test.
    bodies = [
        ("a.json", '{"customerID": "c", "orderId": "o", "products": [{"productId": "p", "quantity": 4, "soldPrice": "1.0"}]}'),
        ("b.json", '{"customerId": "c", "orderId": "o2", "products": []}'),
        ("c.json", '{"customerID": "c", "orderId": "o3", "products": [{"productId": "p", "quan'),
        ("d.json", "[1, 2]"),
    ]
    out = {r["file_path"]: r for r in parse_orders(spark.createDataFrame(bodies, "file_path string, body string")).collect()}
    assert sorted(out) == ["a.json", "b.json"]
    assert out["a.json"]["products"][0]["productId"] == "p" and out["a.json"]["products"][0]["soldPrice"] is None
    assert out["b.json"]["customerID"] is None and out["b.json"]["products"] == []


def test_xml_elements(spark):
    xml = [
        ('<product product_id="x1">\n <color> green </color><model_name>a &amp; b</model_name><model_number>007</model_number>'
         '<size>small</size><price base_price="1.5" color_adj="1.10" size_adj="0.9"><amount>1.49</amount></price></product>',),
        ('<product product_id="x2"><color>red</color></product>',),
    ]
    rows = read_product_elements(spark.createDataFrame(xml, "xml string")).collect()
    assert tuple(rows[0]) == ("x1", "green", "a & b", "007", 1.5, 1.1, 0.9, 1.49, "small")
    assert rows[1]["price"] is None and rows[1]["model_number"] is None


def test_reject_reasons_sorted_and_distinct(spark):
    base = {f: "v" for f in FEED_FIELDS}
    base.update(
        submitted_at="12x", order_id="o" * 36, customer_id="c" * 36, sales_rep_id="r" * 36, product_id="p" * 37,
        product_quantity="3.0", product_sold_price="1e3", sales_rep_zip="0213", shipping_address_zip="02134",
    )
    clean = dict(base, submitted_at="1", product_id="p" * 36, product_quantity="3", product_sold_price="2.50", sales_rep_zip="02134")
    schema = ", ".join(f"{f} string" for f in FEED_FIELDS) + ", ingest_file_name string"
    df = spark.createDataFrame([tuple(base[f] for f in FEED_FIELDS) + ("f",), tuple(clean[f] for f in FEED_FIELDS) + ("f",)], schema)
    out = feeds.reject_bad_rows(df).collect()
    assert len(out) == 1
    assert out[0]["reasons"] == ["bad_epoch", "bad_id", "bad_price", "bad_quantity", "bad_zip"]


def test_file_year_from_folder(spark):
    df = spark.createDataFrame([("raw/orders/batch/2018.csv/p.csv",), ("x/2017.txt/p",), ("other",)], "p string")
    assert [r[0] for r in df.select(feeds.file_year(F.col("p"))).collect()] == [2018, 2017, None]


def test_json_leaves_of_other_types_are_null_and_keep_the_rest(spark):
    body = (
        '{"customerID": true, "orderId": 123, "salesRepId": "r", "products": [{"productId": "a", "quantity": 2, '
        '"soldPrice": "NaN"}, 7, {"productId": "b", "quantity": 1.5, "soldPrice": 3}], "shippingAddress": "x"}'
    )
    row = parse_orders(spark.createDataFrame([(body,)], "body string")).first()
    assert (row["customerID"], row["orderId"], row["salesRepId"], row["shippingAddress"]) == (None, None, "r", None)
    assert [p and tuple(p) for p in row["products"]] == [("a", 2, None), None, ("b", None, 3.0)]


def test_a_bad_price_keeps_the_other_fields_of_a_product(spark):
    xml = (
        '<product product_id="p"><color>red</color><price base_price="abc" color_adj="1.1" size_adj="0.9">'
        "<amount>5.5</amount></price><size>small</size></product>"
    )
    row = read_product_elements(spark.createDataFrame([(xml,)], "xml string")).first()
    assert (row["base_price"], row["color_adj"], row["price"], row["size"]) == (None, 1.1, 5.5, "small")


def test_offsets_without_colon_and_trailing_line_breaks(spark):
    texts = ["2020-01-01T02:00:00+0200", "2020-01-01T02:00:00+02", "2020-01-01T00:00:00Z", "2020-01-01T00:00:00Z\n"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(parse.parse_iso_timestamp("t").cast("string"))
    assert [r[0] for r in times.collect()] == ["2020-01-01 00:00:00"] * 3 + [None]
    assert spark.createDataFrame([("12\r",), ("12\n",), ("12",)], "t string").select(parse.to_int("t")).collect() == [(None,), (None,), (12,)]
