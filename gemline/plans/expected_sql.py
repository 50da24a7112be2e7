"""Expected answers in DuckDB SQL, written straight from the table rules.

Each constant is one SQL statement over the landing tables registered as
views (``feed_lines``, ``order_events``, ``catalog_xml``). The tests run them
next to the Spark jobs and compare the results as multisets. Queries whose
output holds a load time have no entry here.
"""

from __future__ import annotations

from gemline.schemas import FEED_FIELDS, FIXED_WIDTH_LAYOUT, fixed_width_positions

INT_RE = "[+-]?[0-9]+"
DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
ISO_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"


def _clean(x: str) -> str:
    return f"CASE WHEN trim({x}, ' ') IN ('', 'null') THEN NULL ELSE trim({x}, ' ') END"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{INT_RE}') THEN TRY_CAST({x} AS INTEGER) END"


def _long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{INT_RE}') THEN TRY_CAST({x} AS BIGINT) END"


def _cents(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{DEC_RE}') THEN TRY_CAST({x} AS DECIMAL(10,2)) END"


def _epoch(x: str) -> str:
    s = _long(x)
    return f"CASE WHEN ({s}) BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(({s}) * 1000000) END"


def _iso(x: str) -> str:
    zoned = f"CASE WHEN regexp_matches({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {x} ELSE {x} || '+00:00' END"
    return (
        f"CASE WHEN regexp_full_match({x}, '{ISO_RE}') "
        f"THEN (TRY_CAST({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END"
    )


def _unquote(x: str) -> str:
    return (
        f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
        f"THEN replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END"
    )


_POS = fixed_width_positions(FIXED_WIDTH_LAYOUT)
_FW = ", ".join(f"{_clean(f'substring(value, {s}, {w})')} AS {n}" for n, (s, w) in _POS.items())
_TSV = ", ".join(f"{_clean(f'string_split(value, chr(9))[{i + 1}]')} AS {n}" for i, n in enumerate(FEED_FIELDS))
_CSV = ", ".join(f"{_clean(_unquote(f'f[{i + 1}]'))} AS {n}" for i, n in enumerate(FEED_FIELDS))
_FIELDS = ", ".join(FEED_FIELDS)

SCANS = f"""
fw AS (
  SELECT {_FW}, file_path AS ingest_file_name, line_no FROM feed_lines
  WHERE contains(file_path, '/2017.txt/') AND trim(value, ' ') <> ''
),
tsv AS (
  SELECT {_TSV}, file_path AS ingest_file_name, line_no FROM feed_lines
  WHERE contains(file_path, '/2018.csv/') AND line_no > 1 AND trim(value, ' ') <> ''
),
csv_split AS (
  SELECT file_path, line_no, regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f FROM feed_lines
  WHERE contains(file_path, '/2019.csv/') AND line_no > 1 AND trim(value, ' ') <> ''
),
csv AS (SELECT {_CSV}, file_path AS ingest_file_name, line_no FROM csv_split),
raw AS (
  SELECT {_FIELDS}, ingest_file_name FROM fw
  UNION ALL SELECT {_FIELDS}, ingest_file_name FROM tsv
  UNION ALL SELECT {_FIELDS}, ingest_file_name FROM csv
)"""

TABLES = f"""{SCANS},
reps AS (
  SELECT DISTINCT sales_rep_id, {_long("replace(sales_rep_ssn, '-', '')")} AS sales_rep_ssn,
    sales_rep_first_name, sales_rep_last_name, sales_rep_address, sales_rep_city, sales_rep_state,
    {_int("sales_rep_zip")} AS sales_rep_zip, coalesce(contains(sales_rep_ssn, '-'), false) AS _error_ssn_format
  FROM raw
),
batch_orders AS (
  SELECT *, strftime(submitted_at, '%Y-%m') AS submitted_yyyy_mm FROM (
    SELECT DISTINCT {_epoch("submitted_at")} AS submitted_at, order_id, customer_id, sales_rep_id,
      shipping_address_attention, shipping_address_address, shipping_address_city, shipping_address_state,
      {_int("shipping_address_zip")} AS shipping_address_zip
    FROM raw)
),
batch_items AS (
  SELECT order_id, product_id, {_int("product_quantity")} AS product_quantity,
    {_cents("product_sold_price")} AS product_sold_price
  FROM raw
),
scanned AS (
  SELECT
    nullif(regexp_extract(xml, '<product[^>]*product_id="([^"]*)"', 1), '') AS product_id,
    {", ".join(f"trim(nullif(regexp_extract(xml, '<{t}>([^<]*)</{t}>', 1), ''), ' ' || chr(9) || chr(10) || chr(13)) AS {t}" for t in ("color", "model_name", "model_number"))},
    TRY_CAST(nullif(regexp_extract(xml, '<price[^>]*base_price="([^"]*)"', 1), '') AS DOUBLE) AS base_price,
    TRY_CAST(nullif(regexp_extract(xml, '<price[^>]*color_adj="([^"]*)"', 1), '') AS DOUBLE) AS color_adj,
    TRY_CAST(nullif(regexp_extract(xml, '<price[^>]*size_adj="([^"]*)"', 1), '') AS DOUBLE) AS size_adj,
    TRY_CAST(nullif(trim(regexp_extract(xml, '<amount>([^<]*)</amount>', 1)), '') AS DOUBLE) AS price,
    trim(nullif(regexp_extract(xml, '<size>([^<]*)</size>', 1), ''), ' ' || chr(9) || chr(10) || chr(13)) AS size
  FROM catalog_xml
),
products AS (SELECT * FROM scanned WHERE price IS NOT NULL),
files AS (
  SELECT file_path, any_value(arrived_at AT TIME ZONE 'UTC') AS arrived_at, any_value(body) AS body
  FROM order_events GROUP BY file_path
),
good_files AS (SELECT * FROM files WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
stream_orders AS (
  SELECT {_iso("json_extract_string(body, '$.submittedAt')")} AS submitted_at,
    json_extract_string(body, '$.orderId') AS order_id,
    json_extract_string(body, '$.customerID') AS customer_id,
    json_extract_string(body, '$.salesRepId') AS sales_rep_id,
    json_extract_string(body, '$.shippingAddress.attention') AS shipping_address_attention,
    json_extract_string(body, '$.shippingAddress.address') AS shipping_address_address,
    json_extract_string(body, '$.shippingAddress.city') AS shipping_address_city,
    json_extract_string(body, '$.shippingAddress.state') AS shipping_address_state,
    {_int("json_extract_string(body, '$.shippingAddress.zip')")} AS shipping_address_zip,
    file_path
  FROM good_files
),
stream_elems AS (
  SELECT file_path, json_extract_string(body, '$.orderId') AS order_id, unnest(json_extract(body, '$.products[*]')) AS p
  FROM good_files WHERE json_type(body, '$.products') = 'ARRAY'
),
stream_items AS (
  SELECT order_id, json_extract_string(p, '$.productId') AS product_id,
    CASE WHEN json_type(p, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(p, '$.quantity') AS INTEGER) END AS product_quantity,
    CASE WHEN json_type(p, '$.soldPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN TRY_CAST(TRY_CAST(json_extract(p, '$.soldPrice') AS DOUBLE) AS DECIMAL(10,2)) END AS product_sold_price,
    file_path
  FROM stream_elems
),
orders_all AS (
  SELECT submitted_at, strftime(submitted_at, '%Y-%m') AS submitted_yyyy_mm, order_id, customer_id, sales_rep_id,
    shipping_address_attention, shipping_address_address, shipping_address_city, shipping_address_state,
    shipping_address_zip FROM stream_orders
  UNION ALL SELECT submitted_at, submitted_yyyy_mm, order_id, customer_id, sales_rep_id,
    shipping_address_attention, shipping_address_address, shipping_address_city, shipping_address_state,
    shipping_address_zip FROM batch_orders
),
items_all AS (
  SELECT order_id, product_id, product_quantity, product_sold_price FROM batch_items
  UNION ALL SELECT order_id, product_id, product_quantity, product_sold_price FROM stream_items
),
star AS (
  SELECT li.order_id, li.product_id, li.product_quantity, li.product_sold_price, o.submitted_at, o.submitted_yyyy_mm,
    o.customer_id, o.sales_rep_id, o.shipping_address_state, r.sales_rep_first_name, r.sales_rep_last_name,
    r._error_ssn_format, p.color, p.size, p.price,
    CAST(p.price AS DECIMAL(10,2)) AS catalogue_price,
    CAST(li.product_sold_price * li.product_quantity AS DECIMAL(18,2)) AS amount,
    CAST((li.product_sold_price - CAST(p.price AS DECIMAL(10,2))) * li.product_quantity AS DECIMAL(18,2)) AS profit
  FROM items_all li JOIN orders_all o ON li.order_id = o.order_id
  JOIN reps r ON o.sales_rep_id = r.sales_rep_id
  JOIN products p ON li.product_id = p.product_id
)"""


def _with(body: str, extra: str = "") -> str:
    return f"WITH {TABLES}{extra}\n{body}"


SCAN_FIXED_WIDTH = f"WITH {SCANS}\nSELECT * FROM fw"
SCAN_TSV = f"WITH {SCANS}\nSELECT * FROM tsv"
SCAN_CSV = f"WITH {SCANS}\nSELECT * FROM csv"

SCAN_XML = _with("SELECT product_id, color, model_name, model_number, base_price, color_adj, size_adj, price, size FROM scanned")
BUILD_PRODUCTS = _with("SELECT product_id, color, model_name, model_number, base_price, color_adj, size_adj, price, size FROM products")

ORDERS_PER_STATE_AFTER_STREAM = _with(
    "SELECT shipping_address_state, CAST(count(*) AS BIGINT) AS count FROM orders_all GROUP BY 1"
)

MONTHLY_SALES_BY_STATE = _with("""
SELECT o.submitted_yyyy_mm, o.shipping_address_state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
  CAST(sum(li.product_quantity) AS BIGINT) AS units,
  CAST(sum(CAST(li.product_sold_price * li.product_quantity AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM items_all li JOIN orders_all o ON li.order_id = o.order_id GROUP BY 1, 2""")

ORDER_TOTALS = _with("""
SELECT order_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(product_quantity) AS BIGINT) AS units,
  CAST(sum(CAST(product_sold_price * product_quantity AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM items_all WHERE order_id IS NOT NULL GROUP BY 1""")

TOP_TEN_PRODUCTS_BY_REVENUE = _with("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank, * FROM (
  SELECT product_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(product_quantity) AS BIGINT) AS units,
    CAST(sum(CAST(product_sold_price * product_quantity AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
  FROM items_all WHERE product_id IS NOT NULL GROUP BY 1)
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10""")

CUSTOMER_ORDER_SUMMARY = _with("""
SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, min(submitted_at) AS first_order_at,
  max(submitted_at) AS last_order_at, CAST(count(DISTINCT shipping_address_state) AS BIGINT) AS ship_states
FROM orders_all WHERE customer_id IS NOT NULL GROUP BY 1""")

CUSTOMERS_PER_STATE = _with("""
SELECT shipping_address_state, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(count(*) AS BIGINT) AS orders
FROM orders_all WHERE customer_id IS NOT NULL GROUP BY 1""")

PROFIT_BY_COLOR_SIZE = _with("""
SELECT color, size, CAST(count(*) AS BIGINT) AS lines, CAST(sum(product_quantity) AS BIGINT) AS units,
  CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, CAST(sum(profit) AS DECIMAL(18,2)) AS profit
FROM star GROUP BY 1, 2""")

LINE_PROFIT = _with("""
SELECT order_id, product_id, sales_rep_id, product_quantity, product_sold_price, catalogue_price AS price, profit
FROM star""")

REP_LEADERBOARD = _with("""
SELECT *, CAST(CASE WHEN profit IS NOT NULL THEN rank() OVER (ORDER BY profit DESC NULLS LAST) END AS INTEGER) AS profit_rank
FROM (
  SELECT sales_rep_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(product_quantity) AS BIGINT) AS units,
    CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, CAST(sum(profit) AS DECIMAL(18,2)) AS profit
  FROM star GROUP BY 1)""")

SALE_PRICE_STATS_GRID = _with("""
SELECT color, shipping_address_state, _error_ssn_format, CAST(count(*) AS BIGINT) AS lines,
  CAST(round(CAST(sum(product_sold_price) AS DECIMAL(38,10)) / count(product_sold_price), 6) AS DECIMAL(14,6)) AS avg_price,
  min(product_sold_price) AS min_price, max(product_sold_price) AS max_price
FROM star GROUP BY 1, 2, 3""")

GREEN_NC_FLAGGED_PRICE_STATS = _with("""
SELECT CAST(count(*) AS BIGINT) AS lines,
  CAST(round(CAST(sum(product_sold_price) AS DECIMAL(38,10)) / count(product_sold_price), 6) AS DECIMAL(14,6)) AS avg_price,
  min(product_sold_price) AS min_price, max(product_sold_price) AS max_price
FROM star WHERE color = 'green' AND shipping_address_state = 'NC' AND _error_ssn_format""")

BUILD_SALES_REPS_RECORDS = _with("SELECT * FROM reps")

LATE_FEED_ROWS = _with("""
SELECT order_id, CAST(year(submitted_at) AS INTEGER) AS submitted_year, file_year, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT order_id, make_timestamp(TRY_CAST(submitted_at AS BIGINT) * 1000000) AS submitted_at,
    CASE WHEN contains(ingest_file_name, '/2017.txt/') THEN 2017 WHEN contains(ingest_file_name, '/2018.csv/') THEN 2018
         WHEN contains(ingest_file_name, '/2019.csv/') THEN 2019 END AS file_year
  FROM raw WHERE regexp_full_match(submitted_at, '[+-]?[0-9]+')
    AND TRY_CAST(submitted_at AS BIGINT) BETWEEN -62135596800 AND 253402300799)
WHERE file_year > year(submitted_at) GROUP BY 1, 2, 3""")

DUPLICATE_LINE_ITEMS = _with(f"""
SELECT order_id, product_id, submitted_at, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT ingest_file_name) AS BIGINT) AS files
FROM raw GROUP BY {_FIELDS} HAVING count(*) > 1""")

REP_SSN_FORMAT_CONFLICTS = _with("""
SELECT sales_rep_id, CAST(count(*) FILTER (WHERE contains(sales_rep_ssn, '-')) AS BIGINT) AS hyphen_lines,
  CAST(count(*) FILTER (WHERE NOT contains(sales_rep_ssn, '-')) AS BIGINT) AS plain_lines
FROM raw WHERE sales_rep_id IS NOT NULL AND sales_rep_ssn IS NOT NULL GROUP BY 1
HAVING hyphen_lines > 0 AND plain_lines > 0""")

LANDING_INVENTORY = """
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, CAST(count(DISTINCT file_path) AS BIGINT) AS files,
  CAST(count(*) AS BIGINT) AS rows
FROM (SELECT file_path FROM feed_lines UNION ALL SELECT file_path FROM order_events UNION ALL SELECT file_path FROM catalog_xml)
GROUP BY 1"""

CATALOG_DUPLICATES = _with("""
SELECT product_id, CAST(count(*) AS BIGINT) AS elements,
  count(DISTINCT (color, model_name, model_number, base_price, color_adj, size_adj, price, size)) = 1 AS identical
FROM scanned WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1""")

CATALOG_PRICE_CHECK = _with("""
SELECT product_id, price, CAST(expected AS DOUBLE) AS expected_price FROM (
  SELECT product_id, price, round(CAST(base_price AS DECIMAL(18,6)) * CAST(color_adj AS DECIMAL(12,6)) * CAST(size_adj AS DECIMAL(12,6)), 2) AS expected
  FROM scanned WHERE price IS NOT NULL AND base_price IS NOT NULL AND color_adj IS NOT NULL AND size_adj IS NOT NULL)
WHERE abs(CAST(price AS DECIMAL(18,6)) - expected) > 0.01""")

UNPRICED_PRODUCTS = _with("""
SELECT s.product_id, s.model_name, s.model_number,
  CAST((SELECT count(*) FROM items_all li WHERE li.product_id = s.product_id) AS BIGINT) AS lines_sold
FROM scanned s WHERE s.price IS NULL""")

ORPHAN_LINE_ITEMS = _with("""
SELECT order_id, product_id, reason FROM (
  SELECT li.order_id, li.product_id,
    CASE WHEN li.order_id IS NULL OR li.order_id NOT IN (SELECT order_id FROM orders_all WHERE order_id IS NOT NULL) THEN 'no_order'
         WHEN li.product_id IS NULL OR li.product_id NOT IN (SELECT product_id FROM scanned WHERE product_id IS NOT NULL) THEN 'unknown_product'
         WHEN li.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unpriced_product' END AS reason
  FROM items_all li)
WHERE reason IS NOT NULL""")

MONTH_COVERAGE = _with("""
SELECT coalesce(e.month, a.month) AS month, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows,
  CASE WHEN e.month IS NULL THEN 'unexpected' WHEN a.rows IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM (SELECT strftime(d, '%Y-%m') AS month FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 MONTH) t(d)) e
FULL JOIN (SELECT submitted_yyyy_mm AS month, count(*) AS rows FROM batch_orders WHERE submitted_yyyy_mm IS NOT NULL GROUP BY 1) a
ON e.month = a.month""")

COMPARE_ORDERS_PER_STATE = _with(
    """
SELECT 'only_actual' AS side, * FROM (SELECT * FROM actual EXCEPT ALL SELECT * FROM expected)
UNION ALL SELECT 'only_expected' AS side, * FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM actual)""",
    """,
actual AS (SELECT shipping_address_state, CAST(count(*) AS BIGINT) AS count FROM orders_all GROUP BY 1),
expected AS (SELECT shipping_address_state, CAST(count(*) AS BIGINT) AS count FROM batch_orders GROUP BY 1)""",
)

STREAM_ORDERS_PER_STATE = _with(
    "SELECT shipping_address_state, CAST(count(*) AS BIGINT) AS count FROM stream_orders GROUP BY 1"
)

STREAM_DAILY_SALES = _with("""
SELECT CAST(o.submitted_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders, CAST(sum(l.units) AS BIGINT) AS units,
  CAST(sum(l.revenue) AS DECIMAL(18,2)) AS revenue
FROM stream_orders o LEFT JOIN (
  SELECT file_path, sum(product_quantity) AS units,
    sum(CAST(product_sold_price * product_quantity AS DECIMAL(18,2))) AS revenue
  FROM stream_items GROUP BY 1) l ON o.file_path = l.file_path
WHERE o.submitted_at IS NOT NULL GROUP BY 1""")

LATE_STREAM_FILES = _with("""
SELECT file_path, order_id, submitted_at, arrived_at,
  CAST(floor((epoch_us(arrived_at) - epoch_us(submitted_at)) / 3600000000) AS BIGINT) AS delay_hours
FROM (SELECT f.file_path, s.order_id, s.submitted_at, f.arrived_at FROM good_files f JOIN stream_orders s USING (file_path))
WHERE submitted_at IS NOT NULL AND epoch_us(arrived_at) - epoch_us(submitted_at) > 86400000000""")



def _count_if(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT)"


_LENGTHS = {
    "submitted_at": (10,), "order_id": (36,), "customer_id": (36,), "sales_rep_id": (36,),
    "sales_rep_ssn": (9, 11), "sales_rep_state": (2,), "sales_rep_zip": (5,), "shipping_address_zip": (5,), "product_id": (36,),
}
_FOLDERS = {2017: "2017.txt/", 2018: "2018.csv/", 2019: "2019.csv/"}
_RULES = (
    [("padding", f, "0", _count_if(f"{f} <> trim({f}, ' ')")) for f in FEED_FIELDS]
    + [("empty", f, "0", _count_if(f"{f} = ''")) for f in FEED_FIELDS]
    + [("null_token", f, "0", _count_if(f"{f} = 'null'")) for f in FEED_FIELDS]
    + [("length", f, "0", _count_if(f"length({f}) NOT IN ({', '.join(map(str, ns))})")) for f, ns in _LENGTHS.items()]
    + [
        ("source_file", str(y), "0", _count_if(f"year(({_epoch('submitted_at')})) = {y} AND NOT contains(ingest_file_name, '{d}')"))
        for y, d in _FOLDERS.items()
    ]
)
VALIDATE_RAW_DATASET = _with(
    """SELECT "check", subject, expected, observed, CASE WHEN observed = expected THEN 'passed' ELSE 'failed' END AS status FROM ("""
    + " UNION ALL ".join(
        f"""SELECT '{c}' AS "check", '{sub}' AS subject, CAST({e} AS BIGINT) AS expected, {o} AS observed FROM raw"""
        for c, sub, e, o in _RULES
    )
    + ")"
)

BUILT_TABLE_CHECKS = _with("""
SELECT "check", subject, expected, observed, CASE WHEN observed = expected THEN 'passed' ELSE 'failed' END AS status FROM (
  SELECT 'not_null' AS "check", 'orders.submitted_at' AS subject, CAST(0 AS BIGINT) AS expected, CAST(count(*) FILTER (WHERE submitted_at IS NULL) AS BIGINT) AS observed FROM batch_orders
  UNION ALL SELECT 'not_null', 'orders.shipping_address_zip', 0, count(*) FILTER (WHERE shipping_address_zip IS NULL) FROM batch_orders
  UNION ALL SELECT 'months', 'orders', 36, count(DISTINCT submitted_yyyy_mm) FROM batch_orders
  UNION ALL SELECT 'not_null', 'sales_reps.sales_rep_ssn', 0, count(*) FILTER (WHERE sales_rep_ssn IS NULL) FROM reps
  UNION ALL SELECT 'not_null', 'sales_reps.sales_rep_zip', 0, count(*) FILTER (WHERE sales_rep_zip IS NULL) FROM reps
  UNION ALL SELECT 'flagged_reps', 'sales_reps', (SELECT count(DISTINCT sales_rep_id) FROM raw WHERE contains(sales_rep_ssn, '-')),
    count(DISTINCT sales_rep_id) FILTER (WHERE _error_ssn_format) FROM reps
  UNION ALL SELECT 'not_null', 'line_items.product_quantity', 0, count(*) FILTER (WHERE product_quantity IS NULL) FROM batch_items
  UNION ALL SELECT 'not_null', 'line_items.product_sold_price', 0, count(*) FILTER (WHERE product_sold_price IS NULL) FROM batch_items
  UNION ALL SELECT 'row_count', 'line_items', (SELECT count(*) FROM raw), count(*) FROM batch_items)""")

PRODUCT_TABLE_CHECKS = _with("""
SELECT "check", subject, expected, observed,
  CASE WHEN observed IS NOT NULL AND observed = expected THEN 'passed' ELSE 'failed' END AS status FROM (
  SELECT 'row_count' AS "check", 'products' AS subject, CAST((SELECT count(*) FROM scanned WHERE price IS NOT NULL) AS DOUBLE) AS expected,
    CAST(count(*) AS DOUBLE) AS observed FROM products
  UNION ALL SELECT 'min', 'color_adj', 1.0, min(color_adj) FROM products
  UNION ALL SELECT 'max', 'color_adj', 1.1, max(color_adj) FROM products
  UNION ALL SELECT 'min', 'size_adj', 0.9, min(size_adj) FROM products
  UNION ALL SELECT 'max', 'size_adj', 1.0, max(size_adj) FROM products)""")

_HEADER = "(line_no = 1 AND (contains(file_path, '/2018.csv/') OR contains(file_path, '/2019.csv/')))"
_BATCH_FILE = "(contains(file_path, '/2017.txt/') OR contains(file_path, '/2018.csv/') OR contains(file_path, '/2019.csv/'))"

RAW_TO_TABLE_COUNTS = _with(f"""
SELECT "check", expected, observed, CASE WHEN observed = expected THEN 'passed' ELSE 'failed' END AS status FROM (
  SELECT 'feed_lines' AS "check",
    CAST((SELECT count(*) FROM feed_lines WHERE {_BATCH_FILE} AND trim(value, ' ') <> '' AND NOT {_HEADER}) AS BIGINT) AS expected,
    CAST((SELECT count(*) FROM raw) AS BIGINT) AS observed
  UNION ALL SELECT 'line_items', (SELECT count(*) FROM raw), (SELECT count(*) FROM batch_items)
  UNION ALL SELECT 'order_ids', (SELECT count(DISTINCT order_id) FROM raw), (SELECT count(DISTINCT order_id) FROM batch_orders)
  UNION ALL SELECT 'rep_ids', (SELECT count(DISTINCT sales_rep_id) FROM raw), (SELECT count(DISTINCT sales_rep_id) FROM reps)
  UNION ALL SELECT 'products', (SELECT count(*) FROM scanned WHERE price IS NOT NULL), (SELECT count(*) FROM products))""")

_REASONS = f"""list_filter([
    CASE WHEN submitted_at IS NOT NULL AND NOT regexp_full_match(submitted_at, '{INT_RE}') THEN 'bad_epoch' END,
    CASE WHEN order_id IS NULL OR length(order_id) <> 36 OR customer_id IS NULL OR length(customer_id) <> 36
      OR sales_rep_id IS NULL OR length(sales_rep_id) <> 36 OR product_id IS NULL OR length(product_id) <> 36 THEN 'bad_id' END,
    CASE WHEN product_sold_price IS NOT NULL AND ({_cents('product_sold_price')}) IS NULL THEN 'bad_price' END,
    CASE WHEN product_quantity IS NOT NULL AND NOT regexp_full_match(product_quantity, '{INT_RE}') THEN 'bad_quantity' END,
    CASE WHEN (sales_rep_zip IS NOT NULL AND NOT regexp_full_match(sales_rep_zip, '[0-9]{{5}}'))
      OR (shipping_address_zip IS NOT NULL AND NOT regexp_full_match(shipping_address_zip, '[0-9]{{5}}')) THEN 'bad_zip' END
  ], lambda x: x IS NOT NULL)"""

REJECTED_FEED_ROWS = _with(f"SELECT * FROM (SELECT {_FIELDS}, ingest_file_name, {_REASONS} AS reasons FROM raw) WHERE len(reasons) > 0")

FEED_FILE_LOAD_REPORT = _with(f"""
SELECT l.file_path, l.lines, CAST(coalesce(r.loaded, 0) AS BIGINT) AS loaded, CAST(coalesce(b.rejected, 0) AS BIGINT) AS rejected,
  CAST(coalesce(r.orders, 0) AS BIGINT) AS orders
FROM (SELECT file_path, CAST(count(*) AS BIGINT) AS lines FROM feed_lines WHERE {_BATCH_FILE} GROUP BY 1) l
LEFT JOIN (SELECT ingest_file_name AS file_path, count(*) AS loaded, count(DISTINCT order_id) AS orders FROM raw GROUP BY 1) r USING (file_path)
LEFT JOIN (SELECT ingest_file_name AS file_path, count(*) AS rejected FROM raw WHERE len({_REASONS}) > 0 GROUP BY 1) b USING (file_path)""")

_REP_PERIODS = f"""
SELECT sales_rep_id, sales_rep_ssn, sales_rep_first_name, sales_rep_last_name, sales_rep_address, sales_rep_city,
  sales_rep_state, sales_rep_zip, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM (
  SELECT sales_rep_id, {_long("replace(sales_rep_ssn, '-', '')")} AS sales_rep_ssn, sales_rep_first_name, sales_rep_last_name,
    sales_rep_address, sales_rep_city, sales_rep_state, {_int('sales_rep_zip')} AS sales_rep_zip, min({_epoch('submitted_at')}) AS valid_from
  FROM raw WHERE sales_rep_id IS NOT NULL AND ({_epoch('submitted_at')}) IS NOT NULL
  GROUP BY ALL)
WINDOW w AS (PARTITION BY sales_rep_id ORDER BY valid_from, sales_rep_ssn NULLS FIRST, sales_rep_first_name NULLS FIRST,
  sales_rep_last_name NULLS FIRST, sales_rep_address NULLS FIRST, sales_rep_city NULLS FIRST, sales_rep_state NULLS FIRST,
  sales_rep_zip NULLS FIRST)"""
REP_HISTORY = _with(_REP_PERIODS)

PRODUCT_LINE_ITEMS = _with("""
SELECT li.order_id, li.product_id, li.product_quantity, li.product_sold_price, p.color, p.model_name, p.model_number,
  CAST(p.base_price AS DECIMAL(10,2)) AS base_price, CAST(p.color_adj AS DECIMAL(10,1)) AS color_adj,
  CAST(p.size_adj AS DECIMAL(10,2)) AS size_adj, CAST(p.price AS DECIMAL(10,2)) AS price, p.size
FROM batch_items li JOIN products p ON li.product_id = p.product_id""")

BATCH_SALES_STAR = _with("""
SELECT li.order_id, li.product_id, li.product_quantity, li.product_sold_price, o.submitted_at, o.submitted_yyyy_mm,
  o.customer_id, o.sales_rep_id, o.shipping_address_state, r.sales_rep_first_name, r.sales_rep_last_name,
  r._error_ssn_format, p.color, p.size, p.price
FROM batch_items li JOIN batch_orders o ON li.order_id = o.order_id
JOIN reps r ON o.sales_rep_id = r.sales_rep_id JOIN products p ON li.product_id = p.product_id""")

TOP_REP_BY_PROFIT = _with("""
SELECT sales_rep_id, name.sales_rep_first_name, name.sales_rep_last_name, total_profit, CAST(1 AS INTEGER) AS rank FROM (
  SELECT sales_rep_id, min({'sales_rep_first_name': sales_rep_first_name, 'sales_rep_last_name': sales_rep_last_name}) AS name,
    CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit
  FROM star GROUP BY 1)
ORDER BY total_profit DESC NULLS LAST, sales_rep_id NULLS LAST LIMIT 1""")

BAD_ORDER_FILES = _with(f"""
SELECT file_path, arrived_at, reason FROM (
  SELECT file_path, arrived_at,
    CASE WHEN NOT (json_valid(body) AND json_type(body) = 'OBJECT') THEN 'invalid_json'
         WHEN json_extract_string(body, '$.orderId') IS NULL THEN 'no_order_id'
         WHEN ({_iso("json_extract_string(body, '$.submittedAt')")}) IS NULL THEN 'bad_submitted_at'
         WHEN json_extract_string(body, '$.customerID') IS NULL OR json_extract_string(body, '$.salesRepId') IS NULL
           OR json_type(body, '$.shippingAddress') IS NULL OR json_type(body, '$.shippingAddress') = 'NULL' THEN 'missing_field'
         WHEN json_type(body, '$.products') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.products') = 0 THEN 'no_products'
    END AS reason
  FROM files)
WHERE reason IS NOT NULL""")

SALE_PRICE_QUARTILES = _with("""
SELECT color, CAST(count(product_sold_price) AS BIGINT) AS lines,
  max(CASE WHEN rn = greatest(ceil(0.25 * n), 1) THEN product_sold_price END) AS p25,
  max(CASE WHEN rn = greatest(ceil(0.5 * n), 1) THEN product_sold_price END) AS p50,
  max(CASE WHEN rn = greatest(ceil(0.75 * n), 1) THEN product_sold_price END) AS p75
FROM (SELECT color, product_sold_price,
        row_number() OVER (PARTITION BY color ORDER BY product_sold_price) AS rn,
        count(product_sold_price) OVER (PARTITION BY color) AS n
      FROM star)
GROUP BY 1""")

MERGED_ORDERS_WITHOUT_LOAD_TIME = _with("""
SELECT * FROM (
  SELECT submitted_at, submitted_yyyy_mm, order_id, customer_id, sales_rep_id, shipping_address_attention, shipping_address_address,
    shipping_address_city, shipping_address_state, shipping_address_zip FROM batch_orders
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM stream_orders WHERE order_id IS NOT NULL))
UNION ALL
SELECT submitted_at, strftime(submitted_at, '%Y-%m'), order_id, customer_id, sales_rep_id, shipping_address_attention,
  shipping_address_address, shipping_address_city, shipping_address_state, shipping_address_zip
FROM (SELECT s.*, row_number() OVER (PARTITION BY s.order_id ORDER BY f.arrived_at DESC, s.file_path DESC) AS rn
      FROM stream_orders s JOIN files f USING (file_path) WHERE s.order_id IS NOT NULL)
WHERE rn = 1""")

MERGED_LINE_ITEMS_WITHOUT_LOAD_TIME = _with(
    """
SELECT order_id, product_id, product_quantity, product_sold_price FROM batch_items
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM winners)
UNION ALL
SELECT i.order_id, i.product_id, i.product_quantity, i.product_sold_price FROM stream_items i JOIN winners w USING (file_path)""",
    """,
winners AS (
  SELECT order_id, file_path FROM (
    SELECT s.order_id, s.file_path, row_number() OVER (PARTITION BY s.order_id ORDER BY f.arrived_at DESC, s.file_path DESC) AS rn
    FROM stream_orders s JOIN files f USING (file_path) WHERE s.order_id IS NOT NULL)
  WHERE rn = 1)""",
)


REP_MONTHLY_PROFIT = _with("""
SELECT sales_rep_id, submitted_yyyy_mm, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(sum(product_quantity) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
  CAST(sum(profit) AS DECIMAL(18,2)) AS profit
FROM star GROUP BY 1, 2""")

REPEAT_CUSTOMERS = _with("""
SELECT customer_id, CAST(count(DISTINCT submitted_yyyy_mm) AS BIGINT) AS months, min(submitted_yyyy_mm) AS first_month,
  max(submitted_yyyy_mm) AS last_month, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM orders_all WHERE customer_id IS NOT NULL AND submitted_yyyy_mm IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT submitted_yyyy_mm) > 1""")


PRODUCT_MIX_BY_STATE = _with("""
SELECT shipping_address_state, color, size, units,
  CAST(CASE WHEN sum(units) OVER (PARTITION BY shipping_address_state) > 0
    THEN round(CAST(units AS DECIMAL(20,0)) / sum(units) OVER (PARTITION BY shipping_address_state), 6) END AS DECIMAL(10,6)) AS share
FROM (SELECT shipping_address_state, color, size, CAST(sum(product_quantity) AS BIGINT) AS units FROM star GROUP BY 1, 2, 3)""")


SALES_STAR_AS_OF = _with("""
SELECT li.order_id, li.product_id, li.product_quantity, li.product_sold_price, o.submitted_at, o.customer_id,
  o.shipping_address_state, o.sales_rep_id, r.sales_rep_last_name, r.sales_rep_address, r.sales_rep_city, p.color, p.size,
  CAST(p.price AS DECIMAL(10,2)) AS price,
  CAST((li.product_sold_price - CAST(p.price AS DECIMAL(10,2))) * li.product_quantity AS DECIMAL(18,2)) AS profit
FROM items_all li
LEFT JOIN (
  SELECT * FROM orders_all QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY submitted_at DESC NULLS LAST,
    customer_id DESC NULLS LAST, sales_rep_id DESC NULLS LAST, shipping_address_state DESC NULLS LAST) = 1
) o ON li.order_id = o.order_id
LEFT JOIN history r ON o.sales_rep_id = r.sales_rep_id AND r.valid_from <= o.submitted_at
  AND (r.valid_to IS NULL OR o.submitted_at < r.valid_to)
LEFT JOIN (
  SELECT e.*, file_path, element_no FROM (SELECT *, row_number() OVER () AS n FROM scanned) e
  JOIN (SELECT file_path, element_no, row_number() OVER () AS n FROM catalog_xml) USING (n)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_path, element_no) = 1
) p ON li.product_id = p.product_id""", f", history AS ({_REP_PERIODS})")

PRODUCTS_BOUGHT_TOGETHER = _with("""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders, count(*) / any_value(na.n) AS share_a,
  count(*) / any_value(nb.n) AS share_b,
  count(*) * CAST((SELECT count(DISTINCT order_id) FROM baskets) AS DOUBLE) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold na ON na.product_id = a.product_id JOIN sold nb ON nb.product_id = b.product_id
GROUP BY 1, 2""", """,
baskets AS (SELECT DISTINCT order_id, product_id FROM items_all WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)""")


BY_QUERY: dict[str, str] = {
    "scan_fixed_width": SCAN_FIXED_WIDTH,
    "scan_tsv": SCAN_TSV,
    "scan_csv": SCAN_CSV,
    "scan_xml": SCAN_XML,
    "build_products": BUILD_PRODUCTS,
    "orders_by_state": ORDERS_PER_STATE_AFTER_STREAM,
    "monthly_sales_by_state": MONTHLY_SALES_BY_STATE,
    "order_totals": ORDER_TOTALS,
    "top_products_by_revenue": TOP_TEN_PRODUCTS_BY_REVENUE,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY,
    "approx_customers_per_state": CUSTOMERS_PER_STATE,
    "profit_by_color_size": PROFIT_BY_COLOR_SIZE,
    "line_profit": LINE_PROFIT,
    "rep_leaderboard": REP_LEADERBOARD,
    "sale_price_stats_grid": SALE_PRICE_STATS_GRID,
    "sale_price_stats": GREEN_NC_FLAGGED_PRICE_STATS,
    "late_feed_rows": LATE_FEED_ROWS,
    "duplicate_line_items": DUPLICATE_LINE_ITEMS,
    "rep_ssn_format_conflicts": REP_SSN_FORMAT_CONFLICTS,
    "landing_inventory": LANDING_INVENTORY,
    "catalog_duplicates": CATALOG_DUPLICATES,
    "catalog_price_check": CATALOG_PRICE_CHECK,
    "unpriced_products": UNPRICED_PRODUCTS,
    "orphan_line_items": ORPHAN_LINE_ITEMS,
    "check_month_partitions": MONTH_COVERAGE,
    "compare_results": COMPARE_ORDERS_PER_STATE,
    "late_stream_orders": LATE_STREAM_FILES,
    "validate_batched_orders": VALIDATE_RAW_DATASET,
    "validate_built_tables": BUILT_TABLE_CHECKS,
    "validate_products": PRODUCT_TABLE_CHECKS,
    "reconcile_counts": RAW_TO_TABLE_COUNTS,
    "reject_bad_feed_rows": REJECTED_FEED_ROWS,
    "feed_load_report": FEED_FILE_LOAD_REPORT,
    "sales_rep_history": REP_HISTORY,
    "build_product_line_items": PRODUCT_LINE_ITEMS,
    "build_sales_star": BATCH_SALES_STAR,
    "top_rep_by_profit": TOP_REP_BY_PROFIT,
    "stream_bad_records": BAD_ORDER_FILES,
    "approx_sale_price_quantiles": SALE_PRICE_QUARTILES,
    "rep_monthly_profit": REP_MONTHLY_PROFIT,
    "repeat_customers": REPEAT_CUSTOMERS,
    "product_mix_by_state": PRODUCT_MIX_BY_STATE,
    "sales_star_as_of": SALES_STAR_AS_OF,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
}
