"""Sales questions over the order tables and the sales star.

Every function takes DataFrames and returns one; nothing is collected. Money
stays in decimal: line amounts and profits are exact decimal(18,2) values and
their sums are cast back to decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemline.functions.money import catalogue_price, line_amount, line_profit, sum_amount
from gemline.operators.joins import small_side
from gemline.operators.ranking import rank_desc, top_k
from gemline.session import shared_root

STATE = "shipping_address_state"


def orders_by_state(orders: DataFrame) -> DataFrame:
    """Order rows per shipping state, largest first, ties by state, NULL last."""
    counts = orders.groupBy(STATE).agg(F.count("*").alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col(STATE).asc_nulls_last())


def with_profit(star: DataFrame) -> DataFrame:
    """Adds the decimal catalogue price, the line amount and the line profit."""
    price = catalogue_price("price")
    return star.withColumns(
        {
            "catalogue_price": price,
            "amount": line_amount("product_sold_price", "product_quantity"),
            "profit": line_profit("product_sold_price", price, "product_quantity"),
        }
    )


def line_profits(star: DataFrame) -> DataFrame:
    """Profit of every star row against the catalogue price."""
    s = with_profit(star)
    return s.select(
        "order_id",
        "product_id",
        "sales_rep_id",
        "product_quantity",
        "product_sold_price",
        F.col("catalogue_price").alias("price"),
        "profit",
    )


def price_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: lines, and average, least and greatest sold price per line."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("lines"),
        F.avg("product_sold_price").cast("decimal(14,6)").alias("avg_price"),
        F.min("product_sold_price").alias("min_price"),
        F.max("product_sold_price").alias("max_price"),
    )


def sale_price_stats(star: DataFrame, color: str = "green", state: str = "NC", flagged: bool = True) -> DataFrame:
    """Sold-price statistics for one colour, state and SSN flag; one row.

    With no matching line the row holds a zero count and NULL statistics.
    """
    rows = star.filter(
        (F.col("color") == color) & (F.col(STATE) == state) & (F.col("_error_ssn_format") == F.lit(flagged))
    )
    return rows.agg(
        F.count("*").alias("lines"),
        F.avg("product_sold_price").cast("decimal(14,6)").alias("avg_price"),
        F.min("product_sold_price").alias("min_price"),
        F.max("product_sold_price").alias("max_price"),
    )


def sale_price_stats_grid(star: DataFrame) -> DataFrame:
    """The same statistics for every colour, state and SSN flag present."""
    return price_stats(star, ["color", STATE, "_error_ssn_format"])


def rep_totals(star: DataFrame) -> DataFrame:
    """Per rep id: distinct orders, units, revenue and profit."""
    s = with_profit(star)
    return s.groupBy("sales_rep_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        sum_amount("amount").alias("revenue"),
        sum_amount("profit").alias("profit"),
    )


def rep_leaderboard(star: DataFrame) -> DataFrame:
    """All reps ranked by total profit; rank 1 + number of reps with more."""
    return rank_desc(rep_totals(star), "profit", out="profit_rank").select(
        "sales_rep_id", "orders", "units", "revenue", "profit", "profit_rank"
    )


def top_rep_by_profit(star: DataFrame, k: int = 1, by: str = "id") -> DataFrame:
    """The ``k`` reps with the largest summed profit.

    ``by="id"`` groups by rep id and reports the smallest name pair seen for
    it; ``by="name"`` groups by first and last name, merging namesakes.
    Ties are broken by the grouping key, ascending.
    """
    s = with_profit(star)
    if by == "id":
        totals = s.groupBy("sales_rep_id").agg(
            F.min(F.struct("sales_rep_first_name", "sales_rep_last_name")).alias("name"),
            sum_amount("profit").alias("total_profit"),
        )
        totals = totals.select(
            "sales_rep_id", "name.sales_rep_first_name", "name.sales_rep_last_name", "total_profit"
        )
        order = [F.col("total_profit").desc_nulls_last(), F.col("sales_rep_id").asc_nulls_last()]
    elif by == "name":
        totals = s.groupBy("sales_rep_first_name", "sales_rep_last_name").agg(
            sum_amount("profit").alias("total_profit")
        )
        order = [
            F.col("total_profit").desc_nulls_last(),
            F.col("sales_rep_first_name").asc_nulls_last(),
            F.col("sales_rep_last_name").asc_nulls_last(),
        ]
    else:
        raise ValueError("by must be 'id' or 'name'")
    return top_k(totals, k, order)


def monthly_sales_by_state(line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month and shipping state: distinct orders, units and revenue."""
    o = orders.select("order_id", "submitted_yyyy_mm", STATE)
    li = line_items.select("order_id", "product_quantity", "product_sold_price")
    lines = li.join(o, "order_id")
    return lines.groupBy("submitted_yyyy_mm", STATE).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        sum_amount(line_amount("product_sold_price", "product_quantity")).alias("revenue"),
    )


def product_revenue(line_items: DataFrame) -> DataFrame:
    """Per product: lines, units and revenue."""
    return (
        line_items.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("product_quantity").cast("bigint").alias("units"),
            sum_amount(line_amount("product_sold_price", "product_quantity")).alias("revenue"),
        )
    )


def top_products_by_revenue(line_items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest revenue, ranked 1..k."""
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    return top_k(product_revenue(line_items), k, order).select("rank", "product_id", "lines", "units", "revenue")


def profit_by_color_size(star: DataFrame) -> DataFrame:
    """Per colour and size: lines, units, revenue and profit."""
    s = with_profit(star)
    return s.groupBy("color", "size").agg(
        F.count("*").alias("lines"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        sum_amount("amount").alias("revenue"),
        sum_amount("profit").alias("profit"),
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, first and last order time, states shipped to."""
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("submitted_at").alias("first_order_at"),
            F.max("submitted_at").alias("last_order_at"),
            F.count_distinct(STATE).alias("ship_states"),
        )
    )


def order_totals(line_items: DataFrame) -> DataFrame:
    """Per order: lines, units and amount."""
    return (
        line_items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("product_quantity").cast("bigint").alias("units"),
            sum_amount(line_amount("product_sold_price", "product_quantity")).alias("amount"),
        )
    )


# Groups whose approximate distinct count is below this are recounted exactly.
# With a 1% standard error no group of fewer than 100 customers reaches it.
EXACT_BELOW = 200


def approx_customers_per_state(orders: DataFrame, rsd: float = 0.01, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Approximate distinct customers per shipping state, with exact order rows.

    A HyperLogLog sketch per state (1% standard error) avoids shuffling all
    distinct (state, customer) pairs. Small states, where a sketch's error is
    a visible off-by-one, are recounted exactly; only their pairs move, and
    the list of small states is bounded by the number of states. The
    per-state sketch results are checkpointed, so the sketches are built once.
    """
    rows = orders.filter(F.col("customer_id").isNotNull()).select(STATE, "customer_id")
    shared_root(orders.sparkSession)
    approx = (
        rows.groupBy(STATE)
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx"), F.count("*").alias("orders"))
        .checkpoint(eager=True)
    )
    small = approx.filter(F.col("approx") < exact_below).select(STATE)
    exact = (
        rows.join(F.broadcast(small), rows[STATE].eqNullSafe(small[STATE]), "left_semi")
        .groupBy(STATE)
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    out = approx.join(exact, approx[STATE].eqNullSafe(exact[STATE]), "left").select(
        approx[STATE], F.coalesce(F.col("exact"), F.col("approx")).cast("bigint").alias("customers"), "orders"
    )
    return out


def approx_sale_price_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the sold price per colour.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    at most lines / accuracy, and returns values from the data.
    """
    q = F.percentile_approx("product_sold_price", [0.25, 0.5, 0.75], accuracy)
    agg = star.groupBy("color").agg(F.count("product_sold_price").alias("lines"), q.alias("q"))
    return agg.select(
        "color",
        "lines",
        F.get("q", 0).cast("decimal(10,2)").alias("p25"),
        F.get("q", 1).cast("decimal(10,2)").alias("p50"),
        F.get("q", 2).cast("decimal(10,2)").alias("p75"),
    )


def orphan_line_items(line_items: DataFrame, orders: DataFrame, scanned: DataFrame, products: DataFrame) -> DataFrame:
    """Line items the sales joins drop, with the first reason that applies.

    'no_order', then 'unknown_product' (not in the catalogue), then
    'unpriced_product' (in the catalogue without a price). Key sets are
    deduplicated before the joins; the catalogue sets are broadcast when small.
    """
    order_ids = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct().withColumn("_o", F.lit(True))
    listed = scanned.select("product_id").filter(F.col("product_id").isNotNull()).distinct().withColumn("_l", F.lit(True))
    priced = products.select("product_id").filter(F.col("product_id").isNotNull()).distinct().withColumn("_p", F.lit(True))
    li = line_items.select("order_id", "product_id")
    li = li.join(order_ids, "order_id", "left")
    li = li.join(small_side(listed), "product_id", "left").join(small_side(priced), "product_id", "left")
    reason = (
        F.when(F.col("_o").isNull(), F.lit("no_order"))
        .when(F.col("_l").isNull(), F.lit("unknown_product"))
        .when(F.col("_p").isNull(), F.lit("unpriced_product"))
    )
    return li.select("order_id", "product_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def rep_monthly_profit(star: DataFrame) -> DataFrame:
    """Per rep and submission month: distinct orders, units, revenue and profit."""
    s = with_profit(star)
    return s.groupBy("sales_rep_id", "submitted_yyyy_mm").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        sum_amount("amount").alias("revenue"),
        sum_amount("profit").alias("profit"),
    )


def repeat_customers(orders: DataFrame) -> DataFrame:
    """Customers with orders in more than one submission month."""
    rows = orders.filter(F.col("customer_id").isNotNull() & F.col("submitted_yyyy_mm").isNotNull())
    per_customer = rows.groupBy("customer_id").agg(
        F.count_distinct("submitted_yyyy_mm").alias("months"),
        F.min("submitted_yyyy_mm").alias("first_month"),
        F.max("submitted_yyyy_mm").alias("last_month"),
        F.count_distinct("order_id").alias("orders"),
    )
    return per_customer.filter(F.col("months") > 1)


def product_mix_by_state(star: DataFrame) -> DataFrame:
    """Units per colour and size in each shipping state, and their share of the state.

    Rows are aggregated to (state, colour, size) before the per-state window,
    so the window sees a handful of rows per state however many lines it has.
    ``share`` is units over the state's units, rounded half up to six places;
    NULL when the state has no units.
    """
    mix = star.groupBy(STATE, "color", "size").agg(F.sum("product_quantity").cast("bigint").alias("units"))
    state_units = F.sum("units").over(Window.partitionBy(STATE))
    share = F.when(state_units > 0, F.round(F.col("units").cast("decimal(20,0)") / state_units, 6)).cast("decimal(10,6)")
    return mix.select(STATE, "color", "size", "units", share.alias("share"))
