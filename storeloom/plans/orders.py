"""Order-level reductions of the raw order tables.

Every reduction groups by ``order_id`` with partial aggregation, so the
shuffles of all order-side tables share one key and one partitioning, and the
later left joins on ``order_id`` need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.functions import ids
from storeloom.functions.delivery import delivery_columns, on_time_with_grace
from storeloom.functions.money import mean_price_amount, ratio
from storeloom.functions.values import parse_arrival, parse_quantity
from storeloom.operators.grouping import count_exact_rows, first_per_key

HEADER_COLUMNS = ("order_id", "user_id", "estimated_arrival", "transaction_date")


def dedupe_order_headers(headers: DataFrame) -> DataFrame:
    """One row per non-null ``order_id`` with repeat statistics.

    The kept row is the smallest by (transaction_date, user_id,
    estimated_arrival), NULLs last. ``header_rows`` counts the rows of the
    order, ``versions`` the distinct rows among them. Exact repeats are
    collapsed first, so a much-repeated order costs one row per version.
    """
    h = headers.select(*HEADER_COLUMNS).filter(F.col("order_id").isNotNull())
    versions = count_exact_rows(h)
    return first_per_key(
        versions,
        ["order_id"],
        ["transaction_date", "user_id", "estimated_arrival"],
        carry=["user_id", "estimated_arrival", "transaction_date"],
        extra_aggs=[
            F.sum("_occurrences").cast("bigint").alias("header_rows"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
        ],
    )


def price_line_aggregates() -> list:
    """Aggregates of price lines per order (prices summed as integer cents).

    Summing cents as ``bigint`` keeps the addition in 64-bit arithmetic;
    a decimal sum would widen past 18 digits and fall back to arbitrary
    precision. Exact for any order whose prices total below 9.2e16. Quantities
    that add up beyond 64 bits give the largest total there is, which no order
    row can hold: the order is then loaded without quantity and amounts.
    """
    parsed = parse_quantity("quantity")
    beyond = F.when(F.count(parsed) > 0, F.lit((1 << 63) - 1))
    return [
        F.count(F.lit(1)).cast("bigint").alias("price_lines"),
        F.coalesce(F.try_sum(parsed).cast("bigint"), beyond).alias("total_quantity"),
        F.sum((F.col("price") * 100).cast("bigint")).alias("price_cents"),
        F.count("price").cast("bigint").alias("price_count"),
    ]


def finish_price_totals(per_order: DataFrame) -> DataFrame:
    """Turn summed cents back into a decimal price sum."""
    cents = F.col("price_cents").cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")
    return per_order.select("order_id", "price_lines", "total_quantity",
                            cents.cast("decimal(22,2)").alias("price_sum"), "price_count")


def price_line_totals(prices: DataFrame, complete_only: bool = False) -> DataFrame:
    """Per order: line count, total parsed quantity, price sum and count.

    With ``complete_only`` only lines whose raw quantity and price are both
    present count.
    """
    p = prices.filter(F.col("order_id").isNotNull())
    if complete_only:
        p = p.filter(F.col("quantity").isNotNull() & F.col("price").isNotNull())
    return finish_price_totals(p.groupBy("order_id").agg(*price_line_aggregates()))


def order_line_rollup(prices: DataFrame) -> DataFrame:
    """Per order: lines, total quantity, mean unit price and gross amount.

    Gross is ``total_quantity * sum(price) / count(price)`` rounded once,
    NULL when either part is NULL.
    """
    t = price_line_totals(prices)
    return t.select(
        "order_id",
        "price_lines",
        "total_quantity",
        ratio("price_sum", "price_count", 2, 12).alias("unit_price"),
        mean_price_amount("total_quantity", "price_sum", "price_count").alias("gross_amount"),
    )


def representative_product(products: DataFrame) -> DataFrame:
    """Per order: the smallest product id as text, and its parsed numbers.

    ``first_valid_number`` is the number of the smallest id that is exactly
    ``PRODUCT`` plus digits.
    """
    lp = products.filter(F.col("order_id").isNotNull())
    valid = ids.is_valid_key("product_id", ids.PRODUCT)
    agg = lp.groupBy("order_id").agg(
        F.min("product_id").alias("first_product_id"),
        F.min(F.when(valid, F.col("product_id"))).alias("_first_valid"),
    )
    return agg.select(
        "order_id",
        "first_product_id",
        ids.lenient_id("first_product_id", ids.PRODUCT).alias("lenient_number"),
        ids.strict_id("first_product_id", ids.PRODUCT).alias("strict_number"),
        ids.strict_id("_first_valid", ids.PRODUCT).alias("first_valid_number"),
    )


def first_assignment(assignments: DataFrame) -> DataFrame:
    """One assignment per order: smallest (merchant_id, staff_id), NULLs last."""
    a = assignments.filter(F.col("order_id").isNotNull())
    return first_per_key(a, ["order_id"], ["merchant_id", "staff_id"])


def first_touch(touches: DataFrame) -> DataFrame:
    """One campaign touch per order: smallest (campaign_id, availed), NULLs last.

    Remaining ties are broken by date and arrival text.
    """
    t = touches.filter(F.col("order_id").isNotNull())
    return first_per_key(
        t, ["order_id"], ["campaign_id", "availed"],
        carry=["campaign_id", "availed", "transaction_date", "estimated_arrival"],
    )


def order_delays(delays: DataFrame) -> DataFrame:
    """Per order with a delay row: the smallest non-null delay (NULL if none)."""
    d = delays.filter(F.col("order_id").isNotNull())
    return d.groupBy("order_id").agg(F.min("delay_in_days").alias("delay_in_days")).withColumn(
        "has_delay_row", F.lit(True)
    )


def resolve_arrival_dates(headers: DataFrame) -> DataFrame:
    """Deduplicated orders with their arrival estimate resolved to a date."""
    h = dedupe_order_headers(headers)
    return h.select(
        "order_id", "transaction_date", "estimated_arrival",
        parse_arrival("estimated_arrival", "transaction_date").alias("arrival_date"),
    )


def delivery_metrics_by_order(headers: DataFrame, delays: DataFrame) -> DataFrame:
    """Delivery status, hours and on-time flag of every deduplicated order."""
    h = dedupe_order_headers(headers).select("order_id")
    j = h.join(order_delays(delays), "order_id", "left")
    m = delivery_columns("delay_in_days")
    return j.select(
        "order_id", "delay_in_days",
        *[m[c].alias(c) for c in ("delivery_status", "processing_time_hours", "on_time_delivery",
                                  "logistics_provider")],
    )


def on_time_with_grace_by_order(headers: DataFrame, delays: DataFrame, grace_days: int = 3) -> DataFrame:
    """The older on-time rule per deduplicated order."""
    h = dedupe_order_headers(headers).select("order_id")
    j = h.join(order_delays(delays), "order_id", "left")
    has_row = F.coalesce(F.col("has_delay_row"), F.lit(False))
    return j.select(
        "order_id",
        has_row.alias("has_delay_row"),
        "delay_in_days",
        on_time_with_grace(has_row, "delay_in_days", grace_days).alias("on_time_delivery"),
    )
