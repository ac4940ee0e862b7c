"""Fact loads: orders (four loading rules), legacy sales, campaign facts.

The order fact is one plan: every order-side table is reduced to one row per
``order_id`` (partial aggregation, one shuffle each on the same key), the
reductions are left-joined to the deduplicated headers, and the dimension
keys are resolved. Dimension lookups are plain joins: adaptive execution
broadcasts the ones that are small at run time and splits skewed partitions
(the hot product, the big merchant) of the rest. The calendar has a size fixed
by its date span and is always broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions import ids
from storeloom.functions.delivery import delivery_columns, on_time_with_grace
from storeloom.functions.money import mean_price_amount, ratio
from storeloom.functions.values import parse_arrival, parse_quantity
from storeloom.operators.grouping import first_per_key
from storeloom.operators.keys import rank_int_key, rank_rows
from storeloom.operators.merge import insert_missing, upsert, upsert_changed
from storeloom.plans import dimensions as dims
from storeloom.plans.dimensions import ts
from storeloom.plans.orders import (
    dedupe_order_headers,
    first_assignment,
    first_touch,
    order_delays,
    price_line_totals,
    representative_product,
)
from storeloom.settings import RunSettings

FACT_ORDER_COLUMNS = (
    "order_id", "customer_key", "product_key", "merchant_key", "staff_key", "campaign_key",
    "order_date_key", "estimated_arrival_key", "quantity", "unit_price", "gross_amount",
    "discount_amount", "net_amount", "availed", "delivery_status", "logistics_provider",
    "processing_time_hours", "on_time_delivery", "updated_at",
)

# A larger total quantity is taken for a typing error: the order stays, without quantity and amounts.
MAX_QUANTITY = 2**31 - 1

# Fixed description of the booked advertising cost rows.
COST_DESCRIPTION = "Paid search and social advertising"
COST_CATEGORY = "digital_ads"
COST_SHARE = "0.8"
COST_LAG_DAYS = 30


@dataclass(frozen=True)
class Star:
    """The dimensions an order fact is keyed against."""

    calendar: DataFrame
    customer: DataFrame
    product: DataFrame
    merchant: DataFrame
    staff: DataFrame
    campaign: DataFrame


def build_star(spark: SparkSession, tables, settings: RunSettings) -> Star:
    """First load of all six dimensions from the department tables."""
    now = settings.now
    return Star(
        calendar=dims.dim_date(spark, settings.calendar_start, settings.calendar_end),
        customer=dims.dim_customer(tables["customer_profiles"], tables["customer_jobs"], now),
        product=dims.dim_product(tables["product_catalog"], now),
        merchant=dims.dim_merchant(tables["order_assignments"], tables["merchant_registry"], now),
        staff=dims.dim_staff(tables["staff_roster"], now),
        campaign=dims.dim_campaign(tables["campaign_touches"], tables["campaign_catalog"], now),
    )


@dataclass(frozen=True)
class OrderFactRules:
    """How one order-fact loader reads the raw tables.

    ``entity_ids``: ``strict`` (exactly prefix + digits) or ``lenient``.
    ``product_number``: which parse of the order's smallest product id keys
    the product. ``complete_lines_only``: ignore price lines missing a price
    or a quantity. ``calendar_orders_only``: drop orders dated outside the
    calendar. ``amounts``: ``full_refresh`` (gross from the parsed total
    quantity, 0 when no quantity parses), ``defaulted`` (gross from the
    quantity defaulted to 1) or ``incremental`` (as ``defaulted``, but NULL
    amounts for an order without price lines).
    """

    entity_ids: str = "strict"
    product_number: str = "lenient_number"
    complete_lines_only: bool = False
    calendar_orders_only: bool = False
    amounts: str = "full_refresh"


FULL_REFRESH = OrderFactRules()
CLEAN_LINES = OrderFactRules(product_number="first_valid_number", complete_lines_only=True, amounts="defaulted")
UPSERT = OrderFactRules(entity_ids="lenient", calendar_orders_only=True, amounts="defaulted")
INCREMENTAL = OrderFactRules(product_number="strict_number", calendar_orders_only=True, amounts="incremental")


def current_keys(dim: DataFrame, natural: str, key: str, alias: str) -> DataFrame:
    """``(natural id, surrogate key)`` of current members, renamed for a lookup."""
    return dim.filter(F.col("is_current")).select(
        F.col(natural).alias(f"_{alias}_id"), F.col(key).alias(alias)
    )


def calendar_keys(calendar: DataFrame, alias: str) -> DataFrame:
    """``(date, date_key)`` of the calendar; its size is fixed by its span."""
    return F.broadcast(calendar.select(F.col("full_date").alias(f"_{alias}_date"), F.col("date_key").alias(alias)))


def _parse_entity(c: str, prefix: str, mode: str) -> Column:
    return ids.lenient_id(c, prefix) if mode == "lenient" else ids.strict_id(c, prefix)


@dataclass(frozen=True)
class OrderSides:
    """Every order-side table reduced to at most one row per ``order_id``.

    ``headers``: order_id, user_id, estimated_arrival, transaction_date.
    ``lines``: order_id, price_lines, total_quantity, price_sum, price_count.
    ``products``: order_id, first_product_id, first_valid_product_id.
    ``assignments``: order_id, merchant_id, staff_id.
    ``touches``: order_id, campaign_id, availed.
    ``delays``: order_id, delay_in_days.
    """

    headers: DataFrame
    lines: DataFrame
    products: DataFrame
    assignments: DataFrame
    touches: DataFrame
    delays: DataFrame


def reduce_order_sides(tables, complete_lines_only: bool = False) -> OrderSides:
    """Batch reduction of the six order-side tables."""
    return OrderSides(
        headers=dedupe_order_headers(tables["order_headers"]).select(
            "order_id", "user_id", "estimated_arrival", "transaction_date"),
        lines=price_line_totals(tables["line_prices"], complete_lines_only),
        products=_first_products(tables["line_products"]),
        assignments=first_assignment(tables["order_assignments"]),
        touches=first_touch(tables["campaign_touches"]).select("order_id", "campaign_id", "availed"),
        delays=order_delays(tables["delivery_delays"]).select("order_id", "delay_in_days"),
    )


def _first_products(products: DataFrame) -> DataFrame:
    lp = products.filter(F.col("order_id").isNotNull())
    valid = ids.is_valid_key("product_id", ids.PRODUCT)
    return lp.groupBy("order_id").agg(
        F.min("product_id").alias("first_product_id"),
        F.min(F.when(valid, F.col("product_id"))).alias("first_valid_product_id"),
    )


_PRODUCT_NUMBERS = {
    "lenient_number": lambda: ids.lenient_id("first_product_id", ids.PRODUCT),
    "strict_number": lambda: ids.strict_id("first_product_id", ids.PRODUCT),
    "first_valid_number": lambda: ids.strict_id("first_valid_product_id", ids.PRODUCT),
}


def _gross(quantity: Column) -> Column:
    """Gross amount: 0 without a quantity or a price, NULL when the quantity or the amount is out of range."""
    unknown = quantity.isNull() | F.col("price_sum").isNull()
    amount = mean_price_amount(quantity, "price_sum", "price_count")
    return F.when(unknown, F.lit(0)).when(quantity <= MAX_QUANTITY, amount).cast("decimal(14,2)")


def gross_amounts(prices: DataFrame) -> DataFrame:
    """Gross amount of every order with price lines, as in the order fact: ``order_id, gross_amount``."""
    return price_line_totals(prices).select("order_id", _gross(F.col("total_quantity")).alias("gross_amount"))


def order_facts(tables, star: Star, now: datetime, rules: OrderFactRules = FULL_REFRESH) -> DataFrame:
    """One fact row per dated, deduplicated order under the given rules."""
    return assemble_order_facts(reduce_order_sides(tables, rules.complete_lines_only), star, now, rules)


def assemble_order_facts(sides: OrderSides, star: Star, now: datetime,
                         rules: OrderFactRules = FULL_REFRESH) -> DataFrame:
    """Join the reduced sides to the dated headers and resolve all keys."""
    headers = sides.headers.filter(F.col("transaction_date").isNotNull())
    products = sides.products.select("order_id", _PRODUCT_NUMBERS[rules.product_number]().alias("_product_id"))
    j = (
        headers.join(sides.lines, "order_id", "left")
        .join(products, "order_id", "left")
        .join(sides.assignments, "order_id", "left")
        .join(sides.touches, "order_id", "left")
        .join(sides.delays, "order_id", "left")
        .select(
            "*",
            _parse_entity("user_id", ids.USER, rules.entity_ids).alias("_customer_key_id"),
            _parse_entity("merchant_id", ids.MERCHANT, rules.entity_ids).alias("_merchant_key_id"),
            _parse_entity("staff_id", ids.STAFF, rules.entity_ids).alias("_staff_key_id"),
            F.col("_product_id").alias("_product_key_id"),
            ids.first_number("campaign_id").alias("_campaign_key_id"),
            F.col("transaction_date").alias("_order_date_key_date"),
            parse_arrival("estimated_arrival", "transaction_date").alias("_estimated_arrival_key_date"),
        )
    )
    j = (
        j.join(current_keys(star.customer, "customer_id", "customer_key", "customer_key"), "_customer_key_id", "left")
        .join(current_keys(star.product, "product_id", "product_key", "product_key"), "_product_key_id", "left")
        .join(current_keys(star.merchant, "merchant_id", "merchant_key", "merchant_key"), "_merchant_key_id", "left")
        .join(current_keys(star.staff, "staff_id", "staff_key", "staff_key"), "_staff_key_id", "left")
        .join(current_keys(star.campaign, "campaign_id", "campaign_key", "campaign_key"), "_campaign_key_id", "left")
        .join(calendar_keys(star.calendar, "order_date_key"), "_order_date_key_date",
              "inner" if rules.calendar_orders_only else "left")
        .join(calendar_keys(star.calendar, "estimated_arrival_key"), "_estimated_arrival_key_date", "left")
    )

    total = F.col("total_quantity")
    has_lines = F.col("price_lines").isNotNull()
    mean = ratio("price_sum", "price_count", 2, 12)
    if rules.amounts == "full_refresh":
        quantity = F.coalesce(total, F.lit(1))
        unit = F.coalesce(mean, F.lit(0))
        gross = _gross(total)
    else:
        q = F.coalesce(total, F.lit(1))
        quantity, unit = q, F.coalesce(mean, F.lit(0))
        gross = _gross(q)
        if rules.amounts == "incremental":
            quantity = F.when(has_lines, quantity)
            unit = F.when(has_lines, unit)
            gross = F.when(has_lines, gross)
    delivery = delivery_columns("delay_in_days")
    return j.select(
        "order_id",
        F.col("customer_key").cast("bigint").alias("customer_key"),
        F.col("product_key").cast("bigint").alias("product_key"),
        F.col("merchant_key").cast("bigint").alias("merchant_key"),
        F.col("staff_key").cast("bigint").alias("staff_key"),
        F.col("campaign_key").cast("bigint").alias("campaign_key"),
        F.col("order_date_key").cast("bigint").alias("order_date_key"),
        F.col("estimated_arrival_key").cast("bigint").alias("estimated_arrival_key"),
        quantity.try_cast("int").alias("quantity"),
        unit.cast("decimal(12,2)").alias("unit_price"),
        gross.alias("gross_amount"),
        F.lit(0).cast("decimal(14,2)").alias("discount_amount"),
        gross.alias("net_amount"),
        (F.col("availed") != 0).alias("availed"),
        delivery["delivery_status"].alias("delivery_status"),
        delivery["logistics_provider"].alias("logistics_provider"),
        delivery["processing_time_hours"].alias("processing_time_hours"),
        delivery["on_time_delivery"].alias("on_time_delivery"),
        ts(now).alias("updated_at"),
    )


def fact_orders(tables, star: Star, now: datetime) -> DataFrame:
    """The order fact, full refresh (the default loader)."""
    return order_facts(tables, star, now, FULL_REFRESH)


def fact_orders_clean_lines(tables, star: Star, now: datetime) -> DataFrame:
    """Order fact ignoring incomplete price lines and malformed product ids."""
    return order_facts(tables, star, now, CLEAN_LINES)


UPSERT_COLUMNS = (
    "order_id", "customer_key", "product_key", "merchant_key", "staff_key", "campaign_key",
    "order_date_key", "quantity", "unit_price", "gross_amount", "net_amount", "delivery_status",
    "on_time_delivery", "updated_at",
)

INCREMENTAL_COLUMNS = (
    "order_id", "customer_key", "product_key", "merchant_key", "staff_key", "campaign_key",
    "order_date_key", "quantity", "unit_price", "gross_amount", "delivery_status",
    "on_time_delivery", "updated_at",
)

# Columns whose change makes the incremental loader replace an order.
INCREMENTAL_WATCH = ("customer_key", "product_key", "merchant_key", "staff_key", "campaign_key",
                     "delivery_status", "quantity")


def fact_orders_upsert(existing: DataFrame, tables, star: Star, now: datetime) -> DataFrame:
    """Upsert load: every column of an existing order is replaced."""
    new = order_facts(tables, star, now, UPSERT).select(existing.columns)
    return upsert(existing, new, ["order_id"])


def fact_orders_incremental(existing: DataFrame, tables, star: Star, now: datetime) -> DataFrame:
    """Incremental load: an existing order is replaced only if a watched column changed.

    A replaced order keeps its original ``order_date_key``; a price-only
    difference changes nothing.
    """
    new = order_facts(tables, star, now, INCREMENTAL).select(existing.columns)
    return upsert_changed(existing, new, ["order_id"],
                          INCREMENTAL_WATCH, keep_from_target=["order_date_key"])


# ---------------------------------------------------------------- legacy sales

def fact_sales_legacy(tables, star: Star, grace_days: int = 3) -> DataFrame:
    """Older sales fact: one row per order from its lowest price line.

    The chosen line is the smallest by (price, parsed quantity), NULLs last.
    Unknown or missing dimension members get key -1, and the on-time flag
    uses the grace-period rule. A quantity or an amount out of range is NULL.
    """
    headers = dedupe_order_headers(tables["order_headers"])
    priced = tables["line_prices"].filter(F.col("order_id").isNotNull()).select(
        "order_id", "price", parse_quantity("quantity").alias("qty")
    )
    chosen = first_per_key(priced, ["order_id"], ["price", "qty"])
    products = representative_product(tables["line_products"]).select(
        "order_id", F.col("lenient_number").alias("_product_key_id")
    )
    assignments = first_assignment(tables["order_assignments"])
    touches = first_touch(tables["campaign_touches"]).select("order_id", "campaign_id")
    delays = order_delays(tables["delivery_delays"])
    j = (
        headers.join(chosen, "order_id", "left")
        .join(products, "order_id", "left")
        .join(assignments, "order_id", "left")
        .join(touches, "order_id", "left")
        .join(delays, "order_id", "left")
        .select(
            "*",
            ids.strict_id("user_id", ids.USER).alias("_customer_key_id"),
            ids.strict_id("merchant_id", ids.MERCHANT).alias("_merchant_key_id"),
            ids.strict_id("staff_id", ids.STAFF).alias("_staff_key_id"),
            ids.first_number("campaign_id").alias("_campaign_key_id"),
            F.col("transaction_date").alias("_order_date_key_date"),
        )
        .join(current_keys(star.customer, "customer_id", "customer_key", "customer_key"), "_customer_key_id", "left")
        .join(current_keys(star.product, "product_id", "product_key", "product_key"), "_product_key_id", "left")
        .join(current_keys(star.merchant, "merchant_id", "merchant_key", "merchant_key"), "_merchant_key_id", "left")
        .join(current_keys(star.staff, "staff_id", "staff_key", "staff_key"), "_staff_key_id", "left")
        .join(current_keys(star.campaign, "campaign_id", "campaign_key", "campaign_key"), "_campaign_key_id", "left")
        .join(calendar_keys(star.calendar, "order_date_key"), "_order_date_key_date", "left")
    )
    quantity = F.coalesce(F.col("qty"), F.lit(1)).try_cast("int")
    price = F.coalesce(F.col("price"), F.lit(0)).cast("decimal(10,2)")
    total = (price * quantity).try_cast("decimal(14,2)")
    has_row = F.coalesce(F.col("has_delay_row"), F.lit(False))
    unknown = F.lit(-1).cast("bigint")
    return j.select(
        "order_id",
        *[F.coalesce(F.col(k).cast("bigint"), unknown).alias(k) for k in
          ("customer_key", "product_key", "merchant_key", "staff_key", "campaign_key", "order_date_key")],
        quantity.alias("quantity"),
        price.alias("price"),
        total.alias("total_amount"),
        F.lit(0).cast("decimal(14,2)").alias("discount_amount"),
        total.alias("net_amount"),
        on_time_with_grace(has_row, "delay_in_days", grace_days).alias("on_time_delivery"),
    )


# ---------------------------------------------------------------- campaign facts

def fact_campaign_performance(touches: DataFrame, star: Star, now: datetime) -> DataFrame:
    """One row per order with a campaign touch, from its first touch.

    Orders without a header are kept. ``campaign_perf_key`` numbers the
    orders in code-point order of ``order_id``.
    """
    first = first_touch(touches).select(
        "order_id", "campaign_id", "availed", "transaction_date", "estimated_arrival",
        ids.first_number("campaign_id").alias("_campaign_key_id"),
        F.col("transaction_date").alias("_transaction_date_key_date"),
    )
    j = first.join(
        current_keys(star.campaign, "campaign_id", "campaign_key", "campaign_key"), "_campaign_key_id", "left"
    ).join(calendar_keys(star.calendar, "transaction_date_key"), "_transaction_date_key_date", "left")
    availed = (F.col("availed") != 0)
    rows = j.select(
        F.col("campaign_key").cast("bigint").alias("campaign_key"),
        "order_id",
        F.col("transaction_date_key").cast("bigint").alias("transaction_date_key"),
        availed.alias("availed"),
        parse_arrival("estimated_arrival", "transaction_date").alias("estimated_arrival"),
        availed.alias("conversion_flag"),
        ts(now).alias("created_at"),
    )
    keyed = rank_rows(rows, ["order_id"], "campaign_perf_key")
    return keyed.select("campaign_perf_key", "campaign_key", "order_id", "transaction_date_key", "availed",
                        "estimated_arrival", "conversion_flag", "created_at")


def fact_campaign_cost(costed_campaigns: DataFrame, as_of: date, now: datetime,
                       existing: DataFrame | None = None) -> DataFrame:
    """Book 80% of each costed campaign's cost as digital ads, 30 days back.

    Rows are keyed by (campaign_key, cost_category); with an ``existing``
    table only unseen pairs are inserted, so a re-run adds nothing.
    """
    rows = costed_campaigns.filter(F.col("is_current") & (F.col("campaign_cost") > 0)).select(
        F.col("campaign_key").cast("bigint").alias("campaign_key"),
        F.date_sub(F.lit(as_of), COST_LAG_DAYS).alias("cost_date"),
        F.round(F.col("campaign_cost") * F.lit(COST_SHARE).cast("decimal(2,1)"), 2)
        .cast("decimal(12,2)").alias("cost_amount"),
        F.lit(COST_CATEGORY).alias("cost_category"),
        F.lit(COST_DESCRIPTION).alias("cost_description"),
        ts(now).alias("created_at"),
    )
    columns = ["campaign_cost_key", "campaign_key", "cost_date", "cost_amount", "cost_category",
               "cost_description", "created_at"]
    if existing is None:
        return rank_int_key(rows, "campaign_key", "campaign_cost_key").select(*columns)
    top = existing.agg(F.max("campaign_cost_key")).first()[0] or 0
    fresh = rows.join(existing.select("campaign_key", "cost_category"), ["campaign_key", "cost_category"],
                      "left_anti")
    numbered = rank_int_key(fresh, "campaign_key", "campaign_cost_key", offset=int(top))
    return insert_missing(existing.select(*columns), numbered.select(*columns),
                          ["campaign_key", "cost_category"])
