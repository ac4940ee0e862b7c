"""Runnable jobs: each takes a session and the folder of department tables.

Every function here reads the department Parquet tables under ``root``,
builds what it needs with the plans of this package and returns a lazy
DataFrame. Jobs whose result is a warehouse table also store it through a
:class:`~storeloom.sinks.tables.Warehouse` and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeloom.jobs.common import context
from storeloom.operators.materialize import materialize
from storeloom.plans import baskets, dimensions, marts, order_trace, orders, quality, roas, validation
from storeloom.plans.warehouse_load import RunFailed
from storeloom.sinks.tables import Warehouse

# ------------------------------------------------------------ raw id and order checks


def parse_prefixed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Strict and lenient numbers of every raw entity id found on orders."""
    return validation.parse_prefixed_ids(context(spark, root).tables)


def campaign_id_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Campaign numbers of every raw campaign id, and whether the catalog has it."""
    t = context(spark, root).tables
    return validation.campaign_id_numbers(t["campaign_touches"], t["campaign_catalog"])


def resolve_arrival_dates(spark: SparkSession, root: str) -> DataFrame:
    """Arrival estimate of every order resolved to a date."""
    return orders.resolve_arrival_dates(context(spark, root).tables["order_headers"])


def delivery_metrics_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Delivery status, processing hours and on-time flag per order."""
    t = context(spark, root).tables
    return orders.delivery_metrics_by_order(t["order_headers"], t["delivery_delays"])


def on_time_with_grace(spark: SparkSession, root: str) -> DataFrame:
    """Older grace-period on-time rule per order."""
    t = context(spark, root).tables
    return orders.on_time_with_grace_by_order(t["order_headers"], t["delivery_delays"])


def orphan_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order-side rows whose order id has no header, per table."""
    return validation.orphan_order_rows(context(spark, root).tables)


def invalid_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw ids failing the strict prefix-plus-digits rule, per source column."""
    return validation.invalid_id_report(context(spark, root).tables)


def dedupe_order_headers(spark: SparkSession, root: str) -> DataFrame:
    """One header per order with repeat and version counts."""
    return orders.dedupe_order_headers(context(spark, root).tables["order_headers"])


def order_line_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Price lines rolled up to quantity, mean unit price and gross per order."""
    return orders.order_line_rollup(context(spark, root).tables["line_prices"])


def representative_product(spark: SparkSession, root: str) -> DataFrame:
    """The representative product of each order and its parsed numbers."""
    return orders.representative_product(context(spark, root).tables["line_products"])


# ------------------------------------------------------------ dimensions


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return Warehouse(spark).replace(name, df)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """First load of the customer dimension, stored as ``dim_customer``."""
    return _stored(spark, "dim_customer", context(spark, root).star.customer)


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """First load of the product dimension, stored as ``dim_product``."""
    return _stored(spark, "dim_product", context(spark, root).star.product)


def dim_merchant(spark: SparkSession, root: str) -> DataFrame:
    """First load of the merchant dimension, stored as ``dim_merchant``."""
    return _stored(spark, "dim_merchant", context(spark, root).star.merchant)


def dim_staff(spark: SparkSession, root: str) -> DataFrame:
    """First load of the staff dimension, stored as ``dim_staff``."""
    return _stored(spark, "dim_staff", context(spark, root).star.staff)


def dim_campaign(spark: SparkSession, root: str) -> DataFrame:
    """First load of the campaign dimension, stored as ``dim_campaign``."""
    return _stored(spark, "dim_campaign", context(spark, root).star.campaign)


def assign_campaign_costs(spark: SparkSession, root: str) -> DataFrame:
    """Campaign dimension with costs set by name, stored as ``dim_campaign``."""
    costed = _stored(spark, "dim_campaign", context(spark, root).costed_campaigns)
    return costed.select("campaign_key", "campaign_id", "campaign_name", "campaign_cost", "cost_type",
                         "cost_last_updated")


# ------------------------------------------------------------ facts


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order fact, replaced in full as ``fact_orders``."""
    return _stored(spark, "fact_orders", context(spark, root).fact_orders)


def fact_orders_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order fact ignoring incomplete price lines, replaced in full."""
    from storeloom.plans import facts
    c = context(spark, root)
    return _stored(spark, "fact_orders", facts.fact_orders_clean_lines(c.tables, c.star, c.settings.now))


def fact_sales_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Older one-line-per-order sales fact, replaced in full as ``fact_sales``."""
    from storeloom.plans import facts
    c = context(spark, root)
    return _stored(spark, "fact_sales", facts.fact_sales_legacy(c.tables, c.star))


def fact_campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Campaign performance fact, stored as ``fact_campaign_performance``."""
    return _stored(spark, "fact_campaign_performance", context(spark, root).campaign_performance)


def fact_campaign_cost(spark: SparkSession, root: str) -> DataFrame:
    """Booked campaign cost fact, stored as ``fact_campaign_cost``."""
    return _stored(spark, "fact_campaign_cost", context(spark, root).campaign_cost)


# ------------------------------------------------------------ sales marts


def orders_with_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Wide BI table of every order with its date parts and members."""
    return context(spark, root).mart("orders_with_dimensions")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and customers per job level with shares."""
    return context(spark, root).mart("customer_segments")


def merchant_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers, revenue and on-time delivery per merchant name."""
    return context(spark, root).mart("merchant_performance")


def approx_merchant_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant name: exact revenue, sketch-estimated distinct customers."""
    c = context(spark, root)
    return marts.approx_merchant_reach(c.fact_orders, c.star.merchant)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales aggregate, stored as ``daily_sales``."""
    c = context(spark, root)
    return _stored(spark, "daily_sales", marts.daily_sales(c.fact_orders, c.star.calendar)).orderBy("full_date")


def approx_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales with sketch-estimated order and customer counts."""
    c = context(spark, root)
    return marts.approx_daily_sales(c.fact_orders, c.star.calendar)


def daily_sales_gross(spark: SparkSession, root: str) -> DataFrame:
    """Daily gross sales from the calendar start, stored as ``daily_sales_gross``."""
    c = context(spark, root)
    df = marts.daily_sales_gross(c.fact_orders, c.star.calendar, c.settings.calendar_start)
    return _stored(spark, "daily_sales_gross", df).orderBy("full_date")


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily dashboard with campaign measures."""
    return context(spark, root).mart("dashboard_summary")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share an order, with how much more often than by chance."""
    c = context(spark, root)
    return baskets.products_bought_together(c.tables["line_products"], dimensions.dim_product(c.tables["product_catalog"], c.settings.now))


def order_load_trace(spark: SparkSession, root: str) -> DataFrame:
    """What became of every order id in the department files."""
    c = context(spark, root)
    return order_trace.order_load_trace(c.tables, c.settings.calendar_start, c.settings.calendar_end)


# ------------------------------------------------------------ ROAS marts


def campaign_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: orders, offers used, revenue, ROAS, profit and margin."""
    return context(spark, root).mart("campaign_effectiveness")


def campaign_roas(spark: SparkSession, root: str) -> DataFrame:
    """Campaign ROAS rated on the unrounded ratio, cost joined by name."""
    return context(spark, root).mart("campaign_roas")


def campaign_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Costed campaigns rated on rounded ROAS and on margin."""
    return context(spark, root).mart("campaign_profitability")


def monthly_roas_basic(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and ROAS per costed campaign."""
    return context(spark, root).mart("monthly_roas_basic")


def monthly_roas(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ROAS with conversion rate, profit, quarter and year."""
    return context(spark, root).mart("monthly_roas")


def roas_trends(spark: SparkSession, root: str) -> DataFrame:
    """Rolling mean, month-on-month change and level of monthly ROAS."""
    return context(spark, root).mart("roas_trends")


def campaign_roas_stats(spark: SparkSession, root: str) -> DataFrame:
    """ROAS statistics and ratings per campaign across its months."""
    return context(spark, root).mart("campaign_roas_stats")


def roas_coverage(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of ROAS coverage and mart sizes.

    The order fact and campaign facts feed five marts here; they are
    written once so each is computed a single time.
    """
    c = context(spark, root)
    fact = materialize(c.fact_orders, "fact_orders")
    perf = c.campaign_performance
    camps = materialize(c.costed_campaigns, "campaigns")
    eff = roas.campaign_effectiveness(perf, camps, fact, c.campaign_cost)
    cr = roas.campaign_roas(eff, camps)
    monthly = materialize(roas.monthly_roas(fact, perf, camps, c.star.calendar), "monthly_roas")
    return roas.roas_coverage(camps, cr, monthly, roas.roas_trends(monthly), roas.campaign_roas_stats(monthly))


# ------------------------------------------------------------ quality and load checks


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each warehouse table; CRITICAL when empty."""
    return quality.check_row_counts(context(spark, root).warehouse_tables())


def check_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required dimension columns."""
    return quality.check_nulls(context(spark, root).warehouse_tables())


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated natural keys in the dimensions and the raw department tables."""
    c = context(spark, root)
    frames = {**c.warehouse_tables(), **{n: c.tables[n] for n in c.tables}}
    return quality.check_duplicate_keys(frames, list(quality.DIMENSION_KEYS) + list(quality.RAW_KEYS))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys without a dimension row, per fact column."""
    w = context(spark, root).warehouse_tables()
    return quality.check_foreign_keys(w["fact_orders"], w)


def check_business_rules(spark: SparkSession, root: str) -> DataFrame:
    """Negative amounts, future order dates and non-positive quantities."""
    c = context(spark, root)
    return quality.check_business_rules(c.fact_orders, c.star.calendar, c.settings.as_of)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Post-load quality suite, stored as ``quality_issues``; fails the run on CRITICAL."""
    c = context(spark, root)
    tables = {**c.warehouse_tables(), "fact_orders": materialize(c.fact_orders, "fact")}
    issues = Warehouse(spark).replace("quality_issues", quality.quality_issues(tables, c.settings.as_of))
    return quality.quality_report(issues)


def validate_star(spark: SparkSession, root: str) -> DataFrame:
    """Warnings for an empty customer, product or date dimension or order fact."""
    return quality.validate_star(context(spark, root).warehouse_tables())


def staging_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate between staging and warehouse; raises ``RunFailed`` when there are no products."""
    t = context(spark, root).tables
    gate = quality.staging_gate(t["product_catalog"], t["customer_profiles"], t["order_headers"])
    if not gate.where("NOT passed").isEmpty():
        raise RunFailed("staging gate failed")
    return gate


def profile_sources(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of every department table."""
    return quality.profile_sources(dict(context(spark, root).tables))


def count_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per department table."""
    t = context(spark, root).tables
    return quality.union_all([quality.count_duplicate_rows(t[n], n) for n in t])


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of department and warehouse tables, largest first."""
    c = context(spark, root)
    return quality.table_row_counts(dict(c.tables), c.warehouse_tables())


def dimension_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total and current rows per dimension and the calendar span."""
    w = context(spark, root).warehouse_tables()
    w.pop("fact_orders")
    order = ("dim_customer", "dim_product", "dim_merchant", "dim_staff", "dim_campaign", "dim_date")
    return quality.dimension_load_summary({n: w[n] for n in order})


def fact_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the loaded order fact."""
    return quality.fact_load_summary(materialize(context(spark, root).fact_orders, "fact"))


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Run metrics for notification."""
    c = context(spark, root)
    s = c.star
    return quality.run_metrics(s.customer, s.product, s.merchant, c.fact_orders, s.calendar, c.settings.as_of)


def preview_latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most recent orders of the fact."""
    c = context(spark, root)
    return quality.preview_latest_orders(c.fact_orders, c.star.calendar)


def quality_severity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Issue counts per severity of the post-load quality suite."""
    c = context(spark, root)
    return quality.severity_summary(quality.quality_issues(c.warehouse_tables(), c.settings.as_of))
