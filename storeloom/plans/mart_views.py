"""The sales and campaign marts as catalog views over the warehouse tables.

A view names its tables and is resolved at every read, so it always shows the
current version of the facts and dimensions. ``$db`` stands for the warehouse
database and ``$since`` for the first day of the gross sales report. Results equal those of the functions in ``marts`` and
``roas``, which take DataFrames from anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from storeloom.functions.bands import (
    CONSISTENCY, MONTHLY_LEVELS, OVERALL_RATINGS, PROFITABILITY, ROAS_POOR, ROAS_RATINGS,
)
from storeloom.sinks.tables import Warehouse


def _quotient(num: str, den: str) -> str:
    """SQL for a quotient with at least ten places, NULL when ``den`` is 0."""
    return f"try_divide(cast({num} as decimal(28,4)), nullif(cast({den} as decimal(20,2)), 0))"


def _ratio(num: str, den: str, scale: int = 2, precision: int = 16) -> str:
    """SQL for ``num / den`` rounded half-up once."""
    return f"cast(round({_quotient(num, den)}, {scale}) as decimal({precision},{scale}))"


def _percent(num: str, den: str, scale: int = 2, precision: int = 7) -> str:
    return _ratio(f"cast({num} as decimal(28,4)) * 100", den, scale, precision)


def _money(amount: str) -> str:
    """SQL for an exact sum of money, added as 64-bit cents."""
    return f"cast(cast(sum(cast({amount} * 100 as bigint)) as decimal(20,0)) * 0.01 as decimal(24,2))"


def _band(value: str, thresholds: Sequence[tuple[float, str]], default: str, null_label: str | None = None,
          at_most: bool = False) -> str:
    """SQL for the label of the first threshold that ``value`` reaches."""
    cases = [f"when {value} is null then '{null_label}'"] if null_label else []
    cases += [f"when {value} {'<=' if at_most else '>='} {t} then '{label}'" for t, label in thresholds]
    return f"case {' '.join(cases)} else '{default}' end"


ORDERS_WITH_DIMENSIONS = """
select f.order_id, f.quantity, f.unit_price, f.gross_amount, f.discount_amount, f.net_amount, f.availed,
       f.delivery_status, f.logistics_provider, f.processing_time_hours, f.on_time_delivery,
       o.full_date order_date, o.year order_year, o.month order_month, o.month_name order_month_name,
       o.quarter order_quarter, o.day_name order_day_name,
       a.full_date estimated_arrival_date, a.year arrival_year, a.month arrival_month, a.month_name arrival_month_name,
       c.customer_id, c.name customer_name, c.job_title, c.job_level,
       p.product_id, p.product_name, p.product_type, p.price product_base_price,
       m.merchant_id, m.merchant_name, s.staff_id, s.staff_name, s.role staff_role,
       g.campaign_id, g.campaign_name, g.campaign_description, g.discount campaign_discount
from $db.fact_orders f
left join $db.dim_date o on o.date_key = f.order_date_key
left join $db.dim_date a on a.date_key = f.estimated_arrival_key
left join $db.dim_customer c on c.customer_key = f.customer_key and c.is_current
left join $db.dim_product p on p.product_key = f.product_key and p.is_current
left join $db.dim_merchant m on m.merchant_key = f.merchant_key and m.is_current
left join $db.dim_staff s on s.staff_key = f.staff_key and s.is_current
left join $db.dim_campaign g on g.campaign_key = f.campaign_key and g.is_current
"""

CUSTOMER_SEGMENTS = f"""
with levels as (
  select c.job_level, count(distinct f.customer_key) customer_count, count(*) total_orders,
         {_money("f.gross_amount")} total_revenue, sum(f.quantity) items
  from $db.fact_orders f join $db.dim_customer c on c.customer_key = f.customer_key and c.is_current
  group by c.job_level)
select job_level, customer_count, total_orders, total_revenue,
       {_ratio("total_revenue", "total_orders")} avg_order_value,
       {_ratio("items", "total_orders")} avg_quantity_per_order,
       {_percent("total_revenue", "(select sum(total_revenue) from levels)")} revenue_percentage,
       {_percent("customer_count", "(select sum(customer_count) from levels)")} customer_percentage
from levels
order by total_revenue desc, job_level
"""

MERCHANT_PERFORMANCE = f"""
with names as (
  select m.merchant_name, count(f.order_id) total_orders, count(distinct f.customer_key) unique_customers,
         {_money("f.gross_amount")} total_revenue, count_if(f.on_time_delivery) on_time_deliveries
  from $db.fact_orders f join $db.dim_merchant m on m.merchant_key = f.merchant_key and m.is_current
  group by m.merchant_name)
select merchant_name, total_orders, unique_customers, total_revenue,
       {_ratio("total_revenue", "total_orders")} avg_order_value,
       {_ratio("total_revenue", "total_orders")} revenue_per_order,
       {_percent("total_revenue", "(select sum(total_revenue) from names)")} revenue_share_percentage,
       on_time_deliveries,
       {_percent("on_time_deliveries", "total_orders")} on_time_delivery_rate
from names
order by total_revenue desc, merchant_name
"""

DAILY_SALES_GROSS = f"""
with days as (
  select d.full_date, d.year, d.month, count(f.order_id) daily_orders, count(distinct f.customer_key) daily_customers,
         {_money("f.gross_amount")} daily_revenue, sum(f.quantity) daily_quantity_sold
  from $db.fact_orders f join $db.dim_date d on d.date_key = f.order_date_key
  where d.full_date >= date'$since'
  group by d.full_date, d.year, d.month)
select full_date, year, month, daily_orders, daily_customers, daily_revenue,
       {_ratio("daily_revenue", "daily_orders")} avg_order_value, daily_quantity_sold
from days
order by full_date
"""

DASHBOARD_SUMMARY = f"""
with days as (
  select d.full_date, {_money("f.net_amount")} daily_revenue, count(f.order_id) daily_orders,
         count(distinct f.customer_key) daily_customers, sum(f.quantity) daily_quantity_sold,
         {_money("f.discount_amount")} daily_discounts, count_if(p.availed) daily_campaigns_availed,
         count(p.order_id) daily_campaign_orders,
         cast(coalesce({_money("if(p.availed, f.net_amount, null)")}, 0) as decimal(24,2)) daily_campaign_revenue
  from $db.fact_orders f left join $db.fact_campaign_performance p on p.order_id = f.order_id
  join $db.dim_date d on d.date_key = f.order_date_key
  group by d.full_date)
select full_date, daily_revenue, daily_orders, daily_customers,
       {_ratio("daily_revenue", "daily_orders")} avg_order_value,
       daily_quantity_sold, daily_discounts, daily_campaigns_availed, daily_campaign_orders,
       {_percent("daily_campaigns_availed", "daily_campaign_orders")} daily_campaign_avail_rate,
       daily_campaign_revenue
from days
order by full_date desc
"""

CAMPAIGN_EFFECTIVENESS = f"""
with booked as (
  select campaign_key, sum(cost_amount) amount from $db.fact_campaign_cost group by campaign_key),
campaigns as (
  select c.campaign_key, c.campaign_name, c.campaign_description,
         cast(coalesce(c.campaign_cost, 0) as decimal(12,2)) campaign_cost,
         cast(coalesce(b.amount, 0) as decimal(22,2)) detailed_cost
  from $db.dim_campaign c left join booked b on b.campaign_key = c.campaign_key
  where c.is_current),
used as (
  select c.campaign_name, c.campaign_description, c.campaign_cost, c.detailed_cost,
         count(distinct p.order_id) total_orders, count_if(p.availed) campaigns_availed, count(*) touches,
         cast(coalesce({_money("f.gross_amount")}, 0) as decimal(24,2)) total_revenue
  from $db.fact_campaign_performance p left join $db.fact_orders f on f.order_id = p.order_id
  join campaigns c on c.campaign_key = p.campaign_key
  group by c.campaign_name, c.campaign_description, c.campaign_cost, c.detailed_cost)
select campaign_name, campaign_description, campaign_cost, detailed_cost, total_orders, campaigns_availed,
       {_percent("campaigns_availed", "touches")} avail_rate, total_revenue,
       if(campaign_cost > 0, {_ratio("total_revenue", "campaign_cost", 2, 18)}, null) roas_basic,
       if(detailed_cost > 0, {_ratio("total_revenue", "detailed_cost", 2, 18)}, null) roas_detailed,
       cast(if(campaign_cost > 0, total_revenue - campaign_cost, 0) as decimal(24,2)) campaign_profit,
       if(campaign_cost > 0, {_percent("(total_revenue - campaign_cost)", "campaign_cost", 2, 18)}, null) profit_margin_pct
from used
order by total_revenue desc, campaign_name, campaign_description, campaign_cost, detailed_cost
"""

CAMPAIGN_ROAS = f"""
with members as (
  select e.*, cast(coalesce(m.campaign_cost, 0) as decimal(12,2)) member_cost
  from $db.campaign_effectiveness e
  left join $db.dim_campaign m on m.campaign_name = e.campaign_name and m.is_current)
select campaign_name, total_orders, campaigns_availed, avail_rate, total_revenue, member_cost campaign_cost,
       if(member_cost > 0, {_ratio("total_revenue", "member_cost", 2, 18)}, null) roas,
       cast(if(member_cost > 0, total_revenue - member_cost, 0) as decimal(24,2)) campaign_profit,
       if(member_cost > 0, {_band(_quotient("total_revenue", "member_cost"), ROAS_RATINGS, ROAS_POOR)}, 'No Cost Data')
         performance_rating
from members
order by coalesce({_quotient("total_revenue", "member_cost")}, 0) desc, campaign_name
"""

CAMPAIGN_PROFITABILITY = f"""
select campaign_name, total_revenue, campaign_cost, roas_basic roas, campaign_profit, profit_margin_pct,
       {_band("roas_basic", ROAS_RATINGS, ROAS_POOR, "No Data")} performance_rating,
       {_band("profit_margin_pct", PROFITABILITY, "Loss", "No Data")} profitability_status
from $db.campaign_effectiveness
where campaign_cost > 0
order by roas desc nulls last, campaign_name
"""

MONTHLY_ROAS = f"""
with months as (
  select trunc(d.full_date, 'month') month_year, c.campaign_name, c.campaign_cost, count(f.order_id) monthly_orders,
         {_money("f.gross_amount")} monthly_revenue, count_if(p.availed) converted
  from $db.fact_orders f join $db.fact_campaign_performance p on p.order_id = f.order_id
  join $db.dim_campaign c on c.campaign_key = p.campaign_key and c.is_current and c.campaign_cost > 0
  join $db.dim_date d on d.date_key = f.order_date_key
  group by 1, 2, 3)
select month_year, campaign_name, campaign_cost, monthly_orders, monthly_revenue,
       cast(campaign_cost as decimal(16,2)) avg_monthly_cost,
       {_ratio("monthly_revenue", "campaign_cost", 2, 18)} monthly_roas,
       {_percent("converted", "monthly_orders")} monthly_conversion_rate,
       cast(monthly_revenue - campaign_cost as decimal(24,2)) monthly_profit,
       trunc(month_year, 'quarter') quarter_year, year(month_year) year
from months
order by month_year desc, monthly_roas desc, campaign_name, campaign_cost
"""

MONTHLY_ROAS_BASIC = """
select month_year, campaign_name, campaign_cost, monthly_orders, monthly_revenue, avg_monthly_cost, monthly_roas
from $db.monthly_roas
order by month_year desc, monthly_roas desc, campaign_name, campaign_cost
"""

ROAS_TRENDS = f"""
with months as (
  select *, lag(monthly_roas) over campaign previous,
         sum(monthly_roas) over last_three last_sum, count(monthly_roas) over last_three last_count
  from $db.monthly_roas
  window campaign as (partition by campaign_name order by month_year, campaign_cost),
         last_three as (partition by campaign_name order by month_year, campaign_cost
                        rows between 2 preceding and current row))
select month_year, campaign_name, monthly_roas, monthly_revenue, monthly_orders,
       {_ratio("last_sum", "last_count", 2, 18)} roas_3month_avg,
       cast(monthly_roas - previous as decimal(18,2)) roas_mom_change,
       if(previous > 0, {_percent("(monthly_roas - previous)", "previous", 1, 18)}, null) roas_mom_pct_change,
       {_band("monthly_roas", MONTHLY_LEVELS, "Very Poor")} performance_level
from months
order by campaign_name, month_year
"""

CAMPAIGN_ROAS_STATS = f"""
with campaigns as (
  select campaign_name, count(*) months_active, sum(monthly_roas) roas_sum, count(monthly_roas) roas_count,
         max(monthly_roas) best_roas, min(monthly_roas) worst_roas, stddev_samp(cast(monthly_roas as double)) spread,
         cast(sum(monthly_revenue) as decimal(24,2)) total_revenue, sum(monthly_orders) total_orders,
         sum(monthly_conversion_rate) rate_sum, count(monthly_conversion_rate) rate_count
  from $db.monthly_roas
  group by campaign_name)
select campaign_name, months_active, {_ratio("roas_sum", "roas_count", 2, 18)} avg_roas, best_roas, worst_roas,
       round(spread, 2) roas_volatility, total_revenue, total_orders,
       {_ratio("rate_sum", "rate_count", 2, 7)} avg_conversion_rate,
       {_band(_quotient("roas_sum", "roas_count"), OVERALL_RATINGS, "Low Performer")} overall_rating,
       {_band("spread", CONSISTENCY, "Highly Variable", "Highly Variable", at_most=True)} consistency_rating
from campaigns
order by avg_roas desc nulls last, campaign_name
"""

MART_VIEWS = {
    "orders_with_dimensions": ORDERS_WITH_DIMENSIONS,
    "customer_segments": CUSTOMER_SEGMENTS,
    "merchant_performance": MERCHANT_PERFORMANCE,
    "daily_sales_gross": DAILY_SALES_GROSS,
    "dashboard_summary": DASHBOARD_SUMMARY,
    "campaign_effectiveness": CAMPAIGN_EFFECTIVENESS,
    "campaign_roas": CAMPAIGN_ROAS,
    "campaign_profitability": CAMPAIGN_PROFITABILITY,
    "monthly_roas": MONTHLY_ROAS,
    "monthly_roas_basic": MONTHLY_ROAS_BASIC,
    "roas_trends": ROAS_TRENDS,
    "campaign_roas_stats": CAMPAIGN_ROAS_STATS,
}

READS_VIEW = {
    "campaign_roas": "campaign_effectiveness",
    "campaign_profitability": "campaign_effectiveness",
    "monthly_roas_basic": "monthly_roas",
    "roas_trends": "monthly_roas",
    "campaign_roas_stats": "monthly_roas",
}

TABLES = ("dim_date", "dim_customer", "dim_product", "dim_merchant", "dim_staff", "dim_campaign", "fact_orders",
          "fact_campaign_performance", "fact_campaign_cost")

# Tables that marts join on order_id.
ORDER_KEYED = ("fact_orders", "fact_campaign_performance")


def tables_read(name: str) -> list[str]:
    """The warehouse tables behind one mart, those of a view that it reads included."""
    query = MART_VIEWS[name] + MART_VIEWS.get(READS_VIEW.get(name, ""), "")
    return [table for table in TABLES if f"$db.{table} " in query]


def view_query(name: str, database: str, since: date) -> str:
    """The query of one mart's view over the tables of ``database``."""
    return MART_VIEWS[name].replace("$db", database).replace("$since", since.isoformat())



def publish_view(warehouse: Warehouse, name: str, since: date) -> DataFrame:
    """Publish one mart's view, and before it the view that it reads."""
    if name in READS_VIEW:
        publish_view(warehouse, READS_VIEW[name], since)
    return warehouse.publish_view(name, view_query(name, warehouse.database, since))
