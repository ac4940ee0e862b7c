"""Campaign cost and return-on-ad-spend (ROAS) marts.

ROAS is gross order revenue over campaign cost. Revenue counts every order
linked to a campaign, whether or not the offer was used. All inputs are small
after the first aggregation (one row per campaign, or per campaign and
month), so the windows and name joins here run over compact tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeloom.functions.bands import (
    CONSISTENCY, MONTHLY_LEVELS, OVERALL_RATINGS, PROFITABILITY, ROAS_POOR, ROAS_RATINGS, band,
)
from storeloom.functions.dates import month_start, quarter_start
from storeloom.functions.money import percent, ratio, sum_money
from storeloom.operators.grouping import combine_rows
from storeloom.operators.merge import add_columns
from storeloom.plans.dimensions import ts

# Estimated spend per campaign name; names not listed get DEFAULT_CAMPAIGN_COST.
CAMPAIGN_COSTS = {
    "me neither": Decimal("150000.00"),
    "stick a fork in it": Decimal("140000.00"),
    "you must be new here": Decimal("135000.00"),
    "how do I get to the train station": Decimal("145000.00"),
    "mind your own beeswax": Decimal("120000.00"),
    "wouldn't you know it": Decimal("118000.00"),
    "pound for pound": Decimal("119000.00"),
    "could be written on the back of a postage stamp": Decimal("115000.00"),
    "on the huh": Decimal("110000.00"),
    "would it hurt": Decimal("117000.00"),
}
DEFAULT_CAMPAIGN_COST = Decimal("100000.00")
COST_TYPE = "digital_marketing"


def assign_campaign_costs(campaigns: DataFrame, now: datetime,
                          costs: Mapping[str, Decimal] | None = None,
                          default: Decimal = DEFAULT_CAMPAIGN_COST) -> DataFrame:
    """Set the cost of every current campaign by exact name, with a default.

    Cost columns are added first when an older dimension lacks them. The
    cost list is a parameter held on the driver, so its broadcast size is
    known. Non-current members keep their values. Re-running gives the same
    costs.
    """
    costs = CAMPAIGN_COSTS if costs is None else costs
    spark = campaigns.sparkSession
    dim = add_columns(campaigns, {
        "campaign_cost": F.lit(None).cast("decimal(12,2)"),
        "cost_type": F.lit(None).cast("string"),
        "cost_last_updated": F.lit(None).cast("timestamp_ntz"),
    })
    table = spark.createDataFrame(
        [(k, v) for k, v in costs.items()], "_cost_name string, _cost decimal(12,2)"
    )
    j = dim.join(F.broadcast(table), dim["campaign_name"] == table["_cost_name"], "left")
    cur = F.col("is_current")
    new_cost = F.coalesce(F.col("_cost"), F.lit(default).cast("decimal(12,2)"))
    return j.select(*[
        (F.when(cur, new_cost).otherwise(F.col(c)).cast("decimal(12,2)").alias(c) if c == "campaign_cost" else
         F.when(cur, F.lit(COST_TYPE)).otherwise(F.col(c)).alias(c) if c == "cost_type" else
         F.when(cur, ts(now)).otherwise(F.col(c)).alias(c) if c == "cost_last_updated" else
         F.col(c))
        for c in dim.columns
    ])


def _current(campaigns: DataFrame) -> DataFrame:
    return campaigns.filter(F.col("is_current"))


def campaign_effectiveness(performance: DataFrame, campaigns: DataFrame, orders: DataFrame,
                           cost_fact: DataFrame) -> DataFrame:
    """Per campaign name, description, cost and booked cost: orders, use, revenue, ROAS."""
    booked = cost_fact.groupBy("campaign_key").agg(F.sum("cost_amount").alias("_booked"))
    camp = _current(campaigns).select(
        "campaign_key", "campaign_name", "campaign_description",
        F.coalesce("campaign_cost", F.lit(0)).cast("decimal(12,2)").alias("campaign_cost"),
    ).join(booked, "campaign_key", "left").withColumn(
        "detailed_cost", F.coalesce("_booked", F.lit(0)).cast("decimal(22,2)")
    ).drop("_booked")
    rows = (
        performance.select("campaign_key", "order_id", "availed")
        .join(camp, "campaign_key")
        .join(orders.select("order_id", "gross_amount"), "order_id", "left")
    )
    g = rows.groupBy("campaign_name", "campaign_description", "campaign_cost", "detailed_cost").agg(
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.count_if(F.col("availed")).cast("bigint").alias("campaigns_availed"),
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(sum_money("gross_amount"), F.lit(0)).cast("decimal(24,2)").alias("total_revenue"),
    )
    c = F.col("campaign_cost")
    rev = F.col("total_revenue")
    profit = F.when(c > 0, rev - c).otherwise(F.lit(0)).cast("decimal(24,2)")
    return g.select(
        "campaign_name", "campaign_description", "campaign_cost", "detailed_cost",
        "total_orders", "campaigns_availed",
        percent("campaigns_availed", "_rows", 2, 7).alias("avail_rate"),
        "total_revenue",
        F.when(c > 0, ratio(rev, c, 2, 18)).alias("roas_basic"),
        F.when(F.col("detailed_cost") > 0, ratio(rev, "detailed_cost", 2, 18)).alias("roas_detailed"),
        profit.alias("campaign_profit"),
        F.when(c > 0, percent(rev - c, c, 2, 18)).alias("profit_margin_pct"),
    ).orderBy(F.col("total_revenue").desc(), "campaign_name", "campaign_description", "campaign_cost",
              "detailed_cost")


def campaign_roas(effectiveness: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Effectiveness rows joined by name to every current member's cost, rated.

    The rating uses the unrounded ratio; namesakes multiply rows.
    """
    members = _current(campaigns).select(
        F.col("campaign_name").alias("_member_name"), F.col("campaign_cost").alias("_member_cost")
    )
    j = effectiveness.join(members, effectiveness["campaign_name"] == members["_member_name"], "left")
    c = F.coalesce(F.col("_member_cost"), F.lit(0)).cast("decimal(12,2)")
    rev = F.col("total_revenue")
    exact = F.try_divide(rev.cast("decimal(28,4)"), F.when(c > 0, c).cast("decimal(20,2)"))
    rating = F.when(c > 0, band(exact, ROAS_RATINGS, ROAS_POOR)).otherwise("No Cost Data")
    out = j.select(
        "campaign_name", "total_orders", "campaigns_availed", "avail_rate", "total_revenue",
        c.alias("campaign_cost"),
        F.when(c > 0, ratio(rev, c, 2, 18)).alias("roas"),
        F.when(c > 0, rev - c).otherwise(F.lit(0)).cast("decimal(24,2)").alias("campaign_profit"),
        rating.alias("performance_rating"),
        F.coalesce(exact, F.lit(0)).alias("_ratio"),
    )
    return out.orderBy(F.col("_ratio").desc(), "campaign_name").drop("_ratio")


def campaign_profitability(effectiveness: DataFrame) -> DataFrame:
    """Campaigns with a cost, rated on the rounded ROAS and on the margin."""
    e = effectiveness.filter(F.col("campaign_cost") > 0)
    r = F.col("roas_basic")
    return e.select(
        "campaign_name", "total_revenue", "campaign_cost", r.alias("roas"), "campaign_profit",
        "profit_margin_pct",
        band(r, ROAS_RATINGS, ROAS_POOR, null_label="No Data").alias("performance_rating"),
        band(F.col("profit_margin_pct"), PROFITABILITY, "Loss", null_label="No Data").alias("profitability_status"),
    ).orderBy(F.col("roas").desc_nulls_last(), "campaign_name")


def _monthly_rows(orders: DataFrame, performance: DataFrame, campaigns: DataFrame,
                  calendar: DataFrame) -> DataFrame:
    costed = _current(campaigns).filter(F.col("campaign_cost") > 0).select(
        "campaign_key", "campaign_name", "campaign_cost"
    )
    days = F.broadcast(calendar.select(F.col("date_key").alias("order_date_key"), "full_date"))
    return (
        orders.select("order_id", "order_date_key", "gross_amount")
        .join(performance.select("order_id", "campaign_key", "availed"), "order_id")
        .join(costed, "campaign_key")
        .join(days, "order_date_key")
        .withColumn("month_year", month_start("full_date"))
    )


def _monthly_groups(rows: DataFrame) -> DataFrame:
    # Both the fact and the performance fact hold one row per order, so each
    # order appears once per group and plain counts equal distinct counts.
    return rows.groupBy("month_year", "campaign_name", "campaign_cost").agg(
        F.count("order_id").cast("bigint").alias("monthly_orders"),
        sum_money("gross_amount").alias("monthly_revenue"),
        F.count_if(F.col("availed")).cast("bigint").alias("_converted"),
    )


def monthly_roas_basic(orders: DataFrame, performance: DataFrame, campaigns: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Monthly revenue and ROAS per costed campaign (whole cost every month)."""
    g = _monthly_groups(_monthly_rows(orders, performance, campaigns, calendar))
    return g.select(
        "month_year", "campaign_name", "campaign_cost", "monthly_orders", "monthly_revenue",
        F.col("campaign_cost").cast("decimal(16,2)").alias("avg_monthly_cost"),
        ratio("monthly_revenue", "campaign_cost", 2, 18).alias("monthly_roas"),
    ).orderBy(F.col("month_year").desc(), F.col("monthly_roas").desc(), "campaign_name", "campaign_cost")


def monthly_roas(orders: DataFrame, performance: DataFrame, campaigns: DataFrame,
                 calendar: DataFrame) -> DataFrame:
    """Monthly ROAS with conversion rate, profit, quarter and year."""
    g = _monthly_groups(_monthly_rows(orders, performance, campaigns, calendar))
    cost = F.col("campaign_cost").cast("decimal(16,2)")
    return g.select(
        "month_year", "campaign_name", "campaign_cost", "monthly_orders", "monthly_revenue",
        cost.alias("avg_monthly_cost"),
        ratio("monthly_revenue", "campaign_cost", 2, 18).alias("monthly_roas"),
        percent("_converted", "monthly_orders", 2, 7).alias("monthly_conversion_rate"),
        (F.col("monthly_revenue") - cost).cast("decimal(24,2)").alias("monthly_profit"),
        quarter_start("month_year").alias("quarter_year"),
        F.year("month_year").alias("year"),
    ).orderBy(F.col("month_year").desc(), F.col("monthly_roas").desc(), "campaign_name", "campaign_cost")


def roas_trends(monthly: DataFrame) -> DataFrame:
    """Rolling three-row mean, month-on-month change and level per campaign.

    Months are not filled in, so "previous" is the previous row of the
    campaign. Windows are partitioned by campaign, one group per campaign
    with at most one row per month.
    """
    w = Window.partitionBy("campaign_name").orderBy("month_year", "campaign_cost")
    r = F.col("monthly_roas")
    prev = F.lag(r).over(w)
    rolling_sum = F.sum(r).over(w.rowsBetween(-2, 0))
    rolling_n = F.count(r).over(w.rowsBetween(-2, 0))
    change = (r - prev).cast("decimal(18,2)")
    return monthly.select(
        "month_year", "campaign_name", "monthly_roas", "monthly_revenue", "monthly_orders",
        ratio(rolling_sum, rolling_n, 2, 18).alias("roas_3month_avg"),
        change.alias("roas_mom_change"),
        F.when(prev > 0, percent(r - prev, prev, 1, 18)).alias("roas_mom_pct_change"),
        band(r, MONTHLY_LEVELS, "Very Poor").alias("performance_level"),
    ).orderBy("campaign_name", "month_year")


def campaign_roas_stats(monthly: DataFrame) -> DataFrame:
    """Across a campaign's months: activity, mean/best/worst ROAS, volatility, ratings."""
    r = F.col("monthly_roas")
    g = monthly.groupBy("campaign_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("months_active"),
        F.sum(r).alias("_roas_sum"),
        F.count(r).alias("_roas_n"),
        F.max(r).alias("best_roas"),
        F.min(r).alias("worst_roas"),
        F.stddev_samp(r.cast("double")).alias("_sd"),
        F.sum("monthly_revenue").cast("decimal(24,2)").alias("total_revenue"),
        F.sum("monthly_orders").cast("bigint").alias("total_orders"),
        F.sum("monthly_conversion_rate").alias("_conv_sum"),
        F.count("monthly_conversion_rate").alias("_conv_n"),
    )
    exact_mean = F.try_divide(F.col("_roas_sum").cast("decimal(28,4)"), F.col("_roas_n").cast("decimal(20,2)"))
    return g.select(
        "campaign_name", "months_active",
        ratio("_roas_sum", "_roas_n", 2, 18).alias("avg_roas"),
        F.col("best_roas").cast("decimal(18,2)").alias("best_roas"),
        F.col("worst_roas").cast("decimal(18,2)").alias("worst_roas"),
        F.round(F.col("_sd"), 2).alias("roas_volatility"),
        "total_revenue", "total_orders",
        ratio("_conv_sum", "_conv_n", 2, 7).alias("avg_conversion_rate"),
        band(exact_mean, OVERALL_RATINGS, "Low Performer").alias("overall_rating"),
        band(F.col("_sd"), CONSISTENCY, "Highly Variable", null_label="Highly Variable", at_most=True)
        .alias("consistency_rating"),
    ).orderBy(F.col("avg_roas").desc_nulls_last(), "campaign_name")


def roas_coverage(campaigns: DataFrame, campaign_roas_rows: DataFrame, monthly: DataFrame,
                  trends: DataFrame, stats: DataFrame) -> DataFrame:
    """One row: cost coverage, ROAS averages, total profit and mart sizes."""
    cur = _current(campaigns)
    cov = cur.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_campaigns"),
        F.count_if(F.col("campaign_cost") > 0).cast("bigint").alias("campaigns_with_cost"),
    ).withColumn("cost_coverage_pct", percent("campaigns_with_cost", "total_campaigns", 1, 5))
    rr = campaign_roas_rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("roas_rows"),
        F.count("roas").cast("bigint").alias("campaigns_with_roas"),
        ratio(F.sum("roas"), F.count("roas"), 2, 18).alias("avg_roas"),
        F.sum("campaign_profit").cast("decimal(24,2)").alias("total_profit"),
    )
    mr = monthly.agg(
        F.count(F.lit(1)).cast("bigint").alias("monthly_records"),
        ratio(F.sum("monthly_roas"), F.count("monthly_roas"), 2, 18).alias("avg_monthly_roas"),
    )
    tr = trends.agg(F.count(F.lit(1)).cast("bigint").alias("trend_records"))
    st = stats.agg(F.count(F.lit(1)).cast("bigint").alias("summary_records"))
    row = combine_rows(cov, rr, mr, tr, st)
    return row.select(
        "total_campaigns", "campaigns_with_cost", "cost_coverage_pct", "roas_rows", "campaigns_with_roas",
        "avg_roas", "total_profit", "monthly_records", "trend_records", "summary_records", "avg_monthly_roas",
    )
