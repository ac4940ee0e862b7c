"""Rating bands, trends and quality checks on hand-made rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from storeloom.plans import quality, roas


def test_roas_ratings_on_unrounded_and_rounded_ratio(spark):
    eff = spark.createDataFrame(
        [("A", None, D("1000.00"), D("0.00"), 10, 5, D("50.00"), D("2996.00"), D("3.00"), None, D("1996.00"),
          D("199.60"))],
        "campaign_name string, campaign_description string, campaign_cost decimal(12,2), detailed_cost decimal(22,2),"
        " total_orders bigint, campaigns_availed bigint, avail_rate decimal(7,2), total_revenue decimal(24,2),"
        " roas_basic decimal(18,2), roas_detailed decimal(18,2), campaign_profit decimal(24,2),"
        " profit_margin_pct decimal(18,2)")
    camps = spark.createDataFrame([(1, "A", D("1000.00"), True), (2, "B", None, True)],
                                  "campaign_key bigint, campaign_name string, campaign_cost decimal(12,2), "
                                  "is_current boolean")
    r = roas.campaign_roas(eff, camps).first()
    assert (r.roas, r.performance_rating) == (D("3.00"), "Good (2-3x)")
    p = roas.campaign_profitability(eff).first()
    assert (p.performance_rating, p.profitability_status) == ("Excellent (3x+)", "Profitable")


def test_roas_trends_example(spark):
    monthly = spark.createDataFrame(
        [(date(2024, 1, 1), "A", D("1.00"), D("2.00"), D("2.00"), 1),
         (date(2024, 2, 1), "A", D("1.00"), D("4.00"), D("4.00"), 1),
         (date(2024, 6, 1), "A", D("1.00"), D("9.00"), D("9.00"), 1)],
        "month_year date, campaign_name string, campaign_cost decimal(12,2), monthly_roas decimal(18,2), "
        "monthly_revenue decimal(24,2), monthly_orders bigint")
    rows = roas.roas_trends(monthly).collect()
    assert [r.roas_3month_avg for r in rows] == [D("2.00"), D("3.00"), D("5.00")]
    assert [r.roas_mom_pct_change for r in rows] == [None, D("100.0"), D("125.0")]
    assert [r.performance_level for r in rows] == ["Poor", "Poor", "Fair"]


def test_single_month_campaign_is_highly_variable(spark):
    monthly = spark.createDataFrame(
        [(date(2024, 1, 1), "A", D("25.00"), D("25.00"), 3, D("50.00"))],
        "month_year date, campaign_name string, monthly_roas decimal(18,2), monthly_revenue decimal(24,2), "
        "monthly_orders bigint, monthly_conversion_rate decimal(7,2)")
    r = roas.campaign_roas_stats(monthly).first()
    assert r.roas_volatility is None and r.consistency_rating == "Highly Variable"
    assert r.overall_rating == "High Performer"


def test_duplicate_keys_example(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (None,), (None,)], "k int")
    r = quality.check_duplicate_keys({"t": df}, [("t", "k")]).first()
    assert (r.repeated_keys, r.surplus_rows, r.passed, r.severity) == (2, 3, False, "HIGH")


def test_foreign_key_example(spark):
    fact = spark.createDataFrame([(1,), (9,), (None,)], "customer_key bigint")
    dim = spark.createDataFrame([(1,)], "customer_key bigint")
    r = quality.check_foreign_keys(fact, {"dim_customer": dim}, [("customer_key", "dim_customer", "customer_key")])
    row = r.first()
    assert (row.orphan_count, row.null_count, row.severity) == (1, 1, "CRITICAL")


def test_foreign_keys_of_two_roles_and_of_an_empty_fact(spark):
    fact = spark.createDataFrame([(1, 5), (1, 6), (None, 7), (3, 7)], "order_date_key bigint, estimated_arrival_key int")
    days = spark.createDataFrame([(1,), (5,), (5,), (None,)], "date_key int")
    roles = [(c, "dim_date", "date_key") for c in fact.columns]
    count = lambda f: {r.column_name: (r.orphan_count, r.null_count, r.passed) for r in quality.check_foreign_keys(f, {"dim_date": days}, roles).collect()}
    assert count(fact) == {"order_date_key": (1, 1, False), "estimated_arrival_key": (3, 0, False)}
    assert count(fact.limit(0)) == dict.fromkeys(fact.columns, (0, 0, True))


def test_bitmaps_count_every_key_once_across_loads(spark):
    keys = [None, -40_000, -1, 0, 1, 1, 32_768, 32_769, 20_240_630, 20_240_630]
    first, second = (quality.key_bitmaps(spark.createDataFrame([(k,) for k in part], "k bigint"), "k") for part in (keys, keys[3:] + [9]))
    merged = first.unionAll(second).groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    assert merged.agg(F.sum(F.bitmap_count("bits"))).first()[0] == len({*keys, 9} - {None})


def test_profile_repeat_flag(spark):
    one = spark.createDataFrame([(i,) for i in [1, 1, 2, 3, 4, 5, 6, 7, 8, 9]], "v int")
    two = spark.createDataFrame([(i,) for i in [1, 1, 1, 3, 4, 5, 6, 7, 8, 9]], "v int")
    a = quality.profile_table(one, "t").first()
    b = quality.profile_table(two, "t").first()
    assert (a.repeats, a.repeats_flagged, b.repeats, b.repeats_flagged) == (1, False, 2, True)
    nulls = quality.profile_table(spark.createDataFrame([(None,), (None,), (1,)], "v int"), "t").first()
    assert (nulls.null_count, nulls.distinct_values, nulls.repeats) == (2, 1, 1)


def test_business_rules_and_nulls_do_not_count(spark):
    fact = spark.createDataFrame(
        [(1, D("-1.00"), 0), (2, None, None), (3, D("5.00"), 2)],
        "order_date_key bigint, net_amount decimal(14,2), quantity int")
    cal = spark.createDataFrame([(1, date(2024, 7, 1)), (2, date(2024, 1, 1)), (3, date(2024, 6, 30))],
                                "date_key bigint, full_date date")
    got = {r.rule: r.violations for r in quality.check_business_rules(fact, cal, date(2024, 6, 30)).collect()}
    assert got == {"negative_amounts": 1, "future_order_dates": 1, "zero_quantity_orders": 1}


def test_quality_report_passes_without_critical(spark):
    issues = spark.createDataFrame([("x", "HIGH", "t", None, 1, "d")],
                                   "check_name string, severity string, table_name string, column_name string, "
                                   "affected_rows bigint, description string")
    assert quality.quality_report(issues).first().passed is True
    summary = quality.severity_summary(issues).collect()
    assert [(r.severity, r.issues) for r in summary] == [("HIGH", 1)]


def test_cost_assignment_default_and_listed(spark):
    dim = spark.createDataFrame([(1, 1, "me neither", True), (2, 2, "Other", True), (3, 3, "me neither", False)],
                                "campaign_key bigint, campaign_id int, campaign_name string, is_current boolean")
    got = {r.campaign_key: r for r in roas.assign_campaign_costs(dim, datetime(2024, 6, 30)).collect()}
    assert got[1].campaign_cost == D("150000.00") and got[2].campaign_cost == D("100000.00")
    assert got[3].campaign_cost is None and got[1].cost_type == "digital_marketing"
