"""The order-fact loaders on hand-made orders with hand-computed amounts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from tables import make_tables

from storeloom.plans import facts, quality
from storeloom.settings import RunSettings

NOW = datetime(2024, 6, 30)
DAY = date(2024, 2, 27)


def _tables(spark):
    headers = [
        ("ORD1", "USER1", "3days", DAY),       # two lines (10.00, 2px) (20.00, 3pcs)
        ("ORD2", "USER1", "2024-03-05", DAY),  # no lines
        ("ORD3", "USER7x", "3 days", DAY),     # one line (10.00, none)
        ("ORD4", "USER1", "unknown", DAY),     # lines (10.00, 2) (NULL, 3)
        ("ORD5", "USER1", None, date(2019, 5, 1)),  # outside the calendar
        ("ORD6", "USER1", None, None),         # no date: never a fact row
        ("ORD1", "USER1", "3days", DAY),       # exact repeat
    ]
    prices = [
        (0, "ORD1", D("10.00"), "2px"), (1, "ORD1", D("20.00"), "3pcs"),
        (2, "ORD3", D("10.00"), "none"),
        (3, "ORD4", D("10.00"), "2"), (4, "ORD4", None, "3"),
        (5, "ORD5", D("5.00"), "1"),
    ]
    products = [
        (0, "ORD1", "a", "PRODUCT9"), (1, "ORD1", "b", "PRODUCT10"),
        (2, "ORD3", "c", "PRODUCT9A"), (3, "ORD4", "d", "PRODUCT-9"), (4, "ORD4", "e", "PRODUCT9"),
    ]
    catalog = [(0, "PRODUCT9", "nine", "t", D("1.00")), (1, "PRODUCT10", "ten", "t", D("2.00"))]
    profiles = [("USER1", None, "Ann", None, None, None), ("USER7", None, "Bo", None, None, None)]
    delays = [(0, "ORD1", 1), (1, "ORD4", -1)]
    return make_tables(spark, order_headers=headers, line_prices=prices, line_products=products,
                       product_catalog=catalog, customer_profiles=profiles, delivery_delays=delays)


def _facts(spark, rules):
    t = _tables(spark)
    star = facts.build_star(spark, t, RunSettings(now=NOW))
    rows = facts.order_facts(t, star, NOW, rules).collect()
    return {r.order_id: r for r in rows}


def test_full_refresh_amounts_and_keys(spark):
    f = _facts(spark, facts.FULL_REFRESH)
    assert set(f) == {"ORD1", "ORD2", "ORD3", "ORD4", "ORD5"}
    assert (f["ORD1"].quantity, f["ORD1"].unit_price, f["ORD1"].gross_amount) == (5, D("15.00"), D("75.00"))
    assert (f["ORD2"].quantity, f["ORD2"].unit_price, f["ORD2"].gross_amount) == (1, D("0.00"), D("0.00"))
    assert (f["ORD3"].quantity, f["ORD3"].gross_amount) == (1, D("0.00"))
    assert (f["ORD4"].quantity, f["ORD4"].gross_amount) == (5, D("50.00"))
    assert f["ORD5"].order_date_key is None
    # PRODUCT10 precedes PRODUCT9 as text; the product key is that of number 10
    assert f["ORD1"].product_key == 2
    assert f["ORD3"].customer_key is None and f["ORD3"].product_key == 1
    assert (f["ORD1"].delivery_status, f["ORD1"].processing_time_hours, f["ORD1"].on_time_delivery) == (
        "Delayed", 48, False)
    assert (f["ORD4"].delivery_status, f["ORD4"].processing_time_hours) == ("Unknown", 0)
    assert f["ORD1"].net_amount == f["ORD1"].gross_amount


def test_clean_lines_rules(spark):
    f = _facts(spark, facts.CLEAN_LINES)
    assert (f["ORD4"].quantity, f["ORD4"].gross_amount) == (2, D("20.00"))
    assert (f["ORD3"].quantity, f["ORD3"].gross_amount) == (1, D("10.00"))
    assert f["ORD3"].product_key is None and f["ORD4"].product_key == 1


def test_upsert_rules_use_lenient_ids_and_calendar_orders(spark):
    f = _facts(spark, facts.UPSERT)
    assert "ORD5" not in f
    assert f["ORD3"].customer_key == 2
    assert (f["ORD3"].quantity, f["ORD3"].gross_amount) == (1, D("10.00"))


def test_incremental_rules_without_lines(spark):
    f = _facts(spark, facts.INCREMENTAL)
    assert (f["ORD2"].quantity, f["ORD2"].unit_price, f["ORD2"].gross_amount) == (None, None, None)
    assert f["ORD3"].product_key is None


def test_incremental_merge_ignores_price_only_changes(spark):
    t = _tables(spark)
    star = facts.build_star(spark, t, RunSettings(now=NOW))
    first = facts.order_facts(t, star, NOW, facts.INCREMENTAL).select(*facts.INCREMENTAL_COLUMNS)
    from pyspark.sql import functions as F
    existing = first.withColumn("unit_price", F.col("unit_price") + 1).withColumn(
        "quantity", F.when(F.col("order_id") == "ORD1", 99).otherwise(F.col("quantity")))
    later = datetime(2024, 7, 1)
    merged = {r.order_id: r for r in facts.fact_orders_incremental(existing, t, star, later).collect()}
    assert merged["ORD1"].quantity == 5 and merged["ORD1"].updated_at == later
    assert merged["ORD4"].unit_price == D("11.00") and merged["ORD4"].updated_at == NOW


def test_upsert_replaces_every_column(spark):
    t = _tables(spark)
    star = facts.build_star(spark, t, RunSettings(now=NOW))
    first = facts.order_facts(t, star, NOW, facts.UPSERT).select(*facts.UPSERT_COLUMNS)
    from pyspark.sql import functions as F
    existing = first.withColumn("unit_price", F.col("unit_price") + 1)
    merged = {r.order_id: r for r in facts.fact_orders_upsert(existing, t, star, NOW).collect()}
    assert merged["ORD4"].unit_price == D("10.00")


def test_legacy_sales_picks_lowest_line(spark):
    t = _tables(spark)
    star = facts.build_star(spark, t, RunSettings(now=NOW))
    f = {r.order_id: r for r in facts.fact_sales_legacy(t, star).collect()}
    assert (f["ORD1"].price, f["ORD1"].quantity, f["ORD1"].total_amount) == (D("10.00"), 2, D("20.00"))
    assert (f["ORD2"].price, f["ORD2"].quantity, f["ORD2"].total_amount) == (D("0.00"), 1, D("0.00"))
    assert f["ORD6"].order_date_key == -1 and f["ORD5"].order_date_key == -1
    assert f["ORD1"].on_time_delivery is True and f["ORD2"].on_time_delivery is None


def test_sums_and_delays_beyond_their_type_do_not_stop_the_load(spark):
    # Made-up typing errors: two quantities that only together pass 64 bits, and delays of a hundred million days.
    lines = [(0, "ORD1", D("10.00"), "9000000000000000000"), (1, "ORD1", D("10.00"), "9000000000000000000"), (2, "ORD2", D("10.00"), "2")]
    t = make_tables(spark, line_prices=lines, order_headers=[(f"ORD{i}", "USER1", None, DAY) for i in (1, 2, 3)],
                    delivery_delays=[(0, "ORD2", 100_000_000), (1, "ORD3", -100_000_000)])
    star = facts.build_star(spark, t, RunSettings(now=NOW))
    f = {r.order_id: r for r in facts.fact_orders(t, star, NOW).collect()}
    assert {i: r.quantity for i, r in f.items()} == {"ORD1": None, "ORD2": 2, "ORD3": 1}
    assert f["ORD1"].gross_amount is None and f["ORD2"].gross_amount == D("20.00")
    assert [(f[i].delivery_status, f[i].processing_time_hours, f[i].on_time_delivery) for i in ("ORD2", "ORD3")] == [
        ("Delayed", None, False), ("Unknown", None, False)]


def test_order_with_quantity_out_of_range_stays_without_amounts(spark):
    # Made-up typing errors: one beyond an integer, one of thirteen digits.
    lines = [(0, "ORD1", D("10.00"), "3000000000px"), (1, "ORD2", D("10.00"), "9999999999999"), (2, "ORD3", D("10.00"), "2")]
    t = make_tables(spark, line_prices=lines, order_headers=[(f"ORD{i}", "USER1", None, DAY) for i in (1, 2, 3)])
    star = facts.build_star(spark, t, RunSettings(now=NOW))
    for rules in (facts.FULL_REFRESH, facts.INCREMENTAL):
        fact = facts.order_facts(t, star, NOW, rules)
        f = {r.order_id: (r.quantity, r.gross_amount, r.net_amount) for r in fact.collect()}
        assert f == {"ORD1": (None, None, None), "ORD2": (None, None, None), "ORD3": (2, D("20.00"), D("20.00"))}
    found = quality.check_business_rules(fact, star.calendar, DAY, unusable_quantities=True).collect()
    assert {r.rule: r.violations for r in found}["unusable_quantities"] == 2
    sales = {r.order_id: (r.quantity, r.total_amount) for r in facts.fact_sales_legacy(t, star).collect()}
    assert sales["ORD1"] == (None, None) and sales["ORD3"] == (2, D("20.00"))
