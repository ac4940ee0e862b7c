"""Dimension loads on hand-made sources."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from tables import make_tables

from storeloom.jobs.common import context
from storeloom.operators.merge import merge_dimension
from storeloom.plans import dimensions as dims
from storeloom.plans import warehouse_load
from storeloom.sinks.tables import Warehouse

NOW = datetime(2024, 6, 30)


def test_customer_merge_prefers_profile_then_job(spark):
    t = make_tables(
        spark,
        customer_profiles=[("USER1", None, "Zed", None, None, None), ("USER1", None, None, None, None, None),
                           ("USER007", None, "Seven", None, None, None), ("user9", None, "Bad", None, None, None)],
        customer_jobs=[(0, "USER1", "Adam job", "Clerk", "Mid"), (1, "USER2", "Bea", None, None),
                       (2, "USER7", "Job seven", "Chef", "Lead"), (3, "USER99999999999", "Big", "X", "Y")],
    )
    got = {r.customer_id: r for r in dims.dim_customer(t["customer_profiles"], t["customer_jobs"], NOW).collect()}
    assert set(got) == {1, 2, 7}
    # a NULL-named profile pairs with the job, whose name sorts first
    assert (got[1].name, got[1].job_title, got[1].job_level) == ("Adam job", "Clerk", "Mid")
    assert (got[2].name, got[2].job_title, got[2].job_level) == ("Bea", "", "")
    # USER007 has a profile, USER7 only a job: the profile's id wins
    assert (got[7].name, got[7].job_title) == ("Seven", "")
    assert [got[k].customer_key for k in (1, 2, 7)] == [1, 2, 3]


def test_card_holders_are_customers(spark):
    t = make_tables(
        spark,
        customer_profiles=[("USER1", None, "Ann", None, None, None), ("USER2", None, None, None, None, None)],
        customer_jobs=[(0, "USER2", "Job two", "Clerk", "Mid"), (1, "USER3", "Job three", "Chef", "Lead"),
                       (2, "USER4", "Job four", None, None)],
    )
    cards = spark.createDataFrame([(f"USER{i}", f"Card {i}") for i in (1, 2, 3, 5)] + [("USER4", None), ("user6", "Bad"), (None, "Bad")],
                                  "user_id string, name string")
    got = dims.dim_customer(t["customer_profiles"], t["customer_jobs"], NOW, cards).orderBy("customer_id").collect()
    assert [(r.customer_key, r.customer_id, r.name, r.job_title) for r in got] == [
        (1, 1, "Ann", ""), (2, 2, "Card 2", "Clerk"), (3, 3, "Card 3", "Chef"), (4, 4, "Job four", ""), (5, 5, "Card 5", "")]


def test_merchants_seen_on_orders_only(spark):
    t = make_tables(
        spark,
        order_assignments=[(0, "ORD1", "MERCHANT5", "STAFF1"), (1, "ORD2", "MERCHANT3", None),
                           (2, "ORD3", "merchant4", None), (3, "ORD4", "MERCHANT05", None)],
        merchant_registry=[(0, "MERCHANT5", None, "Five Co", None, None, None, None, None),
                           (1, "MERCHANT8", None, "Never sells", None, None, None, None, None),
                           (2, "MERCHANT05", None, "Padded", None, None, None, None, None)],
    )
    got = {r.merchant_id: r.merchant_name for r in
           dims.dim_merchant(t["order_assignments"], t["merchant_registry"], NOW).collect()}
    # MERCHANT05 sorts before MERCHANT5, so number 5 takes the padded id's name
    assert got == {3: "Unknown Merchant", 5: "Padded"}


def test_campaigns_from_transactions(spark):
    t = make_tables(
        spark,
        campaign_touches=[(0, None, "CAMPAIGN00003", "ORD1", None, 1), (1, None, "3", "ORD2", None, 0),
                          (2, None, "CMP-7-2023", "ORD3", None, 1), (3, None, "none", "ORD4", None, 1)],
        campaign_catalog=[("CAMPAIGN00003", "Spring", "desc", "10%"), ("3", "Bare", None, None)],
    )
    got = {r.campaign_id: r for r in dims.dim_campaign(t["campaign_touches"], t["campaign_catalog"], NOW).collect()}
    assert set(got) == {3, 7}
    assert got[3].campaign_name == "Bare"  # '3' < 'CAMPAIGN00003'
    assert got[7].campaign_name == "Unknown Campaign" and got[7].campaign_type == "Marketing"


def test_product_second_load_keeps_keys(spark):
    t = make_tables(spark, product_catalog=[(0, "PRODUCT1", "one", "t", D("1.00")),
                                            (1, "PRODUCT3", "three", "t", D("3.00")),
                                            (2, "PRODUCT2", "two", "t", D("2.00"))])
    first = dims.dim_product(t["product_catalog"], NOW)
    existing = first.filter(F.col("product_id") != 2).withColumn(
        "product_key", F.when(F.col("product_id") == 3, 7).otherwise(F.col("product_key")).cast("bigint"))
    later = datetime(2024, 7, 1)
    got = {r.product_id: r for r in dims.load_products(existing, t["product_catalog"], later).collect()}
    assert {k: got[k].product_key for k in got} == {1: 1, 3: 7, 2: 8}
    assert got[2].is_current and got[2].created_at == later and got[1].updated_at == later


def test_calendar(spark):
    cal = dims.dim_date(spark).orderBy("date_key").collect()
    assert len(cal) == 2192 and cal[0].full_date.isoformat() == "2020-01-01" and cal[0].date_key == 1
    assert cal[-1].full_date.isoformat() == "2025-12-31"
    assert dims.extend_calendar(dims.dim_date(spark), spark, cal[0].full_date, cal[-1].full_date).count() == 2192


def test_a_reload_computes_its_members_once(spark):
    now = datetime(2024, 6, 30)
    existing = dims.dim_staff(make_tables(spark)["staff_roster"], now)
    computed = spark.sparkContext.accumulator(0)

    def number(text):
        computed.add(1)
        return int(text)

    members = spark.createDataFrame([("1", "Ann"), ("2", "Ben"), ("3", None)], "id string, staff_name string").select(
        F.udf(number, "int").asNondeterministic()("id").alias("staff_id"), "staff_name")
    merged = merge_dimension(existing, members, "staff_id", "staff_key", ["staff_name"], dims.ts(now), dims.new_member_defaults(now))
    assert [(r.staff_key, r.staff_id) for r in merged.sort("staff_key").collect()] == [(1, 1), (2, 2), (3, 3)]
    assert computed.value == 3


def test_a_load_stopped_before_a_dimension_replaces_none(spark, small_root):
    c, warehouse = context(spark, small_root), Warehouse(spark, "stopped_dimensions")

    def stop(step: str) -> None:
        if step == "dim_campaign":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        warehouse_load.load_dimensions(spark, c.tables, c.settings, warehouse, stop)
    assert not any(warehouse.exists(name) for name in warehouse_load.DIMENSION_TABLES)
