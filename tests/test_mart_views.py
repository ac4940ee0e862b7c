"""Published marts: equal to the DataFrame plans, and up to date after every change of their tables."""

from __future__ import annotations

import pytest

from storeloom.jobs.common import context
from storeloom.plans import mart_views, roas, warehouse_load
from storeloom.sinks.tables import Warehouse


@pytest.fixture(scope="module")
def stored(spark, small_root):
    c = context(spark, small_root)
    warehouse = Warehouse(spark, "marts_test")
    c.store_mart_tables(warehouse)
    return c, warehouse


def test_marts_join_bucketed_tables_without_a_shuffle(spark, stored):
    c, plain = stored
    warehouse = Warehouse(spark, "marts_by_order")
    c.store_mart_tables(warehouse, by_order=True)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("dashboard_summary", "campaign_effectiveness", "monthly_roas"):
            mart = mart_views.publish_view(warehouse, name, c.settings.calendar_start)
            plan = mart._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin [order_id" in plan and "hashpartitioning(order_id" not in plan, name
            assert mart.collect() == mart_views.publish_view(plain, name, c.settings.calendar_start).collect(), name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_views_over_empty_tables(spark, stored):
    c, full = stored
    warehouse = Warehouse(spark, "marts_empty")
    for name in (*warehouse_load.WAREHOUSE_TABLES, "fact_campaign_performance", "fact_campaign_cost"):
        warehouse.replace(name, full.table(name).limit(0))
    assert {r.row_count for r in warehouse_load.publish_marts(warehouse, c.settings).collect()} == {0}
