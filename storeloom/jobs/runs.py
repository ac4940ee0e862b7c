"""Runnable whole-warehouse jobs: staging, daily and manual runs, marts, reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeloom.jobs.common import context
from storeloom.plans import quality, staging, warehouse_load
from storeloom.sinks.tables import Warehouse


def ingest_staging(spark: SparkSession, root: str) -> DataFrame:
    """Replace every staging table with its department table; rows read and loaded."""
    c = context(spark, root)
    return staging.ingest_staging(c.tables, Warehouse(spark), c.settings.now)


def ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Status of every expected source, with an overall success rate."""
    return staging.ingestion_summary(spark, root)


def daily_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled daily run and its metrics row; raises ``RunFailed`` when a gate fails."""
    c = context(spark, root)
    return warehouse_load.daily_warehouse_run(spark, c.tables, c.settings, Warehouse(spark))


def manual_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Hand-started build of all warehouse tables and their row counts; raises ``RunFailed`` when a gate fails."""
    c = context(spark, root)
    return warehouse_load.manual_warehouse_load(spark, c.tables, c.settings, Warehouse(spark))


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables behind the marts, publish every mart, store daily sales; rows per mart."""
    c = context(spark, root)
    w = Warehouse(spark)
    c.store_mart_tables(w, by_order=True)
    return warehouse_load.publish_marts(w, c.settings)


def rerun_idempotence(spark: SparkSession, root: str) -> DataFrame:
    """Load twice on the same input; what changed besides timestamps, per table."""
    c = context(spark, root)
    w = Warehouse(spark)
    first = warehouse_load.build_warehouse(spark, c.tables, c.settings, w)
    second_dims = {n: w.replace(n, df) for n, df in
                   warehouse_load.reload_dimensions(spark, c.tables, c.settings, first).items()}
    from storeloom.plans.facts import Star
    star = Star(second_dims["dim_date"], second_dims["dim_customer"], second_dims["dim_product"],
                second_dims["dim_merchant"], second_dims["dim_staff"], second_dims["dim_campaign"])
    fact = w.replace("fact_orders", warehouse_load.reload_fact_incrementally(
        c.tables, star, c.settings, first["fact_orders"]))
    second = {**second_dims, "fact_orders": fact}
    return quality.union_all([
        warehouse_load.snapshot_differences(first[n], second[n], n)
        for n in ("dim_customer", "dim_product", "dim_merchant", "dim_staff", "dim_campaign", "dim_date",
                  "fact_orders")
    ])


__all__ = ["ingest_staging", "ingestion_summary", "daily_warehouse_run", "manual_warehouse_load",
           "publish_marts", "rerun_idempotence"]
