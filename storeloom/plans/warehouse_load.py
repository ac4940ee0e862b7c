"""Whole-warehouse runs: the scheduled daily run, the manual build, publishing.

A run is a fixed order of steps, each a full replacement of its tables:
staging, the staging gate, the calendar, the five entity dimensions, the
order fact, the quality gate. Every table is written as a new version and
switched in one catalog operation, so a run stopped at any point leaves the
previous tables readable, and running again from the start gives exactly the
result of one uninterrupted run. Written tables are read back for the next
step, which also cuts the lineage between steps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.operators.merge import changed, merge_dimension
from storeloom.operators.merge import upsert_changed
from storeloom.operators.together import run_together
from storeloom.plans import dimensions as dims
from storeloom.plans import facts, mart_views, marts, quality, roas, staging
from storeloom.settings import RunSettings
from storeloom.sinks.tables import Warehouse

DIMENSION_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_merchant", "dim_staff", "dim_campaign")
WAREHOUSE_TABLES = (*DIMENSION_TABLES, "fact_orders")

# Natural and surrogate key of each dimension.
DIMENSION_KEYS = {
    "dim_date": ("full_date", "date_key"),
    "dim_customer": ("customer_id", "customer_key"),
    "dim_product": ("product_id", "product_key"),
    "dim_merchant": ("merchant_id", "merchant_key"),
    "dim_staff": ("staff_id", "staff_key"),
    "dim_campaign": ("campaign_id", "campaign_key"),
}

# Columns that record when a row was written, not what it says.
AUDIT_COLUMNS = ("loaded_at", "created_at", "updated_at", "effective_date", "cost_last_updated")


class RunFailed(RuntimeError):
    """A gate stopped the run (staging error or CRITICAL quality issue)."""


StepHook = Callable[[str], None]


def _noop(step: str) -> None:
    return None


def staging_gate(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Run the staging gate and raise :class:`RunFailed` on an ERROR row."""
    gate = quality.staging_gate(staged["product_catalog"], staged["customer_profiles"], staged["order_headers"])
    rows = gate.collect()
    errors = [r.check_name for r in rows if r.severity == "ERROR"]
    if errors:
        raise RunFailed(f"staging gate failed: {', '.join(errors)} empty")
    return gate


def load_dimensions(spark: SparkSession, staged: Mapping[str, DataFrame], settings: RunSettings,
                    warehouse: Warehouse, before_step: StepHook = _noop) -> facts.Star:
    """Write the calendar and the five entity dimensions at the same time, after ``before_step`` was called for each."""
    now = settings.now
    built = {
        "dim_date": lambda: dims.dim_date(spark, settings.calendar_start, settings.calendar_end),
        "dim_customer": lambda: dims.dim_customer(staged["customer_profiles"], staged["customer_jobs"], now),
        "dim_product": lambda: dims.dim_product(staged["product_catalog"], now),
        "dim_merchant": lambda: dims.dim_merchant(staged["order_assignments"], staged["merchant_registry"], now),
        "dim_staff": lambda: dims.dim_staff(staged["staff_roster"], now),
        "dim_campaign": lambda: roas.assign_campaign_costs(
            dims.dim_campaign(staged["campaign_touches"], staged["campaign_catalog"], now), now),
    }
    for name in built:
        before_step(name)
    return facts.Star(*run_together([lambda n=name, b=build: warehouse.replace(n, b()) for name, build in built.items()]))


def star_tables(star: facts.Star, fact: DataFrame) -> dict[str, DataFrame]:
    return {"dim_date": star.calendar, "dim_customer": star.customer, "dim_product": star.product,
            "dim_merchant": star.merchant, "dim_staff": star.staff, "dim_campaign": star.campaign,
            "fact_orders": fact}


def quality_gate(tables: Mapping[str, DataFrame], settings: RunSettings, warehouse: Warehouse) -> DataFrame:
    """Store the quality issues and raise :class:`RunFailed` on a CRITICAL one."""
    issues = warehouse.replace("quality_issues", quality.quality_issues(tables, settings.as_of))
    critical = issues.filter(F.col("severity") == quality.CRITICAL).limit(1).count()
    if critical:
        raise RunFailed("quality report has CRITICAL issues")
    return quality.quality_report(issues)


def build_warehouse(spark: SparkSession, staged: Mapping[str, DataFrame], settings: RunSettings,
                    warehouse: Warehouse, before_step: StepHook = _noop) -> dict[str, DataFrame]:
    """Calendar, dimensions, order fact, quality gate; returns the stored tables."""
    star = load_dimensions(spark, staged, settings, warehouse, before_step)
    before_step("fact_orders")
    fact = warehouse.replace("fact_orders", facts.fact_orders(staged, star, settings.now))
    tables = star_tables(star, fact)
    before_step("quality_report")
    quality_gate(tables, settings, warehouse)
    return tables


def daily_warehouse_run(spark: SparkSession, department_tables: Mapping[str, DataFrame], settings: RunSettings,
                        warehouse: Warehouse, before_step: StepHook = _noop) -> DataFrame:
    """The scheduled run: staging, gate, warehouse, quality; returns run metrics."""
    before_step("staging")
    staging.ingest_staging(department_tables, warehouse, settings.now).collect()
    staged = staging.staged_tables(warehouse)
    before_step("staging_gate")
    staging_gate(staged)
    tables = build_warehouse(spark, staged, settings, warehouse, before_step)
    return quality.run_metrics(tables["dim_customer"], tables["dim_product"], tables["dim_merchant"],
                               tables["fact_orders"], tables["dim_date"], settings.as_of)


def manual_warehouse_load(spark: SparkSession, staged: Mapping[str, DataFrame], settings: RunSettings,
                          warehouse: Warehouse) -> DataFrame:
    """Hand-started build from staging; returns the row count of each table."""
    tables = build_warehouse(spark, staged, settings, warehouse)
    return quality.union_all([quality.row_count(tables[n], n) for n in WAREHOUSE_TABLES])


# ---------------------------------------------------------------- marts

MART_NAMES = (
    "orders_with_dimensions", "customer_segments", "merchant_performance", "daily_sales", "daily_sales_gross",
    "dashboard_summary", "campaign_effectiveness", "campaign_roas", "campaign_profitability",
    "monthly_roas_basic", "monthly_roas", "roas_trends", "campaign_roas_stats",
)
MATERIALIZED_MARTS = ("daily_sales",)


def publish_marts(warehouse: Warehouse, settings: RunSettings) -> DataFrame:
    """Publish every mart over the stored tables: daily sales stored, all others as views.

    Returns ``(mart_name, materialized, row_count)`` per mart, counting what
    each published mart returns now.
    """
    counts = []
    for name in MART_NAMES:
        if name in MATERIALIZED_MARTS:
            published = refresh_daily_sales(warehouse)
        else:
            published = mart_views.publish_view(warehouse, name, settings.calendar_start)
        counts.append(quality.row_count(published, name).select(
            F.col("table_name").alias("mart_name"), F.lit(name in MATERIALIZED_MARTS).alias("materialized"),
            "row_count"))
    return quality.union_all(counts)


def refresh_daily_sales(warehouse: Warehouse) -> DataFrame:
    """Recompute the stored daily sales mart in full from the current fact."""
    fresh = marts.daily_sales(warehouse.table("fact_orders"), warehouse.table("dim_date"))
    return warehouse.replace("daily_sales", fresh)


# ---------------------------------------------------------------- reruns

def reload_dimensions(spark: SparkSession, staged: Mapping[str, DataFrame], settings: RunSettings,
                      existing: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Load every dimension source into the existing snapshots (keys kept)."""
    now = settings.now
    ts_now = dims.ts(now)
    return {
        "dim_date": dims.extend_calendar(existing["dim_date"], spark, settings.calendar_start, settings.calendar_end),
        "dim_customer": dims.load_customers(existing["dim_customer"], staged["customer_profiles"],
                                            staged["customer_jobs"], now),
        "dim_product": dims.load_products(existing["dim_product"], staged["product_catalog"], now),
        "dim_merchant": merge_dimension(existing["dim_merchant"],
                                        dims.merchant_source(staged["order_assignments"], staged["merchant_registry"]),
                                        "merchant_id", "merchant_key", ["merchant_name"], ts_now,
                                        dims.new_member_defaults(now)),
        "dim_staff": merge_dimension(existing["dim_staff"], dims.staff_source(staged["staff_roster"]),
                                     "staff_id", "staff_key", ["staff_name"], ts_now,
                                     dims.new_member_defaults(now)),
        "dim_campaign": roas.assign_campaign_costs(
            merge_dimension(existing["dim_campaign"],
                            dims.campaign_source(staged["campaign_touches"], staged["campaign_catalog"]),
                            "campaign_id", "campaign_key", ["campaign_name", "campaign_description", "discount"], ts_now,
                            dims.new_member_defaults(now, campaign_type=dims.CAMPAIGN_TYPE)), now),
    }


def reload_fact_incrementally(staged: Mapping[str, DataFrame], star: facts.Star, settings: RunSettings,
                              existing: DataFrame) -> DataFrame:
    """Merge a fresh load into the existing fact, replacing changed orders only."""
    new = facts.fact_orders(staged, star, settings.now)
    return upsert_changed(existing, new, ["order_id"], facts.INCREMENTAL_WATCH, keep_from_target=["order_date_key"])


def snapshot_differences(first: DataFrame, second: DataFrame, name: str) -> DataFrame:
    """Row counts of two snapshots, changed rows, and whether keys survived."""
    cols = [c for c in first.columns if c not in AUDIT_COLUMNS and c in second.columns]
    changed_rows = second.select(*cols).exceptAll(first.select(*cols))
    counts = [
        first.agg(F.count(F.lit(1)).cast("bigint").alias("rows_first")),
        second.agg(F.count(F.lit(1)).cast("bigint").alias("rows_second")),
        changed_rows.agg(F.count(F.lit(1)).cast("bigint").alias("changed_rows")),
    ]
    if name in DIMENSION_KEYS:
        natural, key = DIMENSION_KEYS[name]
        a = first.select(natural, F.col(key).alias("_k1"))
        b = second.select(natural, F.col(key).alias("_k2"))
        moved = a.join(b, natural, "left").agg(
            F.count_if(changed([F.col("_k1")], [F.col("_k2")])).alias("_moved"))
        counts.append(moved.select((F.col("_moved") == 0).alias("keys_stable")))
    else:
        counts.append(first.agg(F.lit(True).alias("keys_stable")))
    from storeloom.operators.grouping import combine_rows
    return combine_rows(*counts).select(F.lit(name).alias("table_name"), "rows_first", "rows_second",
                                        "changed_rows", "keys_stable")
