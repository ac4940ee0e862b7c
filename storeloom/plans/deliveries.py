"""Further deliveries of department files into a loaded warehouse.

A delivery is appended to staging under its own name. It is recorded once all
of its tables are complete, so a delivery that stopped part-way is repeated
safely and one that is sent again changes nothing.

Afterwards only the orders that the delivery touches are computed anew: those
with a row in it, and those whose customer, merchant, staff member, product or
campaign the warehouse did not know before. All others keep their fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions import ids
from storeloom.operators.materialize import materialize
from storeloom.operators.together import run_together
from storeloom.plans import facts, staging, warehouse_load
from storeloom.settings import RunSettings
from storeloom.sinks.tables import DELIVERY, Warehouse
from storeloom.sources.departments import DEPARTMENT_TABLES

LOG = "deliveries"

# Where orders name the members of a dimension: staging table, column, how it is read, dimension, its number and key.
MEMBER_REFERENCES = (
    ("order_headers", "user_id", partial(ids.strict_id, prefix=ids.USER), "dim_customer", "customer_id"),
    ("order_assignments", "merchant_id", partial(ids.strict_id, prefix=ids.MERCHANT), "dim_merchant", "merchant_id"),
    ("order_assignments", "staff_id", partial(ids.strict_id, prefix=ids.STAFF), "dim_staff", "staff_id"),
    ("line_products", "product_id", partial(ids.lenient_id, prefix=ids.PRODUCT), "dim_product", "product_id"),
    ("campaign_touches", "campaign_id", ids.first_number, "dim_campaign", "campaign_id"),
)


def recorded(warehouse: Warehouse, delivery: str) -> bool:
    """Whether all tables of a delivery are complete in staging."""
    return warehouse.exists(LOG) and not warehouse.by_delivery(LOG).where(F.col(DELIVERY) == delivery).isEmpty()


def append_delivery(tables: Mapping[str, DataFrame], warehouse: Warehouse, delivery: str, now: datetime) -> DataFrame:
    """Append a delivery to the staging tables unless it is complete there already.

    ``tables`` holds department tables; one that the delivery lacks is left
    as it is. The staging tables must have been loaded with a delivery name,
    as ``ingest_staging`` does. Returns ``source_table, rows_loaded`` as recorded.
    """
    if not recorded(warehouse, delivery):
        def load(name: str) -> DataFrame:
            rows = staging.conform_schema(tables[name], staging.STAGING_SCHEMAS[name], now)
            if name in staging.ORDER_KEYED:
                rows = rows.repartition(staging.staging_buckets(warehouse.spark), "order_id")
            warehouse.append(staging.staging_name(name), rows, delivery)
            return staged_rows(warehouse, name, delivery).agg(F.lit(name).alias("source_table"), F.count("*").alias("rows_loaded"))

        counts = run_together([partial(load, name) for name in DEPARTMENT_TABLES if name in tables])
        log = counts[0]
        for other in counts[1:]:
            log = log.unionAll(other)
        warehouse.append(LOG, log.coalesce(1), delivery)
    return warehouse.by_delivery(LOG).where(F.col(DELIVERY) == delivery).select("source_table", "rows_loaded")


def staged_rows(warehouse: Warehouse, table: str, delivery: str) -> DataFrame:
    """The rows of a staging table that one delivery has brought."""
    return warehouse.by_delivery(staging.staging_name(table)).where(F.col(DELIVERY) == delivery).drop(DELIVERY)


def touched_orders(warehouse: Warehouse, delivery: str, known: Mapping[str, DataFrame], star: Mapping[str, DataFrame]) -> DataFrame:
    """Ids of all orders whose fact row a delivery may change: ``order_id``.

    ``known`` and ``star`` are the dimensions before and after it. Only new
    members can give an order another key, because keys never change.
    """
    found = [staged_rows(warehouse, name, delivery).select("order_id") for name in staging.ORDER_KEYED]
    for table, column, number, dimension, member in MEMBER_REFERENCES:
        new = star[dimension].select(member).join(known[dimension].select(member), member, "left_anti")
        rows = warehouse.table(staging.staging_name(table)).select("order_id", number(column).alias(member))
        found.append(rows.join(new, member, "left_semi").select("order_id"))
    touched = found[0]
    for more in found[1:]:
        touched = touched.unionAll(more)
    return touched.where("order_id is not null").distinct()


def update_fact(fact: DataFrame, staged: Mapping[str, DataFrame], touched: DataFrame, star: facts.Star, now: datetime) -> DataFrame:
    """The next version of the order fact: touched orders computed anew, all others as they are."""
    theirs = {name: staged[name].join(touched, "order_id", "left_semi") for name in staging.ORDER_KEYED}
    return fact.join(touched, "order_id", "left_anti").unionByName(facts.fact_orders(theirs, star, now))


def load_delivery(spark: SparkSession, tables: Mapping[str, DataFrame], delivery: str, settings: RunSettings,
                  warehouse: Warehouse) -> dict[str, DataFrame]:
    """Bring a loaded warehouse up to date with a further delivery; returns its tables.

    Staging must have been loaded with a delivery name. Dimension members keep
    their keys and new ones get the next. The stored daily sales are refreshed.
    A run that stopped anywhere can be repeated from the start: members that
    its first attempt had added are no longer new, so every order without a
    key is then looked at again.
    """
    first_attempt = not recorded(warehouse, delivery)
    append_delivery(tables, warehouse, delivery, settings.now)
    staged = staging.staged_tables(warehouse)
    known = {name: warehouse.table(name) for name in warehouse_load.DIMENSION_TABLES}
    fact = warehouse.table("fact_orders")
    updated = warehouse_load.reload_dimensions(spark, staged, settings, known)
    stored = dict(zip(updated, run_together([partial(warehouse.replace, n, df) for n, df in updated.items()])))
    star = facts.Star(*(stored[name] for name in warehouse_load.DIMENSION_TABLES))
    touched = touched_orders(warehouse, delivery, known, stored)
    if not first_attempt:
        keys = ("customer_key", "product_key", "merchant_key", "staff_key", "campaign_key")
        touched = touched.unionAll(fact.where(" or ".join(f"{k} is null" for k in keys)).select("order_id")).distinct()
    next_fact = update_fact(fact, staged, materialize(touched, "touched-orders"), star, settings.now)
    tables_now = {**stored, "fact_orders": warehouse.replace("fact_orders", next_fact)}
    warehouse_load.refresh_daily_sales(warehouse)
    return tables_now


def row_changes(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``after`` with a ``change`` column: ``new``, ``changed`` or ``unchanged`` in any of ``columns``."""
    old = before.select(F.col(key), F.struct(*columns).alias("_old"))
    return after.join(old, key, "left").withColumn(
        "change", F.when(F.col("_old").isNull(), "new").when(~F.col("_old").eqNullSafe(F.struct(*columns)), "changed").otherwise("unchanged")
    ).drop("_old")
