"""Reports on raw ids and order references, run before loading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.functions import ids
from storeloom.sources.departments import ORDER_SIDE_TABLES

# (table, column, prefix) of every raw id that keys an order to an entity.
ORDER_ENTITY_IDS = (
    ("order_headers", "user_id", ids.USER),
    ("order_assignments", "merchant_id", ids.MERCHANT),
    ("order_assignments", "staff_id", ids.STAFF),
    ("line_products", "product_id", ids.PRODUCT),
)

# (table, column, prefix) of every raw id column checked before loading.
CHECKED_ID_COLUMNS = (
    ("customer_profiles", "user_id", ids.USER),
    ("customer_jobs", "user_id", ids.USER),
    ("order_headers", "user_id", ids.USER),
    ("product_catalog", "product_id", ids.PRODUCT),
    ("line_products", "product_id", ids.PRODUCT),
    ("merchant_registry", "merchant_id", ids.MERCHANT),
    ("order_assignments", "merchant_id", ids.MERCHANT),
    ("staff_roster", "staff_id", ids.STAFF),
    ("order_assignments", "staff_id", ids.STAFF),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def parse_prefixed_ids(tables) -> DataFrame:
    """Every distinct raw entity id on orders with its strict and lenient number."""
    frames = []
    for table, column, prefix in ORDER_ENTITY_IDS:
        raw = tables[table].select(F.col(column).alias("raw_id")).filter(F.col("raw_id").isNotNull()).distinct()
        frames.append(raw.select(
            F.lit(prefix).alias("prefix"), "raw_id",
            ids.strict_id("raw_id", prefix).alias("strict_id"),
            ids.lenient_id("raw_id", prefix).alias("lenient_id"),
        ))
    return _union(frames)


def campaign_id_numbers(touches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct raw campaign ids of transactions and catalog with their number."""
    cat = catalog.select(F.col("campaign_id").alias("raw_id")).filter(F.col("raw_id").isNotNull()).distinct()
    seen = touches.select(F.col("campaign_id").alias("raw_id")).filter(F.col("raw_id").isNotNull())
    all_ids = seen.unionByName(cat).distinct()
    flagged = all_ids.join(cat.withColumn("in_catalog", F.lit(True)), "raw_id", "left")
    return flagged.select(
        "raw_id",
        ids.first_number("raw_id").alias("campaign_number"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def orphan_order_rows(tables) -> DataFrame:
    """Rows of each order-side table whose order id matches no header."""
    header_ids = tables["order_headers"].select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    frames = []
    for name in ORDER_SIDE_TABLES:
        side = tables[name].select("order_id")
        per_id = side.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        matched = per_id.join(header_ids.withColumn("_known", F.lit(True)), "order_id", "left")
        orphan = F.col("order_id").isNotNull() & F.col("_known").isNull()
        frames.append(matched.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(orphan).cast("bigint").alias("orphan_orders"),
            F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_order_rows"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        ).select(F.lit(name).alias("source_table"), "*"))
    return _union(frames)


def invalid_id_report(tables) -> DataFrame:
    """Per raw id column: rows, NULL ids, invalid ids, valid ids, distinct invalid."""
    frames = []
    for table, column, prefix in CHECKED_ID_COLUMNS:
        c = F.col(column)
        per_value = tables[table].groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("n"))
        valid = ids.strict_id("v", prefix).isNotNull()
        invalid = F.col("v").isNotNull() & ~valid
        frames.append(per_value.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
            F.coalesce(F.sum(F.when(invalid, F.col("n"))), F.lit(0)).cast("bigint").alias("invalid_ids"),
            F.coalesce(F.sum(F.when(F.col("v").isNotNull() & valid, F.col("n"))), F.lit(0)).cast("bigint").alias("valid_ids"),
            F.count_if(invalid).cast("bigint").alias("distinct_invalid"),
        ).select(F.lit(f"{table}.{column}").alias("column_name"), "*"))
    return _union(frames)
