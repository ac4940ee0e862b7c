"""Landing department tables in typed staging tables.

Every staging table has an explicit schema; incoming columns are matched by
name, cast with ``try_cast`` (text that cannot be cast becomes NULL, no row
is dropped), unexpected columns are dropped and ``loaded_at`` is stamped.
Staging is replaced on every run, so running twice never doubles rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from storeloom.functions.money import percent
from storeloom.operators.together import run_together
from storeloom.plans.dimensions import ts
from storeloom.plans.quality import union_all
from storeloom.sinks.tables import Warehouse
from storeloom.sources.departments import DEPARTMENT_TABLES, table_path

_SIMPLE_TYPES = {"string": StringType(), "bigint": LongType(), "int": IntegerType(), "date": DateType(),
                 "timestamp_ntz": TimestampNTZType()}


def _type(name: str) -> DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return DecimalType(int(p), int(s))
    return _SIMPLE_TYPES[name]


def schema_of(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type"`` (simple types only)."""
    fields = []
    for part in columns.split(", "):
        name, typ = part.split(" ", 1)
        fields.append(StructField(name, _type(typ), True))
    return StructType(fields)


# Staging column types per department table (loaded_at is added to each).
STAGING_SCHEMAS: dict[str, StructType] = {
    "product_catalog": schema_of(
        "unnamed_0 bigint, product_id string, product_name string, product_type string, price decimal(10,2)"),
    "merchant_registry": schema_of(
        "unnamed_0 bigint, merchant_id string, creation_date timestamp_ntz, name string, street string, "
        "state string, city string, country string, contact_number string"),
    "staff_roster": schema_of(
        "unnamed_0 bigint, staff_id string, name string, job_level string, street string, state string, "
        "city string, country string, contact_number string, creation_date timestamp_ntz"),
    "campaign_catalog": schema_of(
        "campaign_id string, campaign_name string, campaign_description string, discount string"),
    "customer_profiles": schema_of(
        "user_id string, registration_date timestamp_ntz, name string, street string, state string, "
        "country string"),
    "customer_jobs": schema_of(
        "unnamed_0 bigint, user_id string, name string, job_title string, job_level string"),
    "order_headers": schema_of(
        "order_id string, user_id string, estimated_arrival string, transaction_date date"),
    "line_prices": schema_of("unnamed_0 bigint, order_id string, price decimal(10,2), quantity string"),
    "line_products": schema_of(
        "unnamed_0 bigint, order_id string, product_name string, product_id string"),
    "order_assignments": schema_of(
        "unnamed_0 bigint, order_id string, merchant_id string, staff_id string"),
    "campaign_touches": schema_of(
        "unnamed_0 bigint, transaction_date date, campaign_id string, order_id string, "
        "estimated_arrival string, availed int"),
    "delivery_delays": schema_of("unnamed_0 bigint, order_id string, delay_in_days int"),
}

# Sources expected by default: the department tables plus the card holders,
# which this data set does not deliver.
DEFAULT_MANIFEST = (*DEPARTMENT_TABLES, "customer_cards")


def conform_schema(df: DataFrame, schema: StructType, now: datetime | None = None,
                   drop: Sequence[str] = ()) -> DataFrame:
    """Coerce landed rows to a staging schema.

    Columns are matched by name; a column missing from the input becomes a
    typed NULL, listed and unexpected columns are dropped, values are cast
    safely, and ``loaded_at`` is stamped when ``now`` is given.
    """
    present = set(df.columns) - set(drop)
    cols = []
    for f in schema.fields:
        typ = f.dataType.simpleString()
        if f.name in present:
            src = F.col(f.name)
            cols.append((src if df.schema[f.name].dataType == f.dataType else src.try_cast(typ)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(typ).alias(f.name))
    if now is not None:
        cols.append(ts(now).alias("loaded_at"))
    return df.select(*cols)


def staging_name(table: str) -> str:
    return f"staging_{table}"


# Staging tables keyed by order: stored bucketed on order_id so the order
# fact's per-order reductions and joins find their rows co-located.
ORDER_KEYED = ("order_headers", "line_prices", "line_products", "order_assignments", "campaign_touches",
               "delivery_delays")


def staging_buckets(spark: SparkSession) -> int:
    """Bucket count of order-keyed staging tables (``storeloom.staging.buckets``)."""
    return int(spark.conf.get("storeloom.staging.buckets", spark.conf.get("spark.sql.shuffle.partitions")))


def order_buckets(spark: SparkSession) -> tuple[int, str]:
    """How tables with many reads by order are bucketed: ``bucket_by`` of ``Warehouse.replace``."""
    return staging_buckets(spark), "order_id"


def ingest_staging(tables: Mapping[str, DataFrame], warehouse: Warehouse, now: datetime,
                   delivery: str | None = None) -> DataFrame:
    """Replace each staging table with its department table, typed and stamped.

    With a ``delivery`` name, further deliveries can be appended. Order-keyed
    tables are bucketed on ``order_id``. Returns ``(source_table, rows_read,
    rows_loaded)`` per table, counting the raw table and the stored staging
    table.
    """
    by_order = order_buckets(warehouse.spark)

    def store(name: str) -> DataFrame:
        rows = conform_schema(tables[name], STAGING_SCHEMAS[name], now)
        return warehouse.replace(staging_name(name), rows, by_order if name in ORDER_KEYED else None, delivery)

    frames = []
    for name, stored in zip(DEPARTMENT_TABLES, run_together([partial(store, name) for name in DEPARTMENT_TABLES])):
        read = tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("rows_read"))
        loaded = stored.agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded"))
        from storeloom.operators.grouping import with_scalars
        frames.append(with_scalars(read, loaded).select(F.lit(name).alias("source_table"), "rows_read",
                                                        "rows_loaded"))
    return union_all(frames)


def staged_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The current staging tables, without ``loaded_at``, by department name."""
    return {n: warehouse.table(staging_name(n)).drop("loaded_at") for n in DEPARTMENT_TABLES}


def ingestion_summary(spark: SparkSession, root: str, manifest: Sequence[str] = DEFAULT_MANIFEST) -> DataFrame:
    """Status of every expected source: success, missing or failed, with rows.

    Each source is probed once; its row count comes from the Parquet footers
    through an ordinary count. The result has one row per manifest entry.
    """
    rows = []
    for name in manifest:
        try:
            n = spark.read.parquet(table_path(root, name)).count()
            rows.append((name, "success", n))
        except AnalysisException as err:
            status = "missing" if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) else "failed"
            rows.append((name, status, 0))
        except Exception:
            rows.append((name, "failed", 0))
    df = spark.createDataFrame(rows, "source_table string, status string, rows_loaded bigint")
    total = len(manifest)
    ok = sum(1 for r in rows if r[1] == "success")
    rate = percent(F.lit(ok), F.lit(total), 2, 5) if total else F.lit(0).cast("decimal(5,2)")
    return df.select(
        "source_table", "status", "rows_loaded",
        F.lit(ok).cast("bigint").alias("successful_sources"),
        F.lit(total).cast("bigint").alias("total_sources"),
        rate.alias("success_rate"),
    )


def ingest_sources(spark: SparkSession, manifest: Mapping[str, str], warehouse: Warehouse, now: datetime,
                   trusted_pickles: bool = False) -> DataFrame:
    """Land folders of department files, in any mix of formats, as staging tables.

    ``manifest`` maps each staging table (a department table name) to the
    folder holding its files. Every readable file is decoded by the reader
    of its extension, columns are matched by normalized name and cast to the
    staging schema, and the table is replaced. A folder that does not exist
    is reported ``missing`` and leaves its table untouched. Returns
    ``(source_table, status, rows_loaded)`` per manifest entry.
    """
    from storeloom.sources.folders import scan_folder

    results = []
    buckets = staging_buckets(spark)
    for name, folder in manifest.items():
        try:
            rows = scan_folder(spark, folder, STAGING_SCHEMAS[name], trusted_pickles)
        except AnalysisException:
            results.append(spark.createDataFrame([(name, "missing", 0)],
                                                 "source_table string, status string, rows_loaded bigint"))
            continue
        stamped = rows.withColumn("loaded_at", ts(now))
        bucket_by = (buckets, "order_id") if name in ORDER_KEYED else None
        stored = warehouse.replace(staging_name(name), stamped, bucket_by)
        results.append(stored.agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded")).select(
            F.lit(name).alias("source_table"), F.lit("success").alias("status"), "rows_loaded"))
    return union_all(results)
