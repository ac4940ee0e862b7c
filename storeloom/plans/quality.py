"""Data-quality checks, profiling and load summaries.

Each check aggregates a whole table in one pass (several ``count_if`` in one
aggregation) and returns a small DataFrame of findings; only those small
results are ever collected. Checks raise no errors themselves: a failing
query propagates, and the caller decides whether a CRITICAL finding stops
the run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.functions.money import percent
from storeloom.operators.grouping import combine_rows

CRITICAL, HIGH, MEDIUM, LOW = "CRITICAL", "HIGH", "MEDIUM", "LOW"
SEVERITY_ORDER = (CRITICAL, HIGH, MEDIUM, LOW)

WAREHOUSE_TABLES = ("dim_customer", "dim_product", "dim_merchant", "dim_staff", "dim_campaign", "dim_date",
                    "fact_orders")

# Columns that must be filled, per dimension.
NULL_CHECKS = (
    ("dim_customer", ("customer_id", "name")),
    ("dim_product", ("product_id", "product_name")),
    ("dim_merchant", ("merchant_id",)),
    ("dim_staff", ("staff_id",)),
    ("dim_campaign", ("campaign_id", "campaign_name")),
    ("dim_date", ("date_key", "full_date")),
)

# Natural keys of the dimensions.
DIMENSION_KEYS = (
    ("dim_customer", "customer_id"),
    ("dim_product", "product_id"),
    ("dim_merchant", "merchant_id"),
    ("dim_staff", "staff_id"),
    ("dim_campaign", "campaign_id"),
    ("dim_date", "date_key"),
)

# Raw keys expected to be unique in the department tables.
RAW_KEYS = (
    ("order_headers", "order_id"),
    ("customer_profiles", "user_id"),
    ("customer_jobs", "user_id"),
    ("product_catalog", "product_id"),
    ("merchant_registry", "merchant_id"),
    ("staff_roster", "staff_id"),
    ("campaign_catalog", "campaign_id"),
    ("order_assignments", "order_id"),
    ("campaign_touches", "order_id"),
    ("delivery_delays", "order_id"),
)

# Fact column -> (dimension, dimension key).
FOREIGN_KEYS = (
    ("customer_key", "dim_customer", "customer_key"),
    ("product_key", "dim_product", "product_key"),
    ("merchant_key", "dim_merchant", "merchant_key"),
    ("staff_key", "dim_staff", "staff_key"),
    ("campaign_key", "dim_campaign", "campaign_key"),
    ("order_date_key", "dim_date", "date_key"),
    ("estimated_arrival_key", "dim_date", "date_key"),
)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _sev(passed, severity: str):
    return F.when(passed, F.lit(None).cast("string")).otherwise(F.lit(severity))


def row_count(df: DataFrame, label: str) -> DataFrame:
    """One row ``(table_name, row_count)``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(label).alias("table_name"), "row_count"
    )


def check_row_counts(tables: Mapping[str, DataFrame], min_rows: int = 1) -> DataFrame:
    """Row count of each table against a minimum; CRITICAL below it."""
    counts = union_all([row_count(df, name) for name, df in tables.items()])
    passed = F.col("row_count") >= min_rows
    return counts.select("table_name", "row_count", passed.alias("passed"), _sev(passed, CRITICAL).alias("severity"))


def check_nulls(tables: Mapping[str, DataFrame], checks=NULL_CHECKS) -> DataFrame:
    """NULL count of each listed column; CRITICAL for ``*_key`` columns, else HIGH."""
    frames = []
    for table, cols in checks:
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        stacked = agg.unpivot([], list(cols), "column_name", "null_count")
        frames.append(stacked.select(F.lit(table).alias("table_name"), "column_name", "null_count"))
    out = union_all(frames)
    passed = F.col("null_count") == 0
    severity = F.when(passed, F.lit(None).cast("string")).when(
        F.col("column_name").endswith("_key"), CRITICAL).otherwise(HIGH)
    return out.select("table_name", "column_name", "null_count", passed.alias("passed"), severity.alias("severity"))


def duplicate_key_stats(df: DataFrame, column: str, table: str) -> DataFrame:
    """Repeated non-null keys and surplus rows of one column."""
    per_key = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    rep = per_key.filter(F.col("n") > 1).agg(
        F.count(F.lit(1)).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )
    return rep.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "repeated_keys",
                      "surplus_rows")


def check_duplicate_keys(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Natural keys occurring more than once; HIGH when any does."""
    out = union_all([duplicate_key_stats(tables[t], c, t) for t, c in keys])
    passed = F.col("repeated_keys") == 0
    return out.select("*", passed.alias("passed"), _sev(passed, HIGH).alias("severity"))


def check_foreign_keys(fact: DataFrame, dims: Mapping[str, DataFrame], relations=FOREIGN_KEYS) -> DataFrame:
    """Non-null fact keys with no dimension row (CRITICAL), and NULL keys.

    All keys are checked in one pass: those of the fact and those that its
    dimensions know are stacked as (column, key) pairs and counted together,
    so a key shared by many orders is one row of each task in the shuffle.
    """
    columns = [fk for fk, _, _ in relations]
    used = fact.select(*[F.col(c).cast("bigint").alias(c) for c in columns]).unpivot([], columns, "column_name", "key")
    pairs = used.select("column_name", "key", F.lit(1).alias("orders"), F.lit(False).alias("known"))
    served: dict[tuple[str, str], list[str]] = {}
    for fk, dim, pk in relations:
        served.setdefault((dim, pk), []).append(fk)
    for (dim, pk), fks in served.items():
        pairs = pairs.unionAll(dims[dim].select(
            F.explode(F.array(*map(F.lit, fks))), F.col(pk).cast("bigint"), F.lit(0), F.lit(True)))
    # One empty pair for each column, so that empty tables are reported too.
    pairs = pairs.unionAll(fact.sparkSession.createDataFrame([(c, None, 0, True) for c in columns],
                                                             "column_name string, key bigint, orders int, known boolean"))
    per_key = pairs.groupBy("column_name", "key").agg(F.sum("orders").alias("orders"), F.max("known").alias("known"))
    out = per_key.groupBy("column_name").agg(
        F.sum(F.when(F.col("key").isNotNull() & ~F.col("known"), F.col("orders")).otherwise(0)).alias("orphan_count"),
        F.sum(F.when(F.col("key").isNull(), F.col("orders")).otherwise(0)).alias("null_count"),
    )
    passed = F.col("orphan_count") == 0
    return out.select("column_name", "orphan_count", "null_count", passed.alias("passed"),
                      _sev(passed, CRITICAL).alias("severity"))


def check_business_rules(fact: DataFrame, calendar: DataFrame, as_of: date, unusable_quantities: bool = False) -> DataFrame:
    """Negative net amounts (HIGH), future order dates (MEDIUM), quantity <= 0 (HIGH).

    ``unusable_quantities`` adds a rule for orders loaded without a quantity
    because theirs was out of range (HIGH).
    """
    days = F.broadcast(calendar.select(F.col("date_key").alias("order_date_key"), "full_date"))
    j = fact.join(days, "order_date_key", "left")
    agg = j.agg(
        F.count_if(F.col("net_amount") < 0).cast("bigint").alias("negative_amounts"),
        F.count_if(F.col("full_date") > F.lit(as_of)).cast("bigint").alias("future_order_dates"),
        F.count_if(F.col("quantity") <= 0).cast("bigint").alias("zero_quantity_orders"),
        *([F.count_if(F.col("quantity").isNull()).cast("bigint").alias("unusable_quantities")]
          if unusable_quantities else []),
    )
    rules = agg.unpivot([], agg.columns, "rule", "violations")
    passed = F.col("violations") == 0
    rule_sev = F.when(F.col("rule") == "future_order_dates", MEDIUM).otherwise(HIGH)
    return rules.select("rule", "violations", passed.alias("passed"),
                        F.when(passed, F.lit(None).cast("string")).otherwise(rule_sev).alias("severity"))


ISSUE_SCHEMA = ("check_name", "severity", "table_name", "column_name", "affected_rows", "description")


def quality_issues(tables: Mapping[str, DataFrame | None], as_of: date) -> DataFrame:
    """Every failing check over the warehouse as issue rows.

    ``tables`` maps each warehouse table name to its DataFrame, or to None
    when the table does not exist (reported CRITICAL and skipped by the
    other checks).
    """
    spark = next(df for df in tables.values() if df is not None).sparkSession
    missing = [n for n in WAREHOUSE_TABLES if tables.get(n) is None]
    present = {n: df for n, df in tables.items() if df is not None}
    frames = []
    if missing:
        frames.append(spark.createDataFrame(
            [("table_exists", CRITICAL, n, None, None, f"warehouse table {n} does not exist") for n in missing],
            "check_name string, severity string, table_name string, column_name string, "
            "affected_rows bigint, description string",
        ))
    counts = check_row_counts({n: present[n] for n in WAREHOUSE_TABLES if n in present})
    frames.append(counts.filter(~F.col("passed")).select(
        F.lit("check_row_counts").alias("check_name"), "severity", "table_name",
        F.lit(None).cast("string").alias("column_name"), F.col("row_count").alias("affected_rows"),
        F.concat(F.lit("fewer than 1 row: "), F.col("row_count").cast("string")).alias("description"),
    ))
    nulls = check_nulls(present, [c for c in NULL_CHECKS if c[0] in present])
    frames.append(nulls.filter(~F.col("passed")).select(
        F.lit("check_nulls").alias("check_name"), "severity", "table_name", "column_name",
        F.col("null_count").alias("affected_rows"),
        F.concat(F.col("null_count").cast("string"), F.lit(" null values")).alias("description"),
    ))
    dups = check_duplicate_keys(present, [k for k in DIMENSION_KEYS if k[0] in present])
    frames.append(dups.filter(~F.col("passed")).select(
        F.lit("check_duplicate_keys").alias("check_name"), "severity", "table_name", "column_name",
        F.col("surplus_rows").alias("affected_rows"),
        F.concat(F.col("repeated_keys").cast("string"), F.lit(" keys repeat")).alias("description"),
    ))
    if "fact_orders" in present:
        rels = [r for r in FOREIGN_KEYS if r[1] in present]
        fks = check_foreign_keys(present["fact_orders"], present, rels)
        frames.append(fks.filter(~F.col("passed")).select(
            F.lit("check_foreign_keys").alias("check_name"), "severity", F.lit("fact_orders").alias("table_name"),
            "column_name", F.col("orphan_count").alias("affected_rows"),
            F.concat(F.col("orphan_count").cast("string"), F.lit(" keys without a dimension row"))
            .alias("description"),
        ))
        if "dim_date" in present:
            rules = check_business_rules(present["fact_orders"], present["dim_date"], as_of, unusable_quantities=True)
            frames.append(rules.filter(~F.col("passed")).select(
                F.col("rule").alias("check_name"), "severity", F.lit("fact_orders").alias("table_name"),
                F.lit(None).cast("string").alias("column_name"), F.col("violations").alias("affected_rows"),
                F.concat(F.col("violations").cast("string"), F.lit(" rows break "), F.col("rule"))
                .alias("description"),
            ))
    return union_all([f.select(*ISSUE_SCHEMA) for f in frames])


def quality_report(issues: DataFrame) -> DataFrame:
    """Issues with the run verdict: ``passed`` is true when none is CRITICAL."""
    verdict = issues.agg((F.count_if(F.col("severity") == CRITICAL) == 0).alias("passed"))
    from storeloom.operators.grouping import with_scalars
    return with_scalars(issues, verdict)


def severity_summary(issues: DataFrame) -> DataFrame:
    """Issue counts per severity, most severe first."""
    order = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity"))
    return issues.groupBy("severity").agg(F.count(F.lit(1)).cast("bigint").alias("issues")).orderBy(order)


def validate_star(tables: Mapping[str, DataFrame]) -> DataFrame:
    """WARNING for an empty customer, product or date dimension or order fact."""
    names = ("dim_customer", "dim_product", "dim_date", "fact_orders")
    counts = union_all([row_count(tables[n], n) for n in names])
    return counts.select("table_name", "row_count",
                         F.when(F.col("row_count") == 0, "WARNING").otherwise("OK").alias("status"))


def staging_gate(products: DataFrame, profiles: DataFrame, headers: DataFrame) -> DataFrame:
    """ERROR on no products; WARNING on no customer profiles or no orders."""
    rows = union_all([
        row_count(products, "products").withColumn("_blocking", F.lit(True)),
        row_count(profiles, "customer_profiles").withColumn("_blocking", F.lit(False)),
        row_count(headers, "orders").withColumn("_blocking", F.lit(False)),
    ])
    empty = F.col("row_count") == 0
    severity = F.when(empty & F.col("_blocking"), "ERROR").when(empty, "WARNING").otherwise("OK")
    return rows.select(F.col("table_name").alias("check_name"), "row_count", severity.alias("severity"),
                       (severity != "ERROR").alias("passed"))


# ---------------------------------------------------------------- profiling

def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Per column: type, NULLs, distinct non-null values and heavy repetition.

    Columns are stacked into (column, value-as-text) pairs, exact repeats of
    a pair are collapsed map-side, and distinct values are then counted per
    column; no column's values are ever gathered in one place.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value"
    )
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )
    rows = row_count(df, table)
    type_rows = df.sparkSession.createDataFrame(
        [(c, types[c], i) for i, c in enumerate(cols)], "column_name string, data_type string, _pos int"
    )
    from storeloom.operators.grouping import with_scalars
    j = with_scalars(type_rows.join(per_col, "column_name", "left"), rows.select("row_count"))
    has_nulls = F.coalesce(F.col("null_count"), F.lit(0)) > 0
    null_count = F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    repeats = F.col("row_count") - distinct - F.when(has_nulls, 1).otherwise(0)
    return j.select(
        F.lit(table).alias("table_name"), "column_name", "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"), "data_type",
        null_count.alias("null_count"), has_nulls.alias("has_nulls"), distinct.alias("distinct_values"),
        repeats.cast("bigint").alias("repeats"), (repeats > F.col("row_count") * 0.1).alias("repeats_flagged"),
        "_pos",
    )


def profile_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([profile_table(df, name) for name, df in tables.items()]).orderBy("table_name", "_pos").drop("_pos")


def count_duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and rows repeating an earlier one."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(F.lit(table).alias("table_name"), "row_count", "distinct_rows",
             (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"))


def table_row_counts(staging: Mapping[str, DataFrame], warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Labelled row counts of department and warehouse tables, largest first."""
    frames = [row_count(df, n).withColumn("layer", F.lit("staging")) for n, df in staging.items()]
    frames += [row_count(df, n).withColumn("layer", F.lit("warehouse")) for n, df in warehouse.items()]
    return union_all(frames).select("layer", "table_name", "row_count").orderBy(
        F.col("row_count").desc(), "table_name")


def dimension_load_summary(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Total and current rows of each dimension; calendar span for dim_date."""
    frames = []
    for name, df in dims.items():
        if name == "dim_date":
            agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                         F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"))
            frames.append(agg.select(F.lit(name).alias("table_name"), "total_rows",
                                     F.col("total_rows").alias("current_rows"), "first_date", "last_date"))
        else:
            agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                         F.count_if(F.col("is_current")).cast("bigint").alias("current_rows"))
            frames.append(agg.select(F.lit(name).alias("table_name"), "total_rows", "current_rows",
                                     F.lit(None).cast("date").alias("first_date"),
                                     F.lit(None).cast("date").alias("last_date")))
    return union_all(frames)


def key_bitmaps(df: DataFrame, column: str) -> DataFrame:
    """The integers of a column as ``bucket, bits``: one bitmap for each range of 32,768 values.

    Bitmaps of several loads can be joined with ``bitmap_or_agg`` and still
    count every value once.
    """
    return df.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(column).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("bits"))


def _distinct_keys(df: DataFrame, column: str, name: str) -> DataFrame:
    counted = key_bitmaps(df, column).agg(F.sum(F.bitmap_count("bits")))
    return counted.toDF(name).select(F.coalesce(name, F.lit(0)).cast("bigint").alias(name))


def fact_load_summary(fact: DataFrame) -> DataFrame:
    """One row describing a loaded order fact.

    Distinct keys are counted in bitmaps, each over its own column of the
    fact, which should therefore be a stored table.
    """
    totals = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_distinct("order_id").cast("bigint").alias("distinct_orders"),
        F.count_if(F.col("on_time_delivery")).cast("bigint").alias("on_time_count"),
        F.min("updated_at").alias("oldest_update"),
        F.max("updated_at").alias("newest_update"),
    )
    return combine_rows(
        totals, _distinct_keys(fact, "order_date_key", "distinct_dates"),
        _distinct_keys(fact, "customer_key", "distinct_customers"), _distinct_keys(fact, "merchant_key", "distinct_merchants"),
    ).select(
        "total_rows", "distinct_orders", "distinct_dates", "distinct_customers", "distinct_merchants",
        "on_time_count", percent("on_time_count", "total_rows", 2, 7).alias("on_time_pct"),
        "oldest_update", "newest_update",
    )


def run_metrics(customer: DataFrame, product: DataFrame, merchant: DataFrame, fact: DataFrame,
                calendar: DataFrame, as_of: date) -> DataFrame:
    """One row of run metrics for notification."""
    cu = customer.agg(F.count(F.lit(1)).cast("bigint").alias("total_customers"),
                      F.count_if(F.col("is_current")).cast("bigint").alias("active_customers"))
    pr = product.agg(F.count(F.lit(1)).cast("bigint").alias("total_products"))
    me = merchant.agg(F.count(F.lit(1)).cast("bigint").alias("total_merchants"))
    today = F.broadcast(calendar.filter(F.col("full_date") == F.lit(as_of)).select(
        F.col("date_key").alias("order_date_key"), F.lit(True).alias("_today")))
    fa = fact.join(today, "order_date_key", "left").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(24,2)").alias("total_revenue"),
        F.count_if(F.col("_today").isNotNull()).cast("bigint").alias("todays_orders"),
    )
    return combine_rows(cu, pr, me, fa).select(
        "total_customers", "active_customers", "total_products", "total_merchants", "total_orders",
        "total_revenue", "todays_orders",
    )


def preview_latest_orders(fact: DataFrame, calendar: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest orders by order date, then order id, both descending.

    A top-n query: Spark keeps ``n`` rows per partition and merges them, no
    full sort.
    """
    days = F.broadcast(calendar.select(F.col("date_key").alias("order_date_key"), F.col("full_date").alias("order_date")))
    j = fact.join(days, "order_date_key", "left")
    return j.select("order_id", "order_date", "customer_key", "net_amount", "delivery_status").orderBy(
        F.col("order_date").desc_nulls_last(), F.col("order_id").desc()
    ).limit(n)
