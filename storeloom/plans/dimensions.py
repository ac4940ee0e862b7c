"""Dimension loads: calendar, customers, products, merchants, staff, campaigns.

Each entity load validates the raw id (exactly prefix plus digits), parses it
to an integer natural key, keeps one source row per key and numbers the
members in natural-key order. Loads are Type 1: attributes are overwritten in
place, nothing is closed, and a member missing from a later source is kept.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions import ids
from storeloom.functions.dates import date_parts
from storeloom.operators.grouping import first_per_key
from storeloom.operators.keys import rank_int_key
from storeloom.operators.merge import insert_missing, merge_dimension
from storeloom.settings import CALENDAR_END, CALENDAR_START, END_OF_TIME

UNKNOWN_MERCHANT = "Unknown Merchant"
UNKNOWN_CAMPAIGN = "Unknown Campaign"
CAMPAIGN_TYPE = "Marketing"


def ts(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def member_columns(now: datetime) -> list[Column]:
    """Validity and audit columns of a current member loaded at ``now``."""
    return [
        ts(now).alias("effective_date"),
        ts(END_OF_TIME).alias("end_date"),
        F.lit(True).alias("is_current"),
        ts(now).alias("created_at"),
        ts(now).alias("updated_at"),
    ]


def new_member_defaults(now: datetime, **constants: str) -> dict[str, Column]:
    """Column values of a member added by a later load at ``now``."""
    cols = {
        "effective_date": ts(now), "end_date": ts(END_OF_TIME), "is_current": F.lit(True),
        "created_at": ts(now), "updated_at": ts(now),
    }
    cols.update({k: F.lit(v) for k, v in constants.items()})
    return cols


def _nl(c: Column, name: str) -> list[Column]:
    return [c.isNull().alias(f"{name}_null"), c.alias(name)]


# ---------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``; ``date_key`` 1 is ``start``.

    Days are generated with ``spark.range``, so the rows are produced in
    parallel; the table size is fixed by the date span.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    parts = date_parts("full_date")
    return (
        spark.range(0, days)
        .select((F.col("id") + 1).cast("bigint").alias("date_key"), d.alias("full_date"))
        .select(
            "date_key", "full_date",
            *[parts[c].alias(c) for c in ("year", "quarter", "month", "month_name", "week", "day",
                                         "day_of_week", "day_name", "is_weekend")],
            F.lit(False).alias("is_holiday"),
        )
    )


def extend_calendar(existing: DataFrame, spark: SparkSession, start: date, end: date) -> DataFrame:
    """Add days that are not in the calendar yet; a re-run adds nothing."""
    return insert_missing(existing, dim_date(spark, start, end), ["full_date"])


# ---------------------------------------------------------------- customers

def _with_cards(p: DataFrame, cards: DataFrame) -> DataFrame:
    """Add card holders to the profiles of each raw id; a card's name stands in for a profile's missing one."""
    c = cards.filter(ids.is_valid_key("user_id", ids.USER)).groupBy("user_id").agg(
        F.min("name").alias("c_min_name"),
        F.max(F.col("name").isNull()).alias("c_null_name"),
    ).withColumn("c_uid", F.col("user_id"))
    no_profile_name = F.coalesce("p_null_name", F.lit(True))
    return p.join(c, "user_id", "full").select(
        "user_id", "p_uid", "c_uid",
        F.least("p_min_name", F.when(no_profile_name, F.col("c_min_name"))).alias("p_min_name"),
        (no_profile_name & F.coalesce("c_null_name", F.lit(True))).alias("p_null_name"),
    )


def customer_source(profiles: DataFrame, jobs: DataFrame, cards: DataFrame | None = None) -> DataFrame:
    """One source row per valid customer number, merged from profiles, jobs and card holders.

    Rows match on the exact raw ``user_id``; ``cards`` has ``user_id, name``.
    Among all matches of a number the one kept is the smallest by (profile
    user id, job user id, card user id, name, job title, job level), NULLs
    last, where name is the profile's name, else the card's, else the job's.
    The matches of one raw id are never enumerated: per raw id the best names
    and the best job rows are aggregated separately and combined, so a raw id
    repeated many times on every side costs one row per side.
    """
    valid_p = profiles.filter(ids.is_valid_key("user_id", ids.USER))
    valid_j = jobs.filter(ids.is_valid_key("user_id", ids.USER))

    p = valid_p.groupBy("user_id").agg(
        F.min("name").alias("p_min_name"),
        F.max(F.col("name").isNull()).alias("p_null_name"),
    ).withColumn("p_uid", F.col("user_id"))

    j = valid_j.groupBy("user_id").agg(
        # best (title, level) over all job rows
        F.min(F.struct(*_nl(F.col("job_title"), "t"), *_nl(F.col("job_level"), "l"))).alias("j_tl"),
        # best (name, title, level) over all job rows
        F.min(F.struct(*_nl(F.col("name"), "n"), *_nl(F.col("job_title"), "t"),
                       *_nl(F.col("job_level"), "l"))).alias("j_ntl"),
    ).withColumn("j_uid", F.col("user_id"))

    p = p.withColumn("c_uid", F.lit(None).cast("string")) if cards is None else _with_cards(p, cards)
    m = p.join(j, "user_id", "full")

    def cand(name: Column, title: Column, level: Column) -> Column:
        return F.struct(*_nl(name, "n"), *_nl(title, "t"), *_nl(level, "l"))

    from_profile_name = F.when(
        F.col("p_min_name").isNotNull(),
        cand(F.col("p_min_name"), F.col("j_tl.t"), F.col("j_tl.l")),
    )
    from_job_name = F.when(
        F.coalesce("p_null_name", F.lit(True)),
        cand(F.col("j_ntl.n"), F.col("j_ntl.t"), F.col("j_ntl.l")),
    )
    only_profile = cand(F.col("p_min_name"), F.lit(None).cast("string"), F.lit(None).cast("string"))
    best = (
        F.when(F.col("j_uid").isNull(), only_profile)
        .otherwise(F.least(from_profile_name, from_job_name))
    )
    per_raw_id = m.select(
        "p_uid", "j_uid", "c_uid",
        ids.strict_id("user_id", ids.USER).alias("customer_id"),
        best.alias("b"),
    ).select(
        "p_uid", "j_uid", "c_uid", "customer_id",
        F.col("b.n").alias("name"), F.col("b.t").alias("job_title"), F.col("b.l").alias("job_level"),
    ).filter(F.col("customer_id").isNotNull())

    chosen = first_per_key(
        per_raw_id, ["customer_id"], ["p_uid", "j_uid", "c_uid", "name", "job_title", "job_level"],
        carry=["name", "job_title", "job_level"],
    )
    return chosen.select(
        "customer_id", "name",
        F.coalesce("job_title", F.lit("")).alias("job_title"),
        F.coalesce("job_level", F.lit("")).alias("job_level"),
    )


def dim_customer(profiles: DataFrame, jobs: DataFrame, now: datetime, cards: DataFrame | None = None) -> DataFrame:
    """First load of the customer dimension."""
    src = customer_source(profiles, jobs, cards)
    keyed = rank_int_key(src, "customer_id", "customer_key")
    return keyed.select("customer_key", "customer_id", "name", "job_title", "job_level", *member_columns(now))


def load_customers(existing: DataFrame, profiles: DataFrame, jobs: DataFrame, now: datetime,
                   cards: DataFrame | None = None) -> DataFrame:
    """Load the customer source into an existing dimension snapshot."""
    return merge_dimension(existing, customer_source(profiles, jobs, cards), "customer_id", "customer_key",
                           ["name", "job_title", "job_level"], ts(now), new_member_defaults(now))


# ---------------------------------------------------------------- products

def product_source(catalog: DataFrame) -> DataFrame:
    """One row per valid product number: smallest raw id, then attributes."""
    c = catalog.filter(ids.is_valid_key("product_id", ids.PRODUCT)).select(
        F.col("product_id").alias("raw_id"),
        ids.strict_id("product_id", ids.PRODUCT).alias("product_id"),
        "product_name", "product_type", F.col("price").cast("decimal(12,2)").alias("price"),
    ).filter(F.col("product_id").isNotNull())
    return first_per_key(
        c, ["product_id"], ["raw_id", "product_name", "product_type", "price"],
        carry=["product_name", "product_type", "price"],
    )


def dim_product(catalog: DataFrame, now: datetime) -> DataFrame:
    """First load of the product dimension."""
    keyed = rank_int_key(product_source(catalog), "product_id", "product_key")
    return keyed.select("product_key", "product_id", "product_name", "product_type", "price",
                        *member_columns(now))


def load_products(existing: DataFrame, catalog: DataFrame, now: datetime) -> DataFrame:
    """Load the catalog into an existing product snapshot."""
    return merge_dimension(existing, product_source(catalog), "product_id", "product_key",
                           ["product_name", "product_type", "price"], ts(now), new_member_defaults(now))


# ---------------------------------------------------------------- merchants

def merchant_source(assignments: DataFrame, registry: DataFrame) -> DataFrame:
    """Merchants seen on orders, named from the registry by exact raw id."""
    seen = assignments.filter(ids.is_valid_key("merchant_id", ids.MERCHANT)).select(
        ids.strict_id("merchant_id", ids.MERCHANT).alias("merchant_id"),
        F.col("merchant_id").alias("raw_id"),
    ).filter(F.col("merchant_id").isNotNull())
    per_number = seen.groupBy("merchant_id").agg(F.min("raw_id").alias("raw_id"))
    names = registry.filter(F.col("merchant_id").isNotNull()).groupBy(
        F.col("merchant_id").alias("raw_id")
    ).agg(F.min("name").alias("registry_name"))
    return per_number.join(names, "raw_id", "left").select(
        "merchant_id", F.coalesce("registry_name", F.lit(UNKNOWN_MERCHANT)).alias("merchant_name"),
    )


def dim_merchant(assignments: DataFrame, registry: DataFrame, now: datetime) -> DataFrame:
    """First load of the merchant dimension."""
    keyed = rank_int_key(merchant_source(assignments, registry), "merchant_id", "merchant_key")
    return keyed.select("merchant_key", "merchant_id", "merchant_name", *member_columns(now))


# ---------------------------------------------------------------- staff

def staff_source(roster: DataFrame) -> DataFrame:
    r = roster.filter(ids.is_valid_key("staff_id", ids.STAFF)).select(
        F.col("staff_id").alias("raw_id"),
        ids.strict_id("staff_id", ids.STAFF).alias("staff_id"),
        "name",
    ).filter(F.col("staff_id").isNotNull())
    return first_per_key(r, ["staff_id"], ["raw_id", "name"], carry=["name"]).select(
        "staff_id", F.col("name").alias("staff_name")
    )


def dim_staff(roster: DataFrame, now: datetime) -> DataFrame:
    """First load of the staff dimension; ``role`` is not in any source."""
    keyed = rank_int_key(staff_source(roster), "staff_id", "staff_key")
    return keyed.select("staff_key", "staff_id", "staff_name", F.lit(None).cast("string").alias("role"),
                        *member_columns(now))


# ---------------------------------------------------------------- campaigns

def campaign_source(touches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Campaigns seen on transactions, described from the catalog by raw id."""
    seen = touches.filter(F.col("campaign_id").isNotNull() & ids.has_digit("campaign_id")).select(
        ids.first_number("campaign_id").alias("campaign_id"),
        F.col("campaign_id").alias("raw_id"),
    ).filter(F.col("campaign_id").isNotNull())
    per_number = seen.groupBy("campaign_id").agg(F.min("raw_id").alias("raw_id"))
    cat = first_per_key(
        catalog.filter(F.col("campaign_id").isNotNull()).withColumnRenamed("campaign_id", "raw_id"),
        ["raw_id"], ["campaign_name", "campaign_description", "discount"],
    )
    return per_number.join(cat, "raw_id", "left").select(
        "campaign_id",
        F.coalesce("campaign_name", F.lit(UNKNOWN_CAMPAIGN)).alias("campaign_name"),
        "campaign_description", "discount",
    )


def dim_campaign(touches: DataFrame, catalog: DataFrame, now: datetime) -> DataFrame:
    """First load of the campaign dimension; cost columns start empty."""
    keyed = rank_int_key(campaign_source(touches, catalog), "campaign_id", "campaign_key")
    return keyed.select(
        "campaign_key", "campaign_id", "campaign_name", F.lit(CAMPAIGN_TYPE).alias("campaign_type"),
        "campaign_description", "discount",
        F.lit(None).cast("decimal(12,2)").alias("campaign_cost"),
        F.lit(None).cast("string").alias("cost_type"),
        F.lit(None).cast("timestamp_ntz").alias("cost_last_updated"),
        *member_columns(now),
    )
