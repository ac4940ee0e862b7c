"""Surrogate keys: consecutive numbers in natural-key order, computed in parallel.

A global ``row_number()`` without a partition runs in a single task, and
``monotonically_increasing_id`` depends on the partitioning. Both helpers here
count rows per ordered bucket, turn the counts into offsets (a table whose
size is bounded by the bucket count, so it is broadcast) and number rows
within each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeloom.operators.materialize import materialize

# Integer keys are bucketed by their high bits: 2^15 buckets of 2^16 keys
# cover every non-negative 32-bit number.
_INT_BUCKET_SHIFT = 16


def _offsets(counts: DataFrame, bucket: str) -> DataFrame:
    w = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(bucket, F.coalesce(F.sum("_bucket_rows").over(w), F.lit(0)).alias("_bucket_offset"))


def rank_int_key(df: DataFrame, key: str, out: str, offset: int = 0) -> DataFrame:
    """Number rows ``offset+1 .. offset+n`` by ascending non-negative int ``key``.

    ``key`` must be unique. Buckets are ``key >> 16`` (at most 32,768 of them,
    at most 65,536 keys each), so the offsets table and every window group
    have a fixed upper size however large the input is.
    """
    b = F.shiftright(F.col(key).cast("int"), _INT_BUCKET_SHIFT)
    tagged = df.withColumn("_bucket", b)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = _offsets(counts, "_bucket")
    within = Window.partitionBy("_bucket").orderBy(key)
    ranked = (
        tagged.withColumn("_within", F.row_number().over(within))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_bucket_offset") + F.col("_within") + F.lit(offset)).cast("bigint"))
    )
    return ranked.drop("_bucket", "_within", "_bucket_offset")


def rank_rows(df: DataFrame, order: Sequence[str], out: str, offset: int = 0) -> DataFrame:
    """Number rows ``offset+1 ..`` by ascending ``order`` (any orderable types).

    Rows are range-partitioned and sorted, tagged with their partition and
    position, and written once to the session's checkpoint folder so that
    the partition counts and the positions come from one stored layout.
    ``order`` must be unique.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = materialize(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_tag", F.monotonically_increasing_id()),
        "ranked",
    )
    tagged = laid_out.withColumn("_part", F.shiftright("_row_tag", 33)).withColumn(
        "_pos", F.col("_row_tag").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = _offsets(counts, "_part")
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_bucket_offset") + F.col("_pos") + F.lit(offset + 1)).cast("bigint")
    )
    return ranked.drop("_row_tag", "_part", "_pos", "_bucket_offset")
