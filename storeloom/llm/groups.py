"""Dealing the rows of large groups to tasks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Parts that a group is dealt to before its first rows are merged.
LISTS = 256


def first_rows(frame: DataFrame, by: str, order: Sequence[Column], n: int, spread: Sequence[str]) -> DataFrame:
    """The first ``n`` rows of each ``by`` with their ``rank``, from 1.

    A group is dealt to ``LISTS`` parts by a hash of the ``spread`` columns;
    only the first rows of each part meet in one task.
    """
    part = F.pmod(F.xxhash64(*spread), F.lit(LISTS))
    some = frame.withColumn("rank", F.row_number().over(Window.partitionBy(by, part).orderBy(*order))).where(F.col("rank") <= n)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= n)


def in_parts(keyed: DataFrame, member: str, group_size: int, size: Column | None = None) -> DataFrame:
    """Add ``part`` so that any two rows of one ``key`` meet under some (key, part).

    A group of up to ``group_size`` rows, or of that total ``size``, is one
    part. A larger one is cut into pieces by a hash of ``member``, and each
    pair of pieces is a part, so no part holds much more than twice
    ``group_size``.
    """
    total = F.count("*") if size is None else F.sum(size)
    large = keyed.groupBy("key").agg(total.alias("total")).where(F.col("total") > group_size)
    pieces = F.coalesce(F.ceil(F.col("total") / group_size).cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64(member, F.lit(1)), F.col("pieces")).cast("int")
    return (
        keyed.join(large, "key", "left").withColumn("pieces", pieces).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("part", F.least("own", "other").cast("long") * 2**31 + F.greatest("own", "other"))
        .select(*keyed.columns, "part")
    )
