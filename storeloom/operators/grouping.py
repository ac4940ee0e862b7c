"""Keyed reductions: first row per key, scalar broadcasts, exact-row counts.

Reductions are written as aggregations, not window functions, so Spark
combines rows map-side before the shuffle. A key holding a third of all rows
is reduced to one partial row per input partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(c: Column | str) -> str:
    if isinstance(c, str):
        return c
    raise TypeError("order columns must be given by name")


def nulls_last_struct(order: Sequence[str], carry: Sequence[str] = ()) -> Column:
    """A struct whose ordering is ascending on ``order`` with NULLs last.

    Each order column contributes an ``is null`` flag before its value, so a
    plain ``min`` of the struct picks the smallest non-null values first.
    Carried columns follow and break any remaining ties deterministically.
    """
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    for c in carry:
        fields.append(F.col(c).isNull().alias(f"_cn_{c}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str] | None = None, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row smallest by ``order`` (NULLs last).

    ``carry`` are the columns returned from that row (default: the order
    columns); they also break ties. ``extra_aggs`` are computed over all rows
    of the key in the same aggregation.
    """
    if carry is None:
        carry = list(order)
    carry_only = [c for c in carry if c not in order]
    order_pos = {c: i for i, c in enumerate(order)}
    picked = nulls_last_struct(order, carry_only)
    out = df.groupBy(*keys).agg(F.min(picked).alias("_first"), *extra_aggs)
    cols = [F.col(k) for k in keys]
    for c in carry:
        src = f"_first._v{order_pos[c]}" if c in order_pos else f"_first.{c}"
        cols.append(F.col(src).alias(c))
    cols.extend(F.col(a) for a in out.columns if a not in keys and a != "_first")
    return out.select(*cols)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df``.

    The row becomes one uncorrelated scalar subquery, evaluated once and
    inlined as a constant: no join and no broadcast of ``df``'s rows. When
    the one-row frame is an aggregate of ``df`` itself, store ``df`` first
    (see :func:`with_totals`) so the subquery reads the stored rows.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_scalars")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])


def with_totals(grouped: DataFrame, *totals) -> DataFrame:
    """Attach whole-table aggregates of ``grouped`` (shares of a total).

    ``grouped`` is the result of an aggregation, one row per group; it is
    written once so the rows and the one-row total come from the same stored
    result instead of two evaluations of the aggregation.
    """
    from storeloom.operators.materialize import materialize

    stored = materialize(grouped, "groups")
    return with_scalars(stored, stored.agg(*totals))


def combine_rows(*one_row_frames: DataFrame) -> DataFrame:
    """Place several one-row aggregates side by side as one row."""
    out = one_row_frames[0]
    for other in one_row_frames[1:]:
        out = with_scalars(out, other)
    return out


def count_exact_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of ``df`` (NULLs equal) with how often each occurs."""
    cols = list(columns) if columns is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_occurrences"))


def compare_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row ``(rows_first, rows_second, only_first, only_second)`` of two frames with the same columns.

    Rows are compared in all columns, NULLs equal and repeats counted. Each
    frame is evaluated once.
    """
    both = first.withColumn("_side", F.lit(1)).unionByName(second.withColumn("_side", F.lit(-1)))
    more = F.sum("_side")
    counted = both.groupBy(*first.columns).agg(F.count_if(F.col("_side") > 0).alias("_first"), more.alias("_more"))

    def total(c: Column, name: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)

    return counted.agg(
        total(F.col("_first"), "rows_first"), total(F.col("_first") - F.col("_more"), "rows_second"),
        total(F.greatest(F.col("_more"), F.lit(0)), "only_first"), total(F.greatest(-F.col("_more"), F.lit(0)), "only_second"))
