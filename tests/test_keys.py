"""Surrogate keys equal the rank by natural key, whatever the partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from storeloom.operators.grouping import compare_rows
from storeloom.operators.keys import rank_int_key, rank_rows


def test_rank_int_key_matches_sorted_order(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(0, 2_000_000_000), 3000) + [0, 65535, 65536, 2147483647]
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(13)
    got = {r.k: r.key for r in rank_int_key(df, "k", "key", offset=10).collect()}
    want = {k: i + 11 for i, k in enumerate(sorted(set(keys)))}
    assert got == want


def test_rank_rows_orders_text_by_code_point(spark):
    # made-up ids, some with a leading space or non-ASCII letters
    ids = [f"ORD{i}" for i in range(500)] + [" ORD7", "ord5", "ORDé", "ORDéx", "Z", ""]
    df = spark.createDataFrame([(s,) for s in ids], "order_id string").repartition(5)
    got = {r.order_id: r.n for r in rank_rows(df, ["order_id"], "n").collect()}
    ordered = sorted(ids, key=lambda s: s.encode("utf-8"))
    assert got == {s: i + 1 for i, s in enumerate(ordered)}


def test_rank_rows_independent_of_partition_count(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2003).alias("v"))
    a = {r.v: r.n for r in rank_rows(df.repartition(3), ["v"], "n").collect()}
    b = {r.v: r.n for r in rank_rows(df.repartition(17), ["v"], "n").collect()}
    assert a == b


def test_rows_are_compared_with_repeats_and_nulls_in_one_pass(spark):
    first = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "id int, name string")
    second = spark.createDataFrame([(1, None), (3, "b"), (3, "b"), (3, "b"), (4, "c")], "id int, name string")
    assert compare_rows(first, second).first() == (4, 5, 2, 3)
    assert compare_rows(first.limit(0), second.limit(0)).first() == (0, 0, 0, 0)
