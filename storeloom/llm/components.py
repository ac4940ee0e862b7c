"""Connected components of a table of links, without gathering them anywhere.

Each task first joins up the links it holds itself, so a group that is linked
many times over shrinks to one link for each of its nodes before any shuffle.
Then two steps alternate: every node hands its larger neighbours to its
smallest one, then its smaller neighbours likewise. The links shrink to stars
around the smallest node of each component in a number of rounds that grows
with the logarithm of the size. Smallest neighbours are found by an
aggregation that combines before it shuffles, and attached by a join whose
skewed partitions Spark splits, so a node with very many links does not hold
up a round. Each round is written to the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.operators.materialize import materialize

# Nodes that a task joins up at a time; bounds its memory.
NODES_AT_ONCE = 1_000_000


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by stars around the smallest node of each group it can see."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    def stars() -> pa.RecordBatch:
        pairs = np.array([(node, top) for node in list(parent) if (top := root(node)) != node], np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) >= NODES_AT_ONCE:
            yield stars()
            parent.clear()
    yield stars()


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links (a, b) with a > b: larger or smaller neighbours go to the smallest one."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.unionAll(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(least, "u").where(F.col("v") > F.col("u") if larger else F.lit(True))
    out = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.unionAll(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether the links (a, b) are stars: no node has two smaller neighbours, or a smaller and a larger one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionAll(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where(
        "below + above > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every linked node but the smallest of each component.

    ``links`` has two integer columns; ``component`` is the smallest node
    reachable. Null ends, self-links and repeated links change nothing. A
    node that the result lacks is its own component.
    """
    first, second = (F.col(c).cast("long") for c in links.columns)
    joined = links.where(first.isNotNull() & second.isNotNull()).select(first, second).mapInArrow(_join_up, "a long, b long")
    state = materialize(joined.distinct(), "links")
    while not _settled(state):
        state = materialize(_hand_over(_hand_over(state, larger=True), larger=False), "links")
    return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
