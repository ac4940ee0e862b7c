"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; each is set when it is set in over half of the
hashes of the text's word shingles. Texts whose fingerprints differ in few
bits are linked.

Links are found exactly. Fingerprints are cut into six blocks: two that
differ in at most four bits agree in two whole blocks, so they meet under one
of fifteen block pairs. Whoever meets is compared bit-sliced: one integer
holds the same bit of all fingerprints of a group, carry-save counters add up
many distances at once, and a group is left as soon as all of it is out of
reach. A fingerprint that has been linked is not compared again, so a group of
n near copies yields n - 1 links and not all pairs. Groups too large for one
task are cut into parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeloom.llm.components import connected_components
from storeloom.llm.groups import in_parts
from storeloom.llm.texts import map_values
from storeloom.operators.materialize import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Fingerprints compared in one task at most; larger groups are cut into parts.
GROUP_ROWS = 50_000

_HASHES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 for one without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[-n:].tolist()
    hashed, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for k in range(0, n, _HASHES_AT_ONCE):
        part = b"".join([hashed(line[a:b], SEED) for a, b in zip(starts[k:k + _HASHES_AT_ONCE], stops[k:k + _HASHES_AT_ONCE])])
        ones += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the ``keep`` columns and ``fingerprint`` of each whole text (null text: 0)."""
    return map_values(docs, keep, F.col(text), lambda: lambda t: (fingerprint(t, shingle_words),),
                      [T.StructField("fingerprint", T.LongType())])


def near(planes: list[int], bits: int, among: int, max_distance: int) -> int:
    """Those of ``among`` within the distance of fingerprint ``bits``, as a bit set.

    ``planes[i]`` holds bit i of every fingerprint. The counters start so
    that they overflow when the distance exceeds the maximum.
    """
    width = (max_distance + 1).bit_length()
    start = (1 << width) - 1 - max_distance
    counters = [among if start >> j & 1 else 0 for j in range(width)]
    for i, plane in enumerate(planes):
        carry = among & ~plane if bits >> i & 1 else among & plane
        for j in range(width):
            if not carry:
                break
            counters[j], carry = counters[j] ^ carry, counters[j] & carry
        if carry:
            among &= ~carry
            if not among:
                return 0
            counters = [c & among for c in counters]
    return among


def spanning_links(values: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions that connect whatever is connected by distances within the maximum."""
    n = len(values)
    bits = np.unpackbits(values.astype(">i8").view(np.uint8).reshape(n, 8), axis=1)[:, ::-1]
    planes = [int.from_bytes(np.packbits(bits[:, i], bitorder="little").tobytes(), "little") for i in range(64)]
    unseen = (1 << n) - 1
    while unseen:
        root = (unseen & -unseen).bit_length() - 1
        unseen &= unseen - 1
        todo = [root]
        while todo and unseen:
            found = near(planes, int(values[todo.pop()]) & (1 << 64) - 1, unseen, max_distance)
            unseen &= ~found
            for byte, eight in enumerate(found.to_bytes((found.bit_length() + 7) // 8, "little")):
                while eight:
                    member = 8 * byte + (eight & -eight).bit_length() - 1
                    eight &= eight - 1
                    todo.append(member)
                    yield root, member


def _link_groups(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (key, part) in sorted rows of key, part, node, fingerprint."""
    names = ["a", "b"]
    left = np.empty((0, 4), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        change = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
        starts, stops = np.r_[0, change], np.r_[change, len(rows)]
        out = []
        for a, b in zip(starts[stops - starts > 1], stops[stops - starts > 1]):
            node = rows[a:b, 2]
            out += [(int(node[x]), int(node[y])) for x, y in spanning_links(rows[a:b, 3], max_distance)]
        pairs = np.array(out, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=names)

    for batch in batches:
        rows = np.concatenate([left, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)])
        if not len(rows):
            continue
        last = np.flatnonzero((rows[:, :2] == rows[-1, :2]).all(1))[0]  # this group may go on
        left = rows[last:]
        if last:
            yield links(rows[:last])
    if len(left):
        yield links(left)


def _keyed(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint once under every choice of blocks that two within the distance must share."""
    blocks = max_distance + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), 2)):
        mask = 0
        for b in chosen:
            mask |= (1 << edges[b + 1]) - (1 << edges[b])
        mask -= (mask >> 63) << 64  # as a signed number
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))))
    return nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))


def fingerprint_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all nodes whose fingerprints chain within the distance.

    ``nodes`` has ``node, fingerprint``, each fingerprint once.
    """
    keyed = _keyed(nodes, max_distance)
    dealt = in_parts(keyed, "fingerprint", group_rows).select("key", "part", "node", "fingerprint")
    ordered = dealt.repartition("key", "part").sortWithinPartitions("key", "part", "node")
    return ordered.mapInArrow(lambda batches: _link_groups(batches, max_distance), "a long, b long")


def _groups(marked: DataFrame, max_distance: int) -> DataFrame:
    """The group of every fingerprint, and the smallest ``doc_id`` in it: ``fingerprint, group, component_id``."""
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("first_id")), "fingerprint-nodes")
    found = connected_components(fingerprint_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), max_distance))
    grouped = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    first = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return grouped.join(first, "group").select("fingerprint", "group", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest document reachable over links. Null and
    empty texts have fingerprint 0 and are linked like any other. Rows
    without a ``doc_id`` are linked too; a group that has no other rows has
    a null ``component_id``. Repeated rows each give a row; other columns
    play no part.
    """
    marked = materialize(fingerprints(docs, shingle_words=shingle_words), "fingerprints")
    return marked.join(_groups(marked, max_distance), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return one row of each group of near duplicates, the one with the smallest ``doc_id``, with all columns.

    An id that stands for texts of several groups can stay once for each of
    them. Rows without a ``doc_id`` stay only if nothing is near them that
    has one. Of equal rows, one stays.
    """
    text_key = F.xxhash64("doc_id", "text").alias("text_key")
    marked = materialize(fingerprints(docs.select("doc_id", text_key, "text"), ("doc_id", "text_key"), shingle_words=shingle_words),
                         "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    kept = (
        marked.join(_groups(marked, max_distance), "fingerprint", "left")
        .groupBy("group").agg(F.min(place).alias("first")).select("first.text_key")
    )
    named = docs.select(F.struct("*").alias("row"), text_key)
    return named.join(kept, "text_key", "left_semi").dropDuplicates(["text_key"]).select("row.*")
