"""Removing passages that stand more than once in a collection.

A word goes when any window of ``length`` consecutive words around it also
starts somewhere else. Comparing every window of every text would move far
more data than the texts hold, so windows grow from short to long and only
repeated ones grow:

1. Each long window is represented by one short window inside it, the one
   with the smallest hash. Equal long windows have equal representatives, and
   neighbouring windows mostly share theirs, so few short windows stand for
   all long ones.
2. A short window that is repeated is extended to the whole stretch of long
   windows that it represents. If the stretch is repeated, all of it goes.
3. Where stretches around one short window differ, as at the edges of a copied
   passage, their long windows are compared one by one.

Hashes of a window are built by doubling: from two of half its length. Equal
stretches of one task are brought together before the shuffle, so a passage
that a third of all texts share sends one row from each task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from storeloom.llm.texts import map_values
from storeloom.operators.materialize import materialize

LENGTH = 35
SHORT = 9
# Stretches that a task gathers before it brings equal ones together.
GATHERED = 400_000

_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, alike in all worker processes of a job.

    Spark starts its Python workers with one common ``PYTHONHASHSEED``.
    """
    if not os.environ.get("PYTHONHASHSEED", "").isdigit():
        raise RuntimeError("set PYTHONHASHSEED to a number so that all workers hash words alike")
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the window that starts at each word, built by doubling."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, offset, block, size = np.zeros(n, np.uint64), 0, words, 1
    while size <= length:
        shift = np.uint64(pow(_BASE, size, 1 << 64))
        if length & size:
            total = total * shift + block[offset:offset + n]
            offset += size
        if 2 * size <= length:
            block = block[:-size] * shift + block[size:]
        size *= 2
    return _mix(total)


def stretches(words: np.ndarray, length: int, short: int) -> tuple[np.ndarray, ...]:
    """Runs of long windows with one representative: its hash, the run's hash, first window, number of windows."""
    pieces = window_hashes(words, short)
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    width = length - short + 1
    chosen = np.arange(n)
    views = np.lib.stride_tricks.sliding_window_view(pieces, width)
    for k in range(0, n, 1 << 16):
        chosen[k:k + (1 << 16)] += views[k:k + (1 << 16)].argmin(1)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    count = np.diff(np.r_[first, n])
    # Hash of words first .. first + count + length - 2 from prefix sums of words times powers of the base.
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), _BASE, np.uint64)])
    inverse = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(words * powers[:-1], dtype=np.uint64)]
    run = _mix((sums[first + count + length - 1] - sums[first]) * inverse[first] + count.astype(np.uint64) * np.uint64(_BASE))
    return pieces[chosen[first]].view(np.int64), run.view(np.int64), first.astype(np.int32), count.astype(np.int32)


_STRETCH = "short long, run long, text_key long, first int, n int, seen int"


def _gather(batches: Iterator[pa.RecordBatch], length: int, short: int) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts. ``seen`` is 1 for one found once in this task so far, 2 for the first of several, 0 for the rest."""
    parts, held = [], 0

    def combined() -> pa.RecordBatch:
        cols = [np.concatenate(c) for c in zip(*parts)]
        order = np.lexsort((cols[1], cols[0]))
        cols = [c[order] for c in cols]
        same = (cols[0][1:] == cols[0][:-1]) & (cols[1][1:] == cols[1][:-1])
        before, after = np.r_[False, same], np.r_[same, False]
        seen = np.where(before, 0, np.where(after, 2, 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (cols[0], cols[1], cols[4], cols[2], cols[3], seen)],
                                          names=["short", "run", "text_key", "first", "n", "seen"])

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = stretches(word_hashes((text.as_py() or "").encode().split()), length, short)
            if len(found[0]):
                parts.append((*found, np.full(len(found[0]), key, np.int64)))
                held += len(found[0])
            if held >= GATHERED:
                yield combined()
                parts, held = [], 0
    if parts:
        yield combined()


def _place(first, last):
    """Two word positions in one number."""
    return F.shiftleft(first.cast("long"), 32) + last


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    Words are what stands between ASCII white space; ``kept`` joins those
    that stay with single spaces. Null and empty texts have no words, texts
    shorter than a window lose none. Two equal rows are two texts, so their
    windows are repeated. Other columns play no part.
    """
    short = min(SHORT, length)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("text_key"), "doc_id", "text")
    found = materialize(
        texts.select("text_key", "text").mapInArrow(lambda b: _gather(b, length, short), _STRETCH), "stretches")

    group = Window.partitionBy("short").orderBy("run", "text_key", "first")
    before, after, run = F.lag("run").over(group), F.lead("run").over(group), F.col("run")
    judged = found.where("seen > 0").select(
        "text_key", "first", "n", F.coalesce((before == run) | (after == run), before == run, after == run).alias("repeated"),
        F.coalesce((before != run) | (after != run), before != run, after != run).alias("differs"))

    def edge_windows():
        def work(value):
            hashes = window_hashes(word_hashes((value["text"] or "").encode().split()), length).view(np.int64)
            starts = [s for place in value["places"] for s in range(place >> 32, (place >> 32) + (place & 0xFFFFFFFF))]
            return ([{"window": int(hashes[s]), "first": s} for s in starts],)

        return work

    window = T.StructType([T.StructField("window", T.LongType()), T.StructField("first", T.IntegerType())])
    wanted = judged.where("differs").groupBy("text_key").agg(F.collect_list(_place(F.col("first"), F.col("n"))).alias("places"))
    edges = (
        map_values(texts.join(wanted, "text_key"), ("text_key",), F.struct("text", "places"), edge_windows,
                   [T.StructField("windows", T.ArrayType(window))])
        .select("text_key", F.explode("windows").alias("w")).select("text_key", "w.window", "w.first")
        .withColumn("times", F.count("*").over(Window.partitionBy("window"))).where("times > 1")
    )
    span = F.col("first") + F.col("n") + (length - 1)
    covered = (
        found.where("seen != 1").select("text_key", _place(F.col("first"), span).alias("span"))
        .unionAll(judged.where("repeated").select("text_key", _place(F.col("first"), span)))
        .unionAll(edges.select("text_key", _place(F.col("first"), F.col("first") + length)))
        .groupBy("text_key").agg(F.collect_list("span").alias("spans"))
    )

    def remove():
        def work(value):
            words = (value["text"] or "").encode().split()
            if not value["spans"]:
                return len(words), 0, b" ".join(words).decode()
            gone = bytearray(len(words))
            for span in value["spans"]:
                a, b = span >> 32, span & 0xFFFFFFFF
                gone[a:b] = b"\1" * (b - a)
            return len(words), sum(gone), b" ".join([w for w, g in zip(words, gone) if not g]).decode()

        return work

    return map_values(texts.join(covered, "text_key", "left"), ("doc_id",), F.struct("text", "spans"), remove, [
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept", T.StringType())])
