"""Keeping one of all lines that are alike.

Lines are compared by their sets of six-character shingles. MinHash signatures
put likely partners into common buckets; inside a bucket the sets themselves
are compared, and lines with a Jaccard similarity of at least 0.8 are linked.
Of every connected group of lines, in whatever texts they stand, the first
line stays (smallest ``doc_id``, then place in the text).

A signature takes one hash for each shingle: hashes are dealt to bins, each
bin keeps its smallest, and an empty bin borrows from the next. Twenty bands
of five bins meet with a probability of over 99.9 % from a similarity of 0.8
on. Buckets with the same members are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from storeloom.llm.components import connected_components
from storeloom.llm.groups import in_parts
from storeloom.llm.key_table import KeyTable
from storeloom.llm.texts import map_values
from storeloom.operators.materialize import materialize

SHINGLE = 6
BANDS, ROWS = 20, 5
BINS = BANDS * ROWS
SIMILARITY = 0.8
# Characters among which equal lines are signed once, signed together, and compared in one part.
CHARS_AT_ONCE = 1 << 21
CHARS_IN_CACHE = 1 << 15
GROUP_CHARS = 1 << 21
SHINGLES_AT_ONCE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_2 = np.uint64(0x9E3779B97F4A7C15**2 % 2**64)
_EMPTY = np.iinfo(np.int64).max
_MIX = np.uint64(0xD6E8FEB86659FD93)


def split_lines(text: str | None) -> list[tuple[int, str]]:
    """Numbered lines that hold more than white space."""
    return [(i, line) for i, line in enumerate((text or "").split("\n")) if line and not line.isspace()]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str) -> np.ndarray:
    """Hash of the shingle that starts at each character; ``text`` is no shorter than a shingle."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    twos = chars[:-1] * _BASE + chars[1:]
    fours = twos[:-2] * _BASE_2 + twos[2:]
    return _mixed(fours[:-2] * _BASE_2 + twos[4:])


def band_keys(lines: list[str]) -> np.ndarray:
    """One row of band keys for each line; a line shorter than a shingle is padded."""
    padded = [line.ljust(SHINGLE, "\0") for line in lines]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    hashes = shingle_hashes("".join(padded))
    # Shingles that run over the end of a line are left out.
    ends = np.cumsum(lengths)
    inside = np.ones(ends[-1], bool)
    for k in range(1, SHINGLE):
        inside[ends - k] = False
    inside = inside[:len(hashes)]
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), lengths)[:len(hashes)]
    bin_of = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    slot = (owner * np.uint64(BINS) + bin_of)[inside].astype(np.int64)
    bins = np.full(len(lines) * BINS, _EMPTY, np.int64)
    np.minimum.at(bins, slot, (hashes[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64))
    bins[bins == _EMPTY] = -1
    # An empty bin borrows from the next filled one and notes how far that is.
    bins = bins.reshape(-1, BINS)
    twice = np.where(np.tile(bins, 2) < 0, 2 * BINS, np.arange(2 * BINS))
    lender = np.minimum.accumulate(twice[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    filled = np.take_along_axis(bins, lender % BINS, 1) + ((lender - np.arange(BINS)) << 33)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for row in range(ROWS):
        keys = _mixed(keys * _BASE + filled[:, row::ROWS].astype(np.uint64))
    return keys.view(np.int64)


def _batches(lines: list[str]) -> Iterator[list[str]]:
    """Cut a list so that the arrays for each part fit the processor's cache."""
    start = chars = 0
    for i, line in enumerate(lines):
        chars += len(line)
        if chars >= CHARS_IN_CACHE:
            yield lines[start:i + 1]
            start, chars = i + 1, 0
    if start < len(lines):
        yield lines[start:]


_LINES = "line long, text_key long, doc_id long, line_no int, bands array<long>"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All lines of all texts; the first of equal ones that are handled together has the band keys."""
    places: list[tuple] = []
    fresh: dict[int, str] = {}
    chars = 0

    def signed() -> pa.RecordBatch:
        keys = np.concatenate([band_keys(part) for part in _batches(list(fresh.values()))])
        counts = np.fromiter((BANDS * p[4] for p in places), np.int32, len(places))
        bands = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(keys.ravel()))
        columns = list(zip(*places))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
        return pa.RecordBatch.from_arrays([*(pa.array(list(c), type=t) for c, t in zip(columns, kinds)), bands],
                                          names=["line", "text_key", "doc_id", "line_no", "bands"])

    for batch in batches:
        for key, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            for number, line in split_lines(text.as_py()):
                name = xxhash.xxh64_intdigest(line) - (1 << 63)
                new = name not in fresh
                if new:
                    fresh[name] = line
                    chars += len(line)
                places.append((name, key, doc, number, new))
            if chars >= CHARS_AT_ONCE or len(places) >= CHARS_AT_ONCE // 8:
                yield signed()
                places, chars = [], 0
                fresh.clear()
    if places:
        yield signed()


def shingle_set(line: str) -> np.ndarray:
    """Sorted distinct shingles of a line, by their 64-bit hashes."""
    found = np.sort(shingle_hashes(line.ljust(SHINGLE, "\0")))
    return found[np.r_[True, found[1:] != found[:-1]]]


def alike(own: np.ndarray, others: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each of some shingle sets, whether its Jaccard similarity with ``own`` is high enough."""
    sizes = np.fromiter(map(len, others), np.int64, len(others))
    found = np.minimum(sizes, len(own)) >= similarity * np.maximum(sizes, len(own))
    near, start = np.flatnonzero(found), 0
    # Sets are looked up together, but not more shingles than fit the memory of a worker easily.
    ends = np.cumsum(sizes[near])
    while start < len(near):
        done = ends[start] - sizes[near[start]]
        stop = max(start + 1, int(np.searchsorted(ends, done + SHINGLES_AT_ONCE, "right")))
        block, n = near[start:stop], sizes[near[start:stop]]
        shingles = np.concatenate([others[i] for i in block])
        at = np.searchsorted(own, shingles)
        at[at == len(own)] = 0
        common = np.add.reduceat(own[at] == shingles, np.cumsum(n) - n, dtype=np.int64)
        found[block] = common >= similarity * (n + len(own) - common)
        start = stop
    return found


def _link(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links that connect alike lines of each (key, part); a line once linked is not compared again."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    links: list[tuple[int, int]] = []

    def out() -> pa.RecordBatch:
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    for _, group in groupby(rows, key=lambda r: r[:2]):
        unseen = [(line, shingle_set(text)) for _, _, line, text in group]
        while len(unseen) > 1:
            todo = [unseen.pop()]
            while todo and unseen:
                line, own = todo.pop()
                rest = []
                for other, near in zip(unseen, alike(own, [shingles for _, shingles in unseen], similarity)):
                    if near:
                        links.append((line, other[0]))
                        todo.append(other)
                    else:
                        rest.append(other)
                unseen = rest
        if len(links) >= 10_000:
            yield out()
            links.clear()
    yield out()


def _candidates(lines: DataFrame) -> DataFrame:
    """Lines that share a band with another: ``key, line``, equal buckets only once."""
    bucket = Window.partitionBy("band")
    shared = (
        lines.where("size(bands) > 0").select("line", F.explode("bands").alias("band"))
        .select("line", F.min("line").over(bucket).alias("low"), F.max("line").over(bucket).alias("high"),
                F.count("*").over(bucket).alias("n"), F.bit_xor("line").over(bucket).alias("all"))
        .where("low != high")
    )
    return shared.select(F.xxhash64("low", "high", "n", "all").alias("key"), "line").distinct()


def _texts_of(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """The text of every wanted line: ``line, text, chars``."""
    table = KeyTable.of(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, str] = {}
        chars = 0
        for batch in batches:
            for text in batch.column(0):
                lines = [line for _, line in split_lines(text.as_py())]
                names = np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines)) ^ np.uint64(1 << 63)
                for at in np.flatnonzero(table.has(names)):
                    found[int(names[at].view(np.int64))] = lines[at]
                    chars += len(lines[at])
                if chars >= CHARS_AT_ONCE:
                    yield named(found)
                    found, chars = {}, 0
        yield named(found)

    def named(found: dict[int, str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.string())],
                                          names=["line", "text"])

    return texts.select("text").mapInArrow(run, "line long, text string").join(
        wanted, "line", "left_semi").dropDuplicates(["line"]).withColumn("chars", F.length("text"))


def _links_in(candidates: DataFrame, line_texts: DataFrame, similarity: float) -> DataFrame:
    """Links between the alike lines of each bucket."""
    sized = candidates.join(line_texts.select("line", "chars"), "line")
    compared = in_parts(sized, "line", GROUP_CHARS, F.col("chars")).join(line_texts, "line")
    ordered = compared.select("key", "part", "line", "text").repartition("key", "part").sortWithinPartitions("key", "part", "line")
    return ordered.mapInArrow(lambda b: _link(b, similarity), "a long, b long")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Return one row per line of ``docs`` (``doc_id, text``): ``text_key, doc_id, line_no, repeated``.

    ``text_key`` is ``xxhash64(doc_id, text)``. All but the first line of a
    group of alike lines are ``repeated``. Lines of white space are left out
    and never count as repeated; null and empty texts have no lines. Equal
    rows give equal rows here; :func:`repeated_in_rows` tells them apart. Null
    ids come first. A very long text or line is handled like any other. Other
    columns play no part.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("text_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = materialize(texts.mapInArrow(_sign, _LINES), "lines")
    candidates = materialize(_candidates(lines), "alike-lines")
    line_texts = materialize(_texts_of(candidates.select("line").distinct(), texts), "line-texts")
    groups = connected_components(_links_in(candidates, line_texts, similarity))
    named = lines.select("line", "text_key", "doc_id", "line_no").join(
        groups.withColumnRenamed("node", "line"), "line", "left").select(
        F.coalesce("component", "line").alias("line_group"), "text_key", "doc_id", "line_no")
    place = F.struct("doc_id", "text_key", "line_no")
    # Stored before the join: Spark splits a large group only if the join doesn't follow its own aggregation.
    first = materialize(named.groupBy("line_group").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                        .where("first != last").select("line_group", "first"), "first-lines")
    return named.join(first, "line_group", "left").select(
        "text_key", "doc_id", "line_no", F.coalesce(place != F.col("first"), F.lit(False)).alias("repeated"))


def repeated_in_rows(docs: DataFrame, row: Column, similarity: float = SIMILARITY) -> DataFrame:
    """Return one row per row of ``docs``: ``row``, ``n_lines`` and the numbers of its ``repeated`` lines.

    Of rows with the same id and text, all lines of all but one are repeated.
    """
    lines = repeated_lines(docs, similarity).groupBy("text_key").agg(
        F.collect_set("line_no").alias("all"), F.collect_set(F.when(F.col("repeated"), F.col("line_no"))).alias("some"))
    keyed = docs.select(row.alias("row"), F.xxhash64("doc_id", "text").alias("text_key"))
    equal = materialize(keyed.groupBy("text_key").count().where("count > 1").select("text_key"), "equal-rows")
    in_turn = F.row_number().over(Window.partitionBy("text_key").orderBy("text_key"))
    rows = keyed.join(equal, "text_key", "left_anti").withColumn("turn", F.lit(1)).unionAll(
        keyed.join(equal, "text_key", "left_semi").withColumn("turn", in_turn))
    none = F.array().cast("array<int>")
    return rows.join(lines, "text_key", "left").select(
        "row", F.coalesce(F.size("all"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.when(F.col("turn") == 1, F.col("some")).otherwise(F.col("all")), none).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Return ``docs`` with the repeated lines taken out of ``text``; all rows and columns stay.

    A text without repeated lines is unchanged, a null text stays null. Of
    equal rows one keeps its lines.
    """
    def remove():
        def work(value):
            if not value["repeated"]:
                return (value["text"],)
            numbers = set(value["repeated"])
            return ("\n".join(line for i, line in enumerate(value["text"].split("\n")) if i not in numbers),)

        return work

    others = [c for c in docs.columns if c != "text"]
    joined = repeated_in_rows(docs, F.struct("*"), similarity).select(
        F.struct(*(F.col("row")[c].alias(c) for c in others)).alias("others"),
        F.struct(F.col("row.text").alias("text"), "repeated").alias("value"))
    cleaned = map_values(joined, ("others",), F.col("value"), remove, [T.StructField("text", T.StringType())])
    return cleaned.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))
