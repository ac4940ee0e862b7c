"""Ranked lexical search by dense matrix products.

A set of items (questions, passages) is ranked against all documents. What a
term adds to a score depends on its rarity and on its share of the document,
both as whole numbers, so ranks are the same on every machine.

Items are searched in blocks that fit a worker. For a block, Spark first counts
the items' terms in every document. Then each task lays the impacts of a tile
of documents on a tile of the block's vocabulary as a dense matrix and
multiplies it by the terms' weights in all items. The product runs in float64,
where whole numbers are exact below 2**53: an impact stays below 10**6, a tile
has 2,048 terms, and weights are cut into digits below 2**22, so no partial sum
can pass that bound. Each task keeps the best documents of each item, all ties
considered, and Spark merges these short lists.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.llm.groups import first_rows
from storeloom.operators.materialize import materialize

TOP = 10
# Items and characters of items that one pass over the documents searches for, on average.
ITEMS_AT_ONCE = 256
CHARS_AT_ONCE = 1 << 17
TILE_DOCS, TILE_TERMS = 512, 2_048
DIGIT_BITS = 22

# Upper case to lower case, all other ASCII but letters and digits to a space; other bytes stay.
_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return (text or b"").translate(_TO_TERMS).split()


@dataclass(frozen=True)
class Block:
    """Items searched together: how often each has each term of their vocabulary."""

    ids: list
    vocabulary: dict[bytes, int]
    uses: list[Counter]

    @classmethod
    def of(cls, rows: list) -> Block:
        split = [Counter(terms(r.text)) for r in rows]
        return cls([r.item_id for r in rows], {t: i for i, t in enumerate(sorted(set().union(*split)))}, split)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: number of terms, and which terms of the vocabulary it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, found, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                lengths.append(len(words))
                for word, n in Counter(words).items():
                    at = vocabulary.get(word)
                    if at is not None:
                        found.append(at)
                        counts.append(n)
                sizes.append(len(found))
            ends = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], names=["doc_id", "n", "term", "tf"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n long, term array<int>, tf array<long>")


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "df"])

    out = np.zeros(size, np.int64)
    for r in counted.select("term").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[r.term] = r.df
    return out


def weight_tiles(block: Block, df: np.ndarray, n_docs: int) -> list[list[np.ndarray]]:
    """For each tile of the vocabulary, the digits of the weights as matrices (terms x items), lowest first."""
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df]
    weights = np.zeros((-(-max(1, len(df)) // TILE_TERMS) * TILE_TERMS, len(block.ids)), np.int64)
    for item, uses in enumerate(block.uses):
        for term, n in uses.items():
            at = block.vocabulary[term]
            weights[at, item] = n * rarity[at]
    digits = max(1, -(-int(weights.max(initial=0)).bit_length() // DIGIT_BITS))
    return [[((tile >> (DIGIT_BITS * k)) & ((1 << DIGIT_BITS) - 1)).astype(np.float64) for k in range(digits)]
            for tile in np.split(weights, len(weights) // TILE_TERMS)]


def impacts(tf: np.ndarray, n: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What ``tf`` uses of a term in a document of ``n`` terms count, from 0 to below 10**6."""
    length = np.array([25 + 75 * int(x) * n_docs // n_terms for x in n], np.int64)
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


class Best:
    """The ``top`` best documents of each item among those seen: highest score, then smallest id."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item, doc, score = (np.concatenate(x) for x in (
            (self.item, item), (self.doc, docs[row]), (self.score, scores[row, item])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.top
        last = place == self.top - 1
        # A later document with the lowest score kept may still win by its smaller id.
        self.least[item[last]] = score[last]
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]


def _rank_block(counted: DataFrame, block: Block, top: int) -> DataFrame:
    """The best documents of each item of a block, by its place in the block: a few from each task."""
    totals = counted.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    tiles = weight_tiles(block, document_frequencies(counted, len(block.vocabulary)), totals.docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(block.ids), top)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                docs, n = part.column(0).to_numpy(zero_copy_only=False), part.column(1).to_numpy()
                row = np.repeat(np.arange(len(docs)), part.column(2).value_lengths().to_numpy())
                term, tf = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                impact = impacts(tf, n[row], totals.docs, totals.terms)
                scores = np.zeros((len(docs), len(block.ids)), np.int64)
                for k, digits in enumerate(tiles):
                    here = term // TILE_TERMS == k
                    dense = np.zeros((len(docs), TILE_TERMS))
                    dense[row[here], term[here] % TILE_TERMS] = impact[here]
                    for place, digit in enumerate(digits):
                        scores += (dense @ digit).astype(np.int64) << (DIGIT_BITS * place)
                best.add(docs, scores)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.score)],
                                         names=["item", "doc_id", "score"])

    return counted.where("doc_id is not null and size(term) > 0").mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Return the ``top`` best documents of each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns play no part. Ranks start at 1; equal scores go by the smaller
    ``doc_id``. Documents with a score of 0 are left out, so an item without
    known terms has no rows. Null and empty texts have no terms. Equal items
    are searched once; each row of ``docs`` is a document of its own. Rows
    without a ``doc_id`` count in the statistics but are not returned, since
    nothing names them. A very long text is one row like any other.
    """
    spark = docs.sparkSession
    asked = materialize(items.select("item_id", F.col("text").cast("binary").alias("text")).distinct(), "items")
    size = asked.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("chars")).first()
    n_blocks = max(1, -(-size.n // ITEMS_AT_ONCE), -(-size.chars // CHARS_AT_ONCE))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)))
    id_type = items.schema["item_id"].dataType.simpleString()
    found = []
    for number in range(n_blocks):
        block = Block.of(asked.where(F.col("block") == number).collect())
        if not block.vocabulary:
            continue
        counted = materialize(count_terms(docs, block.vocabulary), "term-counts")
        lists = _rank_block(counted, block, top)
        places = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {id_type}")
        best = first_rows(lists, "item", (F.desc("score"), F.asc("doc_id")), top, spread=("doc_id",))
        found.append(materialize(best.join(F.broadcast(places), "item"), "ranks"))
    if not found:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked.select("item_id", "rank", "doc_id", "score")
