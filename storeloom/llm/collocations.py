"""Phrases whose words belong together, from exact counts of all phrases.

Phrases of up to five words are counted within the pieces between punctuation
marks. Only those used at least ``MIN_USES`` times matter, and no phrase is used
more often than its parts. So single words are counted first, then neighbouring
pairs of frequent words, and last the phrases made of frequent pairs only. What
one count hands to the next is a bit table of bounded size: it may let a rare
phrase through, which the exact count then drops, but never holds one back.

The counts are laid out as two streams of cuts, one ordered by the part before
the cut and one by the part after it. Merge joins run along each stream and the
stream of counts in step and attach how often the parts are used. The same
streams tell how often a phrase is used with one more word on either side; as a
longer phrase is never used more often than what it contains, one more word is
enough to find the phrases that only ever occur inside longer ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.llm.groups import first_rows
from storeloom.llm.key_table import KeyTable
from storeloom.operators.materialize import materialize

MIN_USES = 100
LONGEST = 5
TOP = 2_000
NO_LANGUAGE = "und"
# Bytes of text counted together in a task.
BYTES_AT_ONCE = 1 << 24

# Upper case to lower case, marks that end a piece to line feeds, tabs to spaces.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of some texts of one language: numbers into ``distinct``, and whether the next one is in the same piece."""

    lang: str
    ids: np.ndarray
    joined: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, lang: str, data: bytes) -> Words:
        pieces = pc.split_pattern(pa.array([data], pa.large_binary()), b"\n").flatten()
        split = pc.split_pattern(pieces, b" ")
        words = split.flatten()
        piece = np.repeat(np.arange(len(pieces)), split.value_lengths().to_numpy())
        filled = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(filled).dictionary_encode()
        piece = piece[filled.to_numpy(zero_copy_only=False)]
        return cls(lang, coded.indices.to_numpy().astype(np.int64), np.append(piece[1:] == piece[:-1], False)[:len(piece)],
                   coded.dictionary)

    def keys(self) -> np.ndarray:
        """A 64-bit key for each distinct word, the same in every task."""
        return word_keys(self.lang, self.distinct.to_pylist())


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * _MIX + second) * _MIX
    return mixed ^ (mixed >> np.uint64(31))


def _parts(data: bytes) -> Iterator[bytes]:
    """Cut a long text between pieces."""
    start = 0
    while len(data) - start > BYTES_AT_ONCE:
        end = data.rfind(b"\n", start, start + BYTES_AT_ONCE)
        end = end if end > start else data.find(b"\n", start + BYTES_AT_ONCE)
        if end < 0:
            break
        yield data[start:end]
        start = end
    yield data[start:]


def count_words(docs: DataFrame, count: Callable[[Words], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``count`` over the words of all texts, many texts of one language at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in _parts((text.as_py() or b"").translate(_TO_WORDS)):
                    waiting.setdefault(lang, []).append(part)
                    size += len(part)
                    if size >= BYTES_AT_ONCE:
                        for name, parts in waiting.items():
                            yield from count(Words.of(name, b"\n".join(parts)))
                        waiting, size = {}, 0
        for name, parts in waiting.items():
            yield from count(Words.of(name, b"\n".join(parts)))

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, schema)


_COUNTS = "lang string, phrase binary, words int, n long"


def _counts(lang: str, phrases: pa.Array, words: int, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(n), pa.string()), phrases.cast(pa.binary()), pa.array(np.full(len(n), words, np.int32)), pa.array(n)],
        names=["lang", "phrase", "words", "n"])


def _single_words(words: Words) -> Iterator[pa.RecordBatch]:
    """Uses of each word, and of all words as a row without a phrase."""
    yield _counts(words.lang, words.distinct, 1, np.bincount(words.ids, minlength=len(words.distinct)))
    yield _counts(words.lang, pa.array([None], pa.binary()), 0, np.array([len(words.ids)]))


def _pairs(frequent: KeyTable) -> Callable[[Words], Iterator[pa.RecordBatch]]:
    """Uses of each pair of frequent words, by key."""
    def count(words: Words) -> Iterator[pa.RecordBatch]:
        keys = words.keys()
        known = frequent.has(keys)[words.ids]
        at = np.flatnonzero(words.joined[:-1] & known[:-1] & known[1:])
        pairs, n = np.unique(words.ids[at] * len(keys) + words.ids[at + 1], return_counts=True)
        made = pair_keys(keys[pairs // max(1, len(keys))], keys[pairs % max(1, len(keys))])
        yield pa.RecordBatch.from_arrays([pa.array(made.view(np.int64)), pa.array(n)], names=["key", "n"])

    return count


def _phrases(frequent: KeyTable) -> Callable[[Words], Iterator[pa.RecordBatch]]:
    """Uses of each phrase of two words or more in which all neighbours are frequent pairs."""
    def count(words: Words) -> Iterator[pa.RecordBatch]:
        keys, ids = words.keys(), words.ids
        linked = words.joined.copy()
        at = np.flatnonzero(linked)
        linked[at] = frequent.has(pair_keys(keys[ids[at]], keys[ids[at + 1]]))
        at = np.flatnonzero(linked)
        named, texts = ids[at], words.distinct.to_pylist()
        for length in range(2, LONGEST + 1):
            # ``named`` numbers the phrase of one word less that starts at each place.
            _, first, named, n = np.unique(named * len(keys) + ids[at + length - 1], return_index=True, return_inverse=True,
                                           return_counts=True)
            phrases = [b" ".join([texts[i] for i in ids[start:start + length]]) for start in at[first]]
            yield _counts(words.lang, pa.array(phrases, pa.binary()), length, n)
            longer = linked[at + length - 1]
            at, named = at[longer], named[longer]

    return count


def frequent_phrases(docs: DataFrame, min_uses: int = MIN_USES) -> DataFrame:
    """Exact uses of every phrase of one to five words used at least ``min_uses`` times in its language.

    Returns ``lang, phrase, words, n``, and for each language a row without a
    phrase that counts all its words.
    """
    def total(counted: DataFrame, *by: str) -> DataFrame:
        return counted.groupBy(*by).agg(F.sum("n").alias("n")).where((F.col("n") >= min_uses) | F.col(by[-1]).isNull())

    by = ("lang", "words", "phrase")
    words = materialize(total(count_words(docs, _single_words, _COUNTS), *by), "word-counts")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_keys(lang, [word]) for lang, word in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], names=["key"])

    frequent = KeyTable.of(words.where("phrase is not null").select("lang", "phrase").mapInArrow(keys, "key long"))
    pairs = materialize(total(count_words(docs, _pairs(frequent), "key long, n long"), "key").select("key"), "frequent-pairs")
    longer = total(count_words(docs, _phrases(KeyTable.of(pairs)), _COUNTS), *by)
    return materialize(words.unionByName(longer).withColumn("phrase", F.col("phrase").cast("string")), "phrase-counts")


def association(both: Column, first: Column, second: Column, words: Column) -> Column:
    """floor(1000 * both * words / (first * second)), exact beyond 64 bits."""
    wide = [c.cast("decimal(19,0)") for c in (both * 1000, words, first, second)]
    return F.call_function("div", wide[0] * wide[1], wide[2] * wide[3])


def collocations(docs: DataFrame, top: int = TOP, min_uses: int = MIN_USES) -> DataFrame:
    """Return the ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang, text``; other columns play no part. A phrase of two
    to five words with ``a`` uses is scored at its weakest cut: how much more
    often its parts (``l`` and ``r`` uses) meet than by chance among the
    language's ``n`` words, times 1,000. Phrases that only occur inside a
    longer one are left out. Equal scores go by ``a``, then by the phrase.
    Repeated rows count as often as they occur, a null text has no words, and
    a null language is ``und``. A text is cut between pieces where it is very
    long, which changes no count.
    """
    counts = frequent_phrases(docs, min_uses)
    parts = counts.where("phrase is not null")
    cut, words = F.col("cut"), F.col("words")
    cuts = parts.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), words - 1)).alias("cut"),
    ).withColumn("before", F.expr("substring_index(phrase, ' ', cut)")).withColumn("after", F.expr("substring_index(phrase, ' ', cut - words)"))
    by_start = parts.select("lang", F.col("phrase").alias("before"), F.col("n").alias("l"))
    by_end = parts.select("lang", F.col("phrase").alias("after"), F.col("n").alias("r"))
    sizes = counts.where("phrase is null").select("lang", F.col("n").alias("size"))
    # Sizes come first: if the last join were on the language, Spark would leave each language in one task.
    scored = cuts.join(sizes, "lang").join(by_start.hint("merge"), ["lang", "before"]).join(by_end.hint("merge"), ["lang", "after"])
    weakest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(association(F.col("a"), F.col("l"), F.col("r"), F.col("size")).alias("score"), "cut", "l", "r", "size")).alias("w"))
    one_more = cuts.where(cut == words - 1).select("lang", F.col("before").alias("phrase"), "a").unionAll(
        cuts.where("cut = 1").select("lang", "after", "a")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = (
        weakest.join(one_more, ["lang", "phrase"], "left").where("longer is null or longer < a")
        .select("lang", "phrase", "a", "w.l", "w.r", F.col("w.size").alias("n"), "w.score")
    )
    return first_rows(kept, "lang", (F.desc("score"), F.desc("a"), F.asc("phrase")), top, spread=("phrase",)).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
