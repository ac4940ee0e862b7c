"""Language of a text by error-correcting output codes.

Every language has a codeword of plus and minus bits. For each bit, a binary
classifier over letter n-grams tells the languages with a plus from those with
a minus; its weights are log-odds of n-gram shares, so fitting needs only
counts that Spark adds up. A text is given the language whose codeword is
nearest to the classifiers' answers. The distance weighs each bit by how often
its classifier was right on that language's own samples (loss-weighted
decoding), so one misled classifier is outvoted. Where the second nearest
codeword is almost as near, the answer is flagged as ambiguous.

The model is fitted on at most ``FIT_ROWS`` documents of each language, chosen
by a hash of their id, and is applied to whole texts of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeloom.llm.groups import first_rows
from storeloom.llm.texts import map_values

FIT_ROWS = 2_000
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
# A sample weighs no more than its first so many n-grams would, however long it is.
FULL_WEIGHT = 5_000
PRIOR = 50.0
AMBIGUOUS_BELOW = 0.3
UNKNOWN = "und"
# Letters turned into n-grams together; bounds memory for very long texts.
LETTERS_AT_ONCE = 1 << 20

_WORD = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket of letter n-grams occurs; None for a text without letters."""
    words = f" {' '.join(_WORD.findall((text or '').lower()))} "
    if not any(map(str.isalpha, words)):
        return None
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(words), LETTERS_AT_ONCE):
        part = words[start:start + LETTERS_AT_ONCE + max(ORDERS) - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        grams = chars
        for order in range(1, max(ORDERS) + 1):
            if order > 1:
                grams = grams[:-1] * _BASE + chars[order - 1:]
            if order in ORDERS:
                bucket = ((grams[:LETTERS_AT_ONCE] * _BASE) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
                counts += np.bincount(bucket, minlength=BUCKETS)
    return counts


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """One row of +1 and -1 for each of ``n`` languages.

    Up to five languages get every way to split them in two, which puts any
    two rows as far apart as can be. More get ten times log2(n) random even
    splits, the best of many draws by the distance of the nearest two rows.
    """
    if n <= 5:
        splits = np.arange(1, 2 ** max(0, n - 1))
        return np.where((splits >> np.arange(n)[:, None]) & 1, 1, -1).astype(np.int8)
    draw, best, widest = np.random.default_rng(seed), None, -1
    half = np.where(np.arange(n) < n // 2, 1, -1)
    for _ in range(100):
        code = np.stack([draw.permutation(half) for _ in range(10 * int(np.ceil(np.log2(n))))], 1)
        alike = code @ code.T
        distance = code.shape[1] - int((alike - np.diag(np.diag(alike)) - np.diag(np.full(n, code.shape[1]))).max())
        if distance > widest:
            best, widest = code, distance
    return best.astype(np.int8)


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, classifier weights, and each classifier's worth for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    worth: np.ndarray

    def answers(self, counts: np.ndarray) -> np.ndarray:
        """What each binary classifier says: positive for plus, negative for minus."""
        used = np.flatnonzero(counts)
        return (counts[used] @ self.weights[used]) / counts.sum() * self.scale

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language is almost as likely."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        loss = (self.worth * np.logaddexp(0, -2 * self.code * self.answers(counts))).sum(1)
        first, second = np.argsort(loss, kind="stable")[:2]
        score = float(1 - loss[first] / loss[second])
        return self.languages[first], score, score < AMBIGUOUS_BELOW


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the n-gram counts of a task's samples, one row for each language."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = ngram_counts(text.as_py())
            if counts is not None:
                total.setdefault(lang, np.zeros(BUCKETS))
                total[lang] += counts * min(1.0, FULL_WEIGHT / counts.sum())
    for lang, counts in total.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                                         names=["lang", "bucket", "n"])


def samples(docs: DataFrame, usable: Column, fit_rows: int) -> DataFrame:
    """At most ``fit_rows`` different texts of each language: ``lang, text``."""
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("lang").cast("string").alias("lang"))
    chosen = first_rows(known, "lang", (F.xxhash64("doc_id"), F.asc("doc_id")), fit_rows, spread=("doc_id",)).select(
        "doc_id", "lang").distinct()
    texts = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").join(chosen, ["doc_id", "lang"])
    # One text for each id, and each text once, so that copies teach no more than one.
    return texts.groupBy("doc_id", "lang").agg(F.min("text").alias("text")).select("lang", "text").distinct()


def fit(docs: DataFrame, usable: Column, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from the documents (``doc_id, text, lang``) for which ``usable`` holds.

    Rows without an id or a language, and texts without letters, teach
    nothing. A language is any value of ``lang`` that is left; without one,
    every prediction is ``und``. The driver holds one row of ``BUCKETS``
    counts for each language.
    """
    sample = samples(docs, usable, fit_rows).persist()
    try:
        counted = sample.mapInArrow(_count_by_language, "lang string, bucket long, n double")
        rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
        languages = sorted(set(rows.lang))
        code = codewords(len(languages))
        if len(languages) < 2:
            return LanguageModel(languages, code, np.zeros((BUCKETS, 0)), np.zeros(0), np.zeros(code.shape))
        counts = np.zeros((len(languages), BUCKETS))
        counts[np.searchsorted(languages, rows.lang), rows.bucket] = rows.n
        usual = (counts.sum(0) + 1) / (counts.sum() + BUCKETS)
        shares = (counts + PRIOR * usual) / (counts.sum(1, keepdims=True) + PRIOR)
        weights = np.stack([np.log(shares[bit > 0].mean(0)) - np.log(shares[bit < 0].mean(0)) for bit in code.T], 1)
        raw = LanguageModel(languages, code, weights, np.ones(code.shape[1]), np.ones(code.shape))
        return _weigh_bits(sample, raw)
    finally:
        sample.unpersist()


def _weigh_bits(sample: DataFrame, raw: LanguageModel) -> LanguageModel:
    """Measure each classifier on each language's samples: usual size of its answer, share of right ones."""
    def make():
        def answers(text: str | None):
            counts = ngram_counts(text)
            return (None if counts is None else raw.answers(counts).tolist(),)

        return answers

    answered = map_values(sample, ("lang",), F.col("text"), make, [T.StructField("answers", T.ArrayType(T.DoubleType()))])
    measured = answered.select("lang", F.posexplode("answers").alias("bit", "answer")).groupBy("lang", "bit").agg(
        F.avg(F.abs("answer")).alias("size"), F.avg((F.col("answer") > 0).cast("int")).alias("plus")).collect()
    size, plus = np.zeros(raw.code.shape), np.zeros(raw.code.shape)
    for r in measured:
        at = raw.languages.index(r.lang), r.bit
        size[at], plus[at] = r["size"], r.plus
    right = np.where(raw.code > 0, plus, 1 - plus) + 1e-3
    return LanguageModel(raw.languages, raw.code, raw.weights, 1 / (size.mean(0) + 1e-9), right / right.sum(1, keepdims=True))


def predict(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of each whole text.

    A text that is null or has no letter is ``und`` with a score of 0.
    Repeated rows each give a row, very long texts are read in pieces, and
    columns not in ``keep`` play no part.
    """
    return map_values(docs, keep, F.col(text), lambda: model.predict, [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("ambiguous", T.BooleanType())])
