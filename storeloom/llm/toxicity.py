"""Toxic passages as maximum-scoring segments of word log-odds.

Every word has a log-odds weight: how much more often it is used in toxic
documents than in others, with a Dirichlet prior that holds rare words near
zero. Words without evidence cost a constant, so a passage scores high only
where telling words stand close together. One linear scan finds all maximal
scoring passages of a text. Their scores are turned into expected numbers of
equally high passages in harmless text of the same length (extreme-value
statistics of maximal segments), and a logistic curve maps the strongest
passage's significance to a score from 0 to 1.

Uses of a word are counted once for each pair of neighbours, so thousands of
copies of one toxic document teach no more than one. The model is fitted on
at most ``FIT_ROWS`` labelled documents of each class and applied to all.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeloom.llm.texts import map_values

FIT_ROWS = 3_000
# Words are also judged by their first letters, which many forms of one word share.
STEMS = (4, 6)
PRIOR_SHARE = 0.01
MIN_Z = 4.0
MIN_ODDS = 1.0
# Passages expected less often than this in harmless text of the same length are reported.
MAX_EXPECTED = 0.01

_WORD = re.compile(r"[^\W\d_]+")


def keys(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings, marked with a star."""
    return (word, *(word[:n] + "*" for n in STEMS if len(word) > n))


def maximal_segments(scored: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, in linear time.

    ``scored`` lists the positions with a positive score, in order; every
    other position scores ``-drift``. Returns (first, last, score).
    """
    # Each segment: first, last, sum before it, sum with it, place of the nearest earlier one with a smaller sum before it.
    stack: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for position, weight in scored:
        total -= drift * (position - at)
        first, low, high = position, total, total + weight
        total, at = high, position + 1
        k = len(stack) - 1
        while True:
            # Segments passed over here lie above a smaller sum, so nothing looks at them again.
            while k >= 0 and stack[k][2] >= low:
                k = stack[k][4]
            if k < 0 or stack[k][3] >= high:
                break
            first, _, low, _, below = stack[k]
            del stack[k:]
            k = below
        stack.append((first, position, low, high, k))
    return [(a, b, high - low) for a, b, low, high, _ in stack]


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, extreme-value decay and the logistic curve of the final score."""

    weights: dict[str, float]
    drift: float
    decay: float
    slope: float
    offset: float

    @cached_property
    def beginnings(self) -> frozenset[str]:
        """First three letters of all telling words, to pass over the others quickly."""
        return frozenset(k.rstrip("*")[:3] for k in self.weights)

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and maximal segments over word positions."""
        words = list(map(str.lower, _WORD.findall(text)))
        weights, telling = self.weights, self.beginnings
        scored = [(i, max(weights.get(k, 0.0) for k in keys(w))) for i, w in enumerate(words) if w[:3] in telling]
        return len(words), maximal_segments([x for x in scored if x[1] > 0], self.drift)

    def significance(self, score: float, n_words: int) -> float:
        """Minus the log of the number of such passages expected by chance."""
        return self.decay * score - math.log(n_words + 1)

    def judge(self, text: str) -> tuple[float, list[dict]]:
        n, segments = self.passages(text)
        best = max((self.significance(s, n) for _, _, s in segments), default=-math.log(n + 1))
        z = max(-30.0, min(30.0, self.slope * best + self.offset))
        strong = [x for x in segments if self.significance(x[2], n) >= -math.log(MAX_EXPECTED)]
        found = []
        if strong:
            spans = [m.span() for m in _WORD.finditer(text)]
            found = [{"start": spans[a][0], "end": spans[b][1], "score": s} for a, b, s in strong]
        return 1 / (1 + math.exp(-z)), found


def word_uses(sample: DataFrame) -> DataFrame:
    """Count each key's uses with different neighbours, in toxic and in other documents."""
    def make():
        def uses(text: str | None):
            words = ["", *map(str.lower, _WORD.findall(text or "")), ""]
            return (list({(k, hash_pair(a, b)) for a, w, b in zip(words, words[1:], words[2:]) for k in keys(w)}),)

        return uses

    use = T.StructType([T.StructField("key", T.StringType()), T.StructField("near", T.LongType())])

    def as_structs():
        uses = make()
        return lambda text: ([{"key": k, "near": near} for k, near in uses(text)[0]],)

    used = map_values(sample, ("toxic",), F.col("text"), as_structs, [T.StructField("used", T.ArrayType(use))])
    return (
        used.select("toxic", F.explode("used").alias("u")).select("toxic", "u.key", "u.near").distinct()
        .groupBy("key").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other"))
    )


def hash_pair(a: str, b: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(f"{a} {b}") >> 1


def fit(docs: DataFrame, labels: DataFrame, usable: Column, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from labelled documents for which ``usable`` holds.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic`` (1 or 0).
    Rows without an id or a label are left out. If either class is missing,
    every text scores 0.
    """
    known = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & usable).distinct()
    )
    order = (F.xxhash64("doc_id"), "doc_id")
    chosen = known.where("toxic = 1").orderBy(*order).limit(fit_rows).unionAll(
        known.where("toxic = 0").orderBy(*order).limit(fit_rows))
    # At most 2 * fit_rows rows: of several texts under one id, one is taken.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    counts = word_uses(sample)
    totals = counts.where(~F.col("key").endswith("*")).agg(F.sum("toxic"), F.sum("other")).first()
    n_toxic, n_other = totals[0] or 0, totals[1] or 0
    if not n_toxic or not n_other:
        return ToxicityModel({}, 0.0, 1.0, 0.0, -30.0)
    share = PRIOR_SHARE * (F.col("toxic") + F.col("other"))
    size = PRIOR_SHARE * (n_toxic + n_other)
    in_toxic, in_other = F.col("toxic") + share, F.col("other") + share
    odds = F.log(in_toxic / (n_toxic + size - in_toxic)) - F.log(in_other / (n_other + size - in_other))
    telling = (
        counts.select("key", "toxic", "other", odds.alias("odds"), (odds / F.sqrt(1 / in_toxic + 1 / in_other)).alias("z"))
        .where((F.col("z") > MIN_Z) & (F.col("odds") > MIN_ODDS))
        .orderBy(F.desc("z"), "key").collect()  # no more keys than the sample has
    )
    # Words and stems overlap; counting each use under its shortest telling key counts it once.
    chosen_keys = {r.key for r in telling}
    shortest = [r for r in telling if not any(k != r.key and k in chosen_keys for k in covering(r.key))]
    in_toxic_share = min(0.5, sum(r.toxic for r in shortest) / n_toxic)
    chances = [(r.odds, (r.other + PRIOR_SHARE * (r.toxic + r.other)) / (n_other + PRIOR_SHARE * (n_toxic + n_other)))
               for r in shortest]
    drift = max(1e-4, math.log((1 - min(0.4, sum(p for _, p in chances))) / (1 - in_toxic_share)))
    start = ToxicityModel({r.key: r.odds for r in telling}, drift, decay_rate(chances, drift), 1.0, 0.0)
    found = map_values(sample, ("toxic",), F.col("text"), lambda: lambda t: (strongest(start, t or ""),),
                       [T.StructField("best", T.DoubleType())]).collect()
    slope, offset = fit_curve(np.array([r.best for r in found]), np.array([r.toxic for r in found]))
    return replace(start, slope=slope, offset=offset)


def strongest(model: ToxicityModel, text: str) -> float:
    n, segments = model.passages(text)
    return max((model.significance(s, n) for _, _, s in segments), default=-math.log(n + 1))


def covering(key: str) -> list[str]:
    """Shorter keys that every word with this key has too."""
    word = key.rstrip("*")
    return [word[:n] + "*" for n in STEMS if len(word) > n]


def decay_rate(chances: list[tuple[float, float]], drift: float) -> float:
    """The positive root of E[exp(rate * score)] = 1 for a word of harmless text.

    ``chances`` holds the score and the probability of each telling key.
    """
    rest = 1 - sum(p for _, p in chances)
    low, high = 1e-3, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = rest * math.exp(-rate * drift) + sum(p * math.exp(min(600.0, rate * w)) for w, p in chances)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def fit_curve(z: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve from significance to the chance that a document is toxic, classes weighted alike."""
    weight = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    x, beta = np.stack([z, np.ones_like(z)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (p - toxic)) + 1e-4 * beta
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(hessian, gradient), -5, 5)
    return float(beta[0]), float(beta[1])


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Return the ``keep`` columns, ``score`` (0 to 1) and ``passages`` of each whole text.

    Passages are code-point offsets with their scores. A null text counts as
    empty, has no passages and is scored like an empty one. Repeated rows
    each give a row; columns not in ``keep`` play no part. Time grows in
    proportion to a text's length, however many telling words it has.
    """
    passage = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                            T.StructField("score", T.DoubleType())])
    return map_values(docs, keep, F.col(text), lambda: lambda t: model.judge(t or ""),
                      [T.StructField("score", T.DoubleType()), T.StructField("passages", T.ArrayType(passage))])
