"""Document quality by pairwise ranking.

A Bradley-Terry model gives each document a worth whose difference between
two documents is the log-odds that the first is the better one. The worth is
linear in features of the text alone; its weights minimize the logistic loss
on feature differences over all pairs of a good and a poor document. The cut
between good and poor is the quantile of training worths at the share of poor
documents.

All labelled documents take part. Their pairs are never listed: a document's
part in the loss depends only on how the worths of the other class are spread,
and a histogram tells that. Each step of the fit sums over the documents in
parallel; only sums of fixed size reach the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeloom.llm.texts import map_values
from storeloom.operators.materialize import materialize

# The histogram of worths: so many bins of this width around zero; the outermost take what lies beyond.
BINS, BIN_WIDTH = 1024, 1 / 16
# Sums are added up as multiples of this, so their order makes no difference.
UNIT = 2.0**-24

_LOWER, _UPPER, _DIGIT = slice(97, 123), slice(65, 91), slice(48, 58)
_MARKS = [ord(c) for c in "#$%&*<>@[]^_{}~\\="]


def features(text: str) -> list[float]:
    """Measures of one text: make-up of its characters, and how its words and lines repeat."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n = max(1, len(words))
    letters = max(1, int(counts[_LOWER].sum() + counts[_UPPER].sum() + counts[195]))
    lines = [line for line in data.split(b"\n") if line.strip()]
    shares = [
        counts[_UPPER].sum() / letters,
        min(1.0, counts[_MARKS].sum() / n),
        min(1.0, counts[ord("!")] / n),
        min(1.0, counts[ord("|")] / n),
        min(1.0, counts[_DIGIT].sum() / n),
        min(1.0, counts[ord(".")] / n),
        min(1.0, counts[ord(",")] / n),
        sum(map(operator.eq, words, words[1:])) / n,
        1 - len(set(zip(words, words[1:]))) / max(1, len(words) - 1) if len(words) > 1 else 0.0,
        1 - len(set(lines)) / max(1, len(lines)),
    ]
    # The root makes a small share of junk inside a long good text stand out.
    return [*shares, *(max(0.0, s) ** 0.5 for s in shares), len(set(words)) / n, len(data) / n / 10,
            float(np.log1p(len(words))), float(len(words) < 20)]


N_FEATURES = len(features(""))


@dataclass(frozen=True)
class RankingModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def worth(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights

    def score(self, text: str) -> float:
        """Chance, from 0 to 1, that the text beats one at the cut between good and poor."""
        z = float(self.worth(np.array(features(text)))) - self.cut
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _total(rows: DataFrame, size: int, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all ``rows`` (``good, x``) of what ``sums`` makes of a batch of them: ``size`` numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy().reshape(-1, N_FEATURES)
                total += sums(batch.column(0).to_numpy(zero_copy_only=False), x)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.rint(total[at] / UNIT).astype(np.int64))], names=["at", "value"])

    found = rows.select("good", "x").mapInArrow(run, "at long, value long").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[found["at"].to_numpy()] = found["value"].to_numpy() * UNIT
    return out


def _newton_step(rows: DataFrame, model: RankingModel, l2: float) -> np.ndarray:
    """The change of weights that lowers the mean loss over all pairs of a good and a poor row."""
    def place(good: np.ndarray, x: np.ndarray) -> np.ndarray:
        bins = np.clip(np.floor(model.worth(x) / BIN_WIDTH).astype(np.int64) + BINS // 2, 0, BINS - 1)
        return np.where(good, bins, bins + BINS)

    def spread(good: np.ndarray, x: np.ndarray) -> np.ndarray:
        out = np.zeros((2 * BINS, 1 + N_FEATURES))
        np.add.at(out, place(good, x), np.c_[np.ones(len(x)), (x - model.mean) / model.scale])
        return out.ravel()

    found = _total(rows, 2 * BINS * (1 + N_FEATURES), spread).reshape(2, BINS, -1)
    # Shares of each class in every bin, and sums of their features in the same measure.
    (good, good_x), (poor, poor_x) = ((c[:, 0] / c[:, 0].sum(), c[:, 1:] / c[:, 0].sum()) for c in found)
    worth = np.arange(BINS) * BIN_WIDTH
    p = 1 / (1 + np.exp(worth[:, None] - worth[None, :]))  # chance that the poor one of a pair wins
    v = p * (1 - p)
    gradient = poor_x.T @ (good @ p) - good_x.T @ (p @ poor) + l2 * model.weights
    curve = np.r_[v @ poor, good @ v]

    def bend(good: np.ndarray, x: np.ndarray) -> np.ndarray:
        z = (x - model.mean) / model.scale
        weighted = z * curve[place(good, x)][:, None]
        return np.r_[(weighted[good].T @ z[good]).ravel(), (weighted[~good].T @ z[~good]).ravel()]

    own = _total(rows, 2 * N_FEATURES**2, bend).reshape(2, N_FEATURES, N_FEATURES)
    cross = good_x.T @ v @ poor_x
    hessian = own[0] / found[0, :, 0].sum() + own[1] / found[1, :, 0].sum() - cross - cross.T + l2 * np.eye(N_FEATURES)
    return -np.linalg.solve(hessian, gradient)


def fit_pairs(rows: DataFrame, l2: float = 1e-3) -> RankingModel:
    """Fit the ranking on all ``rows`` (``good, x``), of which the good ones are preferred.

    With one class only, every text is at the cut and scores 0.5.
    """
    x = [F.col("x")[i] for i in range(N_FEATURES)]
    n_good, n_poor, *moments = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, x), *map(F.stddev_pop, x)).first()
    if not n_good or not n_poor:
        return RankingModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    mean, scale = np.round(np.array(moments).reshape(2, -1), 9)
    model = RankingModel(mean, scale + 1e-6, np.zeros(N_FEATURES), 0.0)
    for _ in range(25):
        step = _newton_step(rows, model, l2)
        model = replace(model, weights=model.weights + step)
        if np.abs(step).max() < 1e-3:
            break
    worths = map_values(rows, (), F.col("x"), lambda: lambda x: (float(model.worth(np.array(x))),), [T.StructField("worth", T.DoubleType())])
    n = n_good + n_poor
    around = worths.agg(F.percentile_approx("worth", [(n_poor - 0.5) / n, (n_poor + 0.5) / n], 1_000_000)).first()[0]
    return replace(model, cut=sum(around) / 2)


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> RankingModel:
    """Learn from all labelled documents for which ``usable``, a condition on ``doc_id``, holds.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality`` (1 good,
    0 poor). Rows without an id or a label are left out. A document labelled
    more than once counts once for each label.
    """
    known = labels.select("doc_id", (F.col("quality").cast("int") == 1).alias("good"), F.col("quality").cast("int").alias("quality")).where(
        F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & usable).distinct()
    # Measured before the join, which then moves a few numbers instead of texts.
    measured = map_values(docs.select("doc_id", "text").where(usable), ("doc_id",), F.col("text"), lambda: lambda t: (features(t or ""),),
                          [T.StructField("x", T.ArrayType(T.DoubleType()))])
    return fit_pairs(materialize(measured.join(known, "doc_id").select("good", "x"), "measured-texts"))


def score(docs: DataFrame, model: RankingModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Return the ``keep`` columns and ``score`` (0 to 1, higher is better) of each whole text.

    A null text counts as empty and is scored like one. Repeated rows each
    give a row; columns not in ``keep`` play no part.
    """
    return map_values(docs, keep, F.col(text), lambda: lambda t: (model.score(t or ""),),
                      [T.StructField("score", T.DoubleType())])
