"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once. The ledger holds a document's measurements and
a number in which bit i is set when rule i fails. A policy is a versioned set
of rules; applying it is one bitwise AND, so policies can be changed and
compared without reading a text again.

All measurements are built-in column functions over the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.llm.texts import SPACE

SYMBOLS = "[#*$%&|<>]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that stand in a three-word window found twice or more."""
    def hashed(ws: Column) -> Column:
        places = F.when(F.size(ws) >= 3, F.sequence(F.lit(0), F.size(ws) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(
            F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)).alias("h"), i.alias("i")))

    def repeated(windows: Column) -> Column:
        # Equal windows are neighbours once sorted.
        same = lambda w, other: F.coalesce(w.h == F.get(windows, other).h, F.lit(False))
        return F.transform(F.filter(windows, lambda w, k: same(w, k - 1) | same(w, k + 1)), lambda w: w.i)

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda done, s: F.struct((done.n + s + 3 - F.greatest(s, done.end)).alias("n"), (s + 3).alias("end")),
            lambda done: done.n)

    return covered(F.array_sort(bind(F.sort_array(bind(words, hashed)), repeated)))


def measurements(text: Column) -> dict[str, Column]:
    """What the rules look at, by name; all are whole numbers."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_marks": F.regexp_count(text, F.lit("[!?]")),
        "n_lines": F.size(lines),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
    }


# Rules in the order of their bits; new ones go to the end. Each condition holds for a document that fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "4 * n_symbols > n_words",
    "many_marks": "4 * n_marks > n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, name in enumerate(RULES) if name in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(RULES))


def ledger(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Return the ``keep`` columns, ``measured`` (a struct of counts) and ``failures`` (a bit for each rule).

    A null text counts as empty: it has no words and fails ``few_words``.
    Repeated rows each give a row. Columns not in ``keep`` play no part.
    """
    columns = measurements(F.col(text))
    measured = docs.select(*keep, F.struct(*(c.cast("long").alias(name) for name, c in columns.items())).alias("measured"))
    bits = [F.expr(f"IF({condition}, {1 << i}L, 0L)") for i, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    # The names in the conditions are the fields of the struct, not columns of the documents.
    flat = measured.select(F.struct(*keep).alias("kept"), "measured", "measured.*")
    return flat.select("kept", "measured", failures.alias("failures")).select("kept.*", "measured", "failures")


def rejected(policy: Policy, failures: str | Column = "failures") -> Column:
    """True for a document that the policy rejects."""
    return (F.col(failures) if isinstance(failures, str) else failures).bitwiseAND(F.lit(policy.mask)) != 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that only it rejects.

    ``entries`` is a ledger. An empty ledger gives zeros.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    bit = {name: F.lit(1 << i) for i, name in enumerate(RULES) if name in policy.rules}
    counts = [F.struct(F.lit(name).alias("rule"), F.count_if(failed.bitwiseAND(b) != 0).alias("failed"),
                       F.count_if(failed == b).alias("only_this")) for name, b in bit.items()]
    return entries.agg(F.array(*counts).alias("c")).select(F.explode("c").alias("c")).select("c.*")


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows of ``docs`` that the policy does not reject, with all their columns."""
    entries = ledger(docs.select(F.struct("*").alias("row"), "text"), keep=("row",))
    return entries.where(~rejected(policy)).select("row.*")
