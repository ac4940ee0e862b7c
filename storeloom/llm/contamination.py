"""Benchmark passages in training texts, found over a positional inverted index.

A test item is searched for as windows of consecutive words. The index holds
postings, a term with a text and a position, for the rarest terms of every
window; how rare a term is comes from a count over all texts. A window's two
lists are shifted by the terms' places in the window and intersected, and the
words stored around the rarest term settle whether the whole phrase stands
there. Windows whose two terms stand nearly at their distance are proximity
matches.

Up to a stated number of windows, their table is sent whole to every task.
Beyond it, terms with their positions are shuffled on the term, and each text
that holds one of the terms sought is fetched once for the words around it.
All work is done by built-in functions. A text is held as one array of words,
so very long ones need memory in proportion to their length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.operators.materialize import materialize

WINDOW_WORDS = 13
SLOP = 3
# Windows that are sent whole to every task at most, with their terms; about half a kilobyte each.
SENT_WINDOWS = 50_000

# Everything in ASCII that is neither a letter nor a digit separates words.
_BREAKS = r"[\x00-/:-@\[-`{-\x7f]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _pieces(text: Column) -> Column:
    """Words in their own case; the first and the last entry may be empty."""
    return F.split(F.coalesce(text, F.lit("")), _BREAKS)


def _plain(word: Column) -> Column:
    """The word with A-Z in lower case and all else unchanged."""
    return F.translate(word, _UPPER, _LOWER)


def count_words(text: Column) -> Column:
    pieces = _pieces(text)
    return F.aggregate(F.array(pieces), F.lit(0).cast("long"), lambda _, p: (
        F.size(p) - (p[0] == "").cast("int") - ((F.size(p) > 1) & (F.element_at(p, -1) == "")).cast("int")).cast("long"))


def test_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``window_id, words, items``.

    An item of fewer words than a window is one window; one without words
    has none. Items without an ``item_id`` have windows like any other, but
    are not named in ``items``.
    """
    words = F.transform(F.array_remove(_pieces(F.col("text")), ""), _plain)
    items = benchmark.select("item_id", words.alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (width - 1)))
    return (
        items.select("item_id", "w", F.explode(starts).alias("s")).select("item_id", F.slice("w", F.col("s"), width).alias("words"))
        .groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select(F.xxhash64("words").alias("window_id"), "words", "items")
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Windows, each with its two rarest terms and their places, and the postings of those terms.

    Postings of the rarest terms hold ``reach`` words on either side.
    """

    windows: DataFrame
    postings: DataFrame
    reach: int


def _words_around(docs: DataFrame, places: DataFrame, around: Column) -> DataFrame:
    """Add the words around each of ``places``; every text is moved once, however many places it has."""
    found = places.groupBy("text_key").agg(F.collect_set(F.struct("term", "position", "rare", "second")).alias("found"))
    texts = docs.dropDuplicates(["text_key"]).join(found, "text_key").select("text_key", _pieces(F.col("text")).alias("pieces"), "found")
    return texts.select("text_key", "pieces", F.inline("found")).select("term", "text_key", "position", "second", around)


def build_index(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = SLOP,
                sent_windows: int = SENT_WINDOWS) -> PhraseIndex:
    """Index all ``docs`` (``text_key, text``) for the windows of ``benchmark`` (``item_id, text``).

    Proximity matches can be asked for up to ``slop``. The result is the same
    whether or not the windows are few enough to be sent to every task.
    """
    reach = width - 1 + slop
    windows = materialize(test_windows(benchmark, width), "test-windows")
    few = windows.limit(sent_windows + 1).count() <= sent_windows
    send = F.broadcast if few else (lambda table: table)
    # Full lower case only brings together more than is needed; the phrase check is exact.
    terms = windows.select("window_id", F.posexplode("words").alias("place", "word")).select(
        "window_id", "place", F.lower("word").alias("term"))
    vocabulary = terms.select("term").distinct()
    tokens = docs.select(F.explode(_pieces(F.col("text"))).alias("word")).select(F.lower("word").alias("term"))
    if few:
        tokens = tokens.join(send(vocabulary), "term")
    uses = tokens.groupBy("term").agg(F.count("*").alias("uses"))
    # A window of one word is looked up by that word twice.
    by_use = F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "term", "place")))
    rarest = terms.join(uses, "term", "left").groupBy("window_id").agg(by_use.alias("t")).select(
        "window_id", F.col("t")[0].alias("rare"), F.coalesce(F.get("t", F.lit(1)), F.col("t")[0]).alias("other"))
    windows = materialize(windows.join(rarest, "window_id"), "test-lookups")
    wanted = (
        windows.select(F.col("rare.term").alias("term"), F.lit(True).alias("rare"), F.lit(False).alias("second"))
        .unionAll(windows.select("other.term", F.lit(False), F.lit(True)))
        .groupBy("term").agg(F.max("rare").alias("rare"), F.max("second").alias("second"))
    )
    around = F.when(F.col("rare"), F.slice("pieces", F.greatest(F.lit(1), F.col("position") + 1 - reach), F.least(
        F.lit(2 * reach + 1), F.col("position") + 1 + reach))).alias("around")
    pieces = docs.select("text_key", _pieces(F.col("text")).alias("pieces"))
    term = F.lower("word").alias("term")
    if few:
        places = pieces.select("text_key", "pieces", F.posexplode("pieces").alias("position", "word")).select("*", term)
        postings = places.join(send(wanted), "term").select("term", "text_key", "position", "second", around)
    else:
        places = pieces.select("text_key", F.posexplode("pieces").alias("position", "word")).select("text_key", "position", term)
        postings = _words_around(docs, places.join(wanted, "term"), around)
    return PhraseIndex(send(windows), materialize(postings, "postings"), reach)


def _candidates(index: PhraseIndex) -> DataFrame:
    """Where each window would start by its rarest term; ``shift`` is that start's index in ``around``."""
    shift = F.col("place") - F.greatest(F.lit(0), F.col("place") - index.reach) - F.col("rare.place")
    return (
        index.postings.where("around is not null").withColumnRenamed("position", "place")
        .join(index.windows, F.col("term") == F.col("rare.term"))
        .select("text_key", (F.col("place") - F.col("rare.place")).alias("start"), shift.alias("shift"), "around", "words",
                "items", "other")
    )


def exact_matches(index: PhraseIndex) -> DataFrame:
    """Places where a whole window stands: ``text_key, start, end, items``.

    The lists of the two rarest terms are intersected after shifting both to
    the window's start.
    """
    second = index.postings.where("second").select(F.col("term").alias("t"), F.col("text_key").alias("k"), F.col("position").alias("p"))
    phrase = F.transform(F.slice("around", F.greatest(F.lit(1), F.col("shift") + 1), F.size("words")), _plain)
    return (
        _candidates(index).where((F.col("shift") >= 0) & (phrase == F.col("words")))
        .join(second, (F.col("other.term") == F.col("t")) & (F.col("text_key") == F.col("k"))
              & (F.col("start") + F.col("other.place") == F.col("p")), "left_semi")
        .select("text_key", "start", (F.col("start") + F.size("words")).alias("end"), "items")
    )


def near_matches(index: PhraseIndex, slop: int = SLOP) -> DataFrame:
    """Texts in which a window's two rarest terms stand within ``slop`` words of their distance: ``text_key, items``."""
    expected = F.col("shift") + F.col("other.place") + 1
    first = F.greatest(F.lit(1), expected - slop)
    nearby = F.slice("around", first, F.greatest(F.lit(0), expected + slop + 1 - first))
    return _candidates(index).where(F.exists(nearby, lambda w: F.lower(w) == F.col("other.term"))).select("text_key", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                  sent_windows: int = SENT_WINDOWS) -> DataFrame:
    """Return ``doc_id, text_key, n_words, n_hit, items, near_items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any window of the benchmark, ``items``
    are the sorted ids of the items with such windows, ``near_items`` those
    found by proximity. A null text has no words. Equal rows get equal
    results, also when an id is repeated with another text; other columns
    play no part. An empty benchmark leaves every text clean.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("text_key"), "doc_id", "text")
    index = build_index(texts, benchmark, width, sent_windows=sent_windows)
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct((done.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, done.end))).alias("n"),
                                 F.greatest(s.end, done.end).alias("end")), lambda done: done.n)
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    hits = exact_matches(index).groupBy("text_key").agg(covered.cast("long").alias("n_hit"), items.alias("items"))
    close = near_matches(index).groupBy("text_key").agg(items.alias("near_items"))
    none = F.array().cast("array<string>")
    return (
        texts.select("doc_id", "text_key", count_words(F.col("text")).alias("n_words"))
        .join(hits, "text_key", "left").join(close, "text_key", "left")
        .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
    )


def is_contaminated() -> Column:
    """A text is contaminated when benchmark windows cover at least a twentieth of its words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that are not contaminated, with all their columns."""
    gone = contamination(docs, benchmark).where(is_contaminated()).select("text_key").distinct()
    named = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("text_key"))
    return named.join(gone, "text_key", "left_anti").select("row.*")
