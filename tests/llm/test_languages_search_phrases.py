"""Languages, ranked search and phrases against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeloom.llm import collocations, language, queries, ranked_search

SCHEMA = "doc_id long, text string, lang string, score string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [(i, "".join(rng.choice(["ab", "Cd", "é", "x1", "ef-g", "\x00"]) + rng.choice([" ", "\t ", ", ", "\n", " "])
                        for _ in range(rng.randint(1, 90))), rng.choice(["aa", "bb", None]), "x") for i in range(60)]
    return made + [(100, None, "aa", "x"), (101, "", "bb", None), (102, " ,;\n", None, "x"), (103, "ab Cd " * 30_000, "aa", "x"),
                   (5, made[5][1], made[5][2], "x"), (5, "another text", "aa", "x"), (None, "ab x1", "aa", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_phrases(rows, least, top):
    uses, sizes = {}, Counter()
    for _, text, lang, _ in rows:
        counts = uses.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            sizes[lang or "und"] += len(words)
            for k in range(1, 6):
                counts.update(words[i:i + k] for i in range(len(words) - k + 1))
    out = []
    for lang, counts in uses.items():
        known = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= counts[p[i:j]]}
        found = []
        for p in known.keys() - inside:
            score, k = min((1000 * known[p] * sizes[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -known[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("bytes_at_once", [collocations.BYTES_AT_ONCE, 5_000])
def test_phrases_equal_brute_force(monkeypatch, docs, rows, nothing, bytes_at_once):
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", bytes_at_once)
    got = sorted(map(tuple, collocations.collocations(docs, top=40, min_uses=5).collect()))
    assert got == brute_phrases(rows, 5, 40)
    assert collocations.collocations(nothing).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 10)
    assert list(collocations._parts(b"one\ntwo\nthree four five\nsix")) == [b"one\ntwo", b"\nthree four five", b"\nsix"]


def test_association_is_exact_beyond_64_bits(spark):
    a, n, l, r = 9_007_199_254_740, 9_223_372_036_854_775_806, 9_007_199_254_741, 9_223_372_036_854_775
    row = spark.createDataFrame([(a, l, r, n)], "a long, l long, r long, n long")
    assert row.select(collocations.association(*map(F.col, "alrn"))).first()[0] == 1000 * a * n // (l * r)


def brute_search(rows, items, top):
    words = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    split = [(r[0], words(r[1])) for r in rows]
    n_docs, n_terms = sum(bool(c) for _, c in split), sum(sum(c.values()) for _, c in split)
    df, out = Counter(w for _, c in split for w in c), []
    for item, text in set(items):
        found, asked = [], words(text)
        for doc, counts in split:
            m = 25 + 75 * sum(counts.values()) * n_docs // n_terms
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                        for w, k in asked.items() if counts[w])
            if score and doc is not None:
                found.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("items_at_once,tile_terms,tile_docs", [(256, 2_048, 512), (2, 2, 3)])
def test_search_equals_brute_force(spark, monkeypatch, docs, rows, nothing, items_at_once, tile_terms, tile_docs):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", items_at_once)
    monkeypatch.setattr(ranked_search, "TILE_TERMS", tile_terms)
    monkeypatch.setattr(ranked_search, "TILE_DOCS", tile_docs)
    items = [(1, "é AB unknown"), (2, None), (3, "g"), (4, "x1 x1 another"), (4, "x1 x1 another"), (5, "text " * 900_000), (6, "-")]
    asked = spark.createDataFrame(items, "item_id int, text string").withColumn("rank", F.lit("x"))
    assert sorted(map(tuple, ranked_search.search(docs, asked, 7).collect())) == brute_search(rows, items, 7)
    assert ranked_search.search(nothing, asked).count() == 0 and ranked_search.search(docs, asked.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, nothing):
    rng = random.Random(1)
    letters = {"aa": "abcdeé", "bb": "cdefgh", "cc": "абвгд", "dd": "fghijk", "ee": "ijklmn", "ff": "mnopqr", "gg": "qrstuv"}
    text = lambda lang, n: " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randint(2, 7))) for _ in range(n))
    made = [(i, text(lang, rng.randint(5, 200)), lang, "x") for i, lang in enumerate(rng.choice(sorted(letters)) for _ in range(400))]
    odd = [(900, None, "aa", "x"), (901, "12 _ ² !", "bb", "x"), (902, text("cc", 300_000), None, "x"), (None, text("aa", 9), "aa", "x"),
           made[3], (3, text("dd", 9), "dd", "x")]
    table = spark.createDataFrame(made + odd, SCHEMA)
    model = language.fit(table, F.col("doc_id") % 4 != 2)
    assert model.languages == sorted(letters)
    out = language.predict(table, model, keep=("doc_id", "lang")).collect()
    assert len(out) == len(made) + len(odd) and all(0 <= r.score <= 1 for r in out)
    held_out = [r.lang == r.lang_pred for r in out if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 2]
    assert sum(held_out) / len(held_out) > 0.97
    by_id = {r.doc_id: r.lang_pred for r in out}
    assert (by_id[900], by_id[901], by_id[902]) == ("und", "und", "cc")
    unfitted = language.fit(nothing, F.lit(True))
    assert {r.lang_pred for r in language.predict(table, unfitted).collect()} == {"und"}
    assert language.predict(nothing, model).count() == 0
    single = language.fit(table.where("lang = 'aa'"), F.lit(True))
    assert single.predict("abc")[0] == "aa"


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 12, 40])
def test_codewords_are_far_apart(n):
    code = language.codewords(n)
    apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert set(np.unique(code)) <= {-1, 1} and min(apart) >= (1 if n == 2 else 2 if n == 3 else 4)


def test_queries_cover_the_tables(spark, small_root):
    ids = spark.read.parquet(f"{small_root}/documents.parquet").count()
    found = queries.document_languages(spark, small_root)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score", "ambiguous"] and found.count() == ids
    ranked = queries.ranked_documents(spark, small_root)
    assert ranked.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert ranked.groupBy("item_id").count().where("count != 10").isEmpty()
    assert queries.phrase_collocations(spark, small_root).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
