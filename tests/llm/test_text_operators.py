"""Text operators against brute force on small made-up rows.

The rows hold nulls, empty and long texts, repeated rows, a repeated id with
another text, and a column whose name clashes with operators' outputs. All
personal data, insults and chat turns in them are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeloom.llm import (bpe, chat, components, contamination, line_dedup, pii, quality_ranking, quality_rules,
                           repeats, simhash, toxicity)
from storeloom.llm.key_table import KeyTable

SCHEMA = "doc_id long, text string, n_words string"


def _words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnop") * rng.randint(1, 5) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    shared = " ".join(_words(rng, 60))
    out = [(i, " ".join(_words(rng, rng.randint(1, 300))), "x") for i in range(40)]
    out += [(100 + i, f"{' '.join(_words(rng, 20))} {shared}\n{' '.join(_words(rng, 9))}", None) for i in range(6)]
    out += [(200, None, "x"), (201, "", "x"), (202, " \n\t ", "x"), (None, shared, "x"), (203, "one Two", "x"),
            (204, " ".join(["again"] * 90), "x"), (205, "é" * 70_000, "x"), (100, out[40][1], None), (1, "other text", "x")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_equal_the_library_and_decode_back(spark, docs, nothing):
    odd = spark.createDataFrame([(1, "a<|endoftext|>b  it's\n\n 12  ß漢字՘ \U0001f600 ", "x")], SCHEMA)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    shared = bpe.vocabulary(spark)
    both = docs.unionAll(odd).withColumn("same", F.col("text"))
    for r in bpe.decode(bpe.encode(both, shared, keep=("same",)), shared, keep=("same", "ids")).collect():
        assert r.ids == library.encode(r.same or "", add_special_tokens=False).ids
        assert r.decoded == (r.same or "")
    assert bpe.encode(nothing, shared).count() == 0


@pytest.mark.parametrize("text,kinds", [
    ("a@b@c.de x@y.z. @q.r", ["email", "email"]), ("1.2.3.4.5.6.7.8 1.2.3.256", ["ip", "ip"]),
    ("4111 1111 1111 1111 and 4111 1111 1111 1112", ["card"]), ("+1 (555) 123-4567, +12", ["phone"]),
    ("account GB82 WEST 1234 5698 7654 32 AND", ["iban"]), ("GB82 WEST 1234 5698 7654 33", []),
    ("ssn 123-45-6789", ["national_id"]), ("part 123-45-6789", []), ("", [])])
def test_personal_data(text, kinds):
    assert [s[0] for s in pii.find_spans(text)] == kinds


def test_conversations_are_read_back(spark):
    turns = [(1, 2, "assistant", "<|end|>\\<"), (1, 1, "user", "hi"), (2, 1, "assistant", None), (None, None, None, "x"),
             (3, 1, "user", "a"), (3, 1, "user", "a")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert out[1].turns_sha256 == digest("user\nhi\nassistant\n<|end|>\\<\n") and out[1].loss_sha256 == digest("<|end|>\\<")
    assert out[1].in_order and not out[2].in_order and not out[3].in_order
    assert (out[3].n_turns, out[None].n_turns, out[2].loss_chars) == (2, 1, 0)


def test_repeated_passages(docs, rows, nothing):
    split = [[w for w in re.split(r"[ \t-\r]+", t or "") if w] for _, t, _ in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = Counter()
    for (doc, _, _), w in zip(rows, split):
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        want[doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(tuple(r) for r in repeats.remove_repeats(docs).collect()) == want
    assert repeats.remove_repeats(nothing).count() == 0


def test_contamination(spark, docs, rows, nothing):
    items = spark.createDataFrame([(7, " ".join(rows[3][1].split()[:20]).upper()), (8, "one, TWO"), (9, None), (None, "again")],
                                  "item_id long, text string")
    out = contamination.contamination(docs, items).collect()
    assert len(out) == len(rows)
    by_id = {r.doc_id: r for r in out}
    hit = min(20, len(rows[3][1].split()))
    assert (by_id[3].n_hit, by_id[3].items) == (hit, ["7"]) and (by_id[203].n_hit, by_id[203].items) == (2, ["8"])
    assert by_id[200].n_words == 0 and by_id[200].n_hit == 0
    # The item without an id counts, but has no name to report.
    assert (by_id[204].n_hit, by_id[204].items) == (90, [])
    assert all(r.n_hit == 0 for r in contamination.contamination(docs, items.limit(0)).collect())
    assert contamination.drop_contaminated(nothing, items).columns == nothing.columns


def test_contamination_equals_brute_force_for_few_and_many_windows(spark, docs, rows):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    passages = [(str(i), " ".join(split(rows[i][1])[5:5 + 9 * i])) for i in range(12)] + [("shared", rows[43][1]), ("none", "?!")]
    windows = {}
    for item, text in passages:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    want = Counter()
    for doc_id, text, _ in rows:
        words, hit, items = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                found = windows.get(tuple(words[i:i + size]), ())
                items.update(found)
                hit.update(range(i, i + size) if found else ())
        want[doc_id, len(words), len(hit), tuple(sorted(items))] += 1
    table = spark.createDataFrame(passages, "item_id string, text string")
    near = []
    for sent in (contamination.SENT_WINDOWS, 0):
        out = contamination.contamination(docs, table, sent_windows=sent).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.items)) for r in out) == want
        near.append(Counter((r.doc_id, tuple(r.near_items)) for r in out))
    assert near[0] == near[1]


def test_words_put_into_a_passage_leave_it_near(spark):
    common = [f"common{i}" for i in range(11)]
    item = spark.createDataFrame([(7, " ".join(["first", *common, "last"]))], "item_id long, text string")
    texts = [["first", *common[:5], *["more"] * n, *common[5:], "last"] for n in (0, 3, 4)]
    made = spark.createDataFrame([(i, " ".join(["lead"] * 20 + t + ["tail"] * 20), "x") for i, t in enumerate(texts)]
                                 + [(9, " ".join(common * 9), "x")], SCHEMA)
    out = {r.doc_id: (r.n_hit, r.near_items) for r in contamination.contamination(made, item).collect()}
    assert out == {0: (13, ["7"]), 1: (0, ["7"]), 2: (0, []), 9: (0, [])}


def test_quality_rules(docs, rows, nothing):
    entries = quality_rules.ledger(docs)
    got = {r.doc_id: r for r in entries.collect()}
    assert got[204].measured.n_repeat_words == 90 and got[204].failures & quality_rules.BASE.mask == 2
    assert got[200].failures & 1 and got[202].measured.n_words == 0 and got[205].measured.word_chars == 70_000
    report = {r.rule: r for r in quality_rules.ablation(entries, quality_rules.BASE).collect()}
    assert report["repeated_words"].only_this == 1
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 204").isEmpty() and quality_rules.keep_good(nothing).count() == 0


def test_near_fingerprints_are_linked(spark, docs, rows, nothing):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for v in base for _ in range(8)}
    signed = [(i, v - (v >> 63 << 64)) for i, v in enumerate(values)]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    want = {i: i for i, _ in signed}
    for _ in signed:
        before = dict(want)
        for i, a in signed:
            want[i] = min(want[j] for j, b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
        if want == before:
            break
    for group_rows in (50_000, 3):  # whole groups, and groups cut into parts
        found = components.connected_components(simhash.fingerprint_links(nodes, group_rows=group_rows)).collect()
        assert {i: i for i, _ in signed} | {r.node: r.component for r in found} == want
    groups = simhash.near_duplicates(docs).collect()
    assert len(groups) == len(rows) and {r.component_id for r in groups if r.fingerprint == 0} == {200}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 100").count() == 1
    assert simhash.drop_near_duplicates(nothing).count() == 0


def test_an_id_with_two_texts_loses_neither_group(spark):
    rng = random.Random(4)
    one, two = (" ".join(_words(rng, 80)) for _ in range(2))
    made = spark.createDataFrame([(1, one, "x"), (1, two, "x"), (2, one, "x"), (3, two, "x"), (1, one, "x")], SCHEMA)
    assert sorted(r.text for r in simhash.drop_near_duplicates(made).collect()) == sorted([one, two])


def test_rows_without_an_id_are_linked(spark):
    rng = random.Random(6)

    def near_copies():
        words = _words(rng, 300)
        own = simhash.fingerprint(" ".join(words))
        changed = (" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(300))
        return " ".join(words), next(t for t in changed if 0 < ((simhash.fingerprint(t) ^ own) & (1 << 64) - 1).bit_count() <= 4)

    (a, near_a), (b, near_b) = near_copies(), near_copies()
    made = spark.createDataFrame([(None, a, "x"), (None, near_a, "x"), (None, b, "x"), (9, near_b, "x")], SCHEMA)
    assert sorted(str(r.component_id) for r in simhash.near_duplicates(made).collect()) == ["9", "9", "None", "None"]
    kept = simhash.drop_near_duplicates(made).collect()
    assert len(kept) == 2 and {r.text for r in kept if r.doc_id == 9} == {near_b}


def test_components_of_chains_and_random_links(spark):
    rng = random.Random(7)
    links = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)] + [(i, i + 1) for i in range(2000, 2040)]
    links += [(2040, 2000), (7, 7), (None, 3), (3, None), links[0]]
    rng.shuffle(links)
    want = {x: x for pair in links if None not in pair for x in pair}
    for _ in want:
        for a, b in links:
            if a is not None and b is not None:
                want[a] = want[b] = min(want[a], want[b])
    table = spark.createDataFrame(links, "x int, y int").repartition(6)
    found = components.connected_components(table).collect()
    assert {r.node: r.component for r in found} == {x: c for x, c in want.items() if x != c}
    assert len(found) == len({r.node for r in found})
    assert components.connected_components(table.limit(0)).count() == 0


def test_alike_lines(spark, nothing):
    long = "the quick brown fox jumps over the lazy dog while nobody in the village is looking at all"
    made = spark.createDataFrame([(2, f"{long}\nmine", "x"), (1, f"{long}!\n\nfirst", "x"), (3, f"{long}\n{long}", "x"),
                                  (4, None, "x"), (5, "\n \n", "x")], SCHEMA)
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(made).collect()}
    assert out == {1: f"{long}!\n\nfirst", 2: "mine", 3: "", 4: None, 5: "\n \n"}
    assert line_dedup.drop_repeated_lines(nothing).columns == nothing.columns


def test_alike_lines_equal_brute_force(spark):
    rng = random.Random(8)
    base = [" ".join(_words(rng, rng.randint(1, 12))) for _ in range(30)]
    edited = [line[:i] + rng.choice("xyz") + line[i + 1:] for line in base for i in [rng.randrange(len(line))]]
    texts = ["\n".join(rng.choice(base + edited + ["", " "]) for _ in range(rng.randint(0, 9))) for _ in range(40)]
    # Repeated rows, and one id with two texts.
    made = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, texts[3]), (4, texts[5] + "\nonly here, and nowhere else at all"), (None, texts[6])]
    lines = [(-1 if doc is None else doc, row, n, line, {p[i:i + 6] for p in [line.ljust(6, "\0")] for i in range(len(p) - 5)})
             for row, (doc, text) in enumerate(made) for n, line in enumerate(text.split("\n")) if line.strip()]
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if len(a[4] & b[4]) >= 0.8 * len(a[4] | b[4]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    table = spark.createDataFrame(made, "doc_id long, text string").repartition(5)
    got = line_dedup.repeated_in_rows(table, F.col("doc_id")).collect()
    assert len(got) == len(made) and sum(r.n_lines for r in got) == len(lines)
    # One line of each group stays.
    assert sum(r.n_lines - len(r.repeated) for r in got) == len(set(group))
    kept = [line for r in line_dedup.drop_repeated_lines(table).collect() for line in r.text.split("\n") if line.strip()]
    names = {line[3]: g for line, g in zip(lines, group)}
    assert sorted(names[line] for line in kept) == sorted(set(group))


def test_lines_just_alike_enough_share_a_band():
    rng = np.random.default_rng(1)
    lines = ["".join(map(chr, rng.integers(97, 123, 1000))) for _ in range(2000)]
    # Eighteen changed characters far apart leave a similarity of 0.80.
    changed = []
    for line in lines:
        places = set((6 + 54 * np.arange(18) + rng.integers(0, 48, 18)).tolist())
        changed.append("".join("#" if i in places else c for i, c in enumerate(line)))
    assert all(line_dedup.alike(line_dedup.shingle_set(a), [line_dedup.shingle_set(b)], 0.8)[0] for a, b in zip(lines, changed))
    apart = ~(line_dedup.band_keys(lines) == line_dedup.band_keys(changed)).any(1)
    assert apart.sum() <= 4


def test_ranking_weighs_all_pairs(spark):
    # Made up for the test: feature rows of two overlapping classes.
    rng = np.random.default_rng(5)
    good = rng.random(400) < 0.4
    x = rng.normal(size=(400, quality_ranking.N_FEATURES)) + 0.3 * good[:, None]
    rows = spark.createDataFrame([(bool(g), row.tolist()) for g, row in zip(good, x)], "good boolean, x array<double>")
    model = quality_ranking.fit_pairs(rows.repartition(3))
    z = (x - model.mean) / model.scale
    d = (z[good][:, None] - z[~good][None]).reshape(-1, x.shape[1])
    gradient = -(d / (1 + np.exp(d @ model.weights))[:, None]).mean(0) + 1e-3 * model.weights
    assert np.abs(gradient).max() < 1e-3
    assert (model.worth(x) > model.cut).sum() == good.sum()


def test_a_key_table_takes_little_more_memory_than_its_bits(spark):
    keys = spark.range(300_000).select(F.xxhash64("id").alias("key"))
    tracemalloc.start()
    table = KeyTable.of(keys)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * table.bits.nbytes
    assert table.has(np.array([r.key for r in keys.limit(1000).collect()], np.int64).view(np.uint64)).all()


def test_similarity_of_many_lines_at_once(monkeypatch):
    rng = random.Random(3)
    base = " ".join(_words(rng, 30))
    lines = ["", "a", base, base + "!", " ".join(_words(rng, 30))]
    lines += ["".join(c for c in base if rng.random() > share) for share in (0.001, 0.01, 0.02, 0.03, 0.04) for _ in range(20)]
    sets = [line_dedup.shingle_set(line) for line in lines]
    plain = [{padded[i:i + 6] for i in range(len(padded) - 5)} for padded in (line.ljust(6, "\0") for line in lines)]
    for at_once in (1 << 20, 300):  # all sets together, and one or two at a time
        monkeypatch.setattr(line_dedup, "SHINGLES_AT_ONCE", at_once)
        for own, mine in zip(sets, plain):
            want = [len(mine & other) >= 0.8 * len(mine | other) for other in plain]
            assert line_dedup.alike(own, sets, 0.8).tolist() == want
    assert line_dedup.alike(sets[0], [], 0.8).tolist() == []


def test_maximal_segments():
    for seed in range(30):
        rng = np.random.default_rng(seed)
        scores = [float(x) if x > 0 else -1.0 for x in rng.integers(-3, 4, 25)]
        found = toxicity.maximal_segments([(i, x) for i, x in enumerate(scores) if x > 0], 1.0)
        best = max((sum(scores[a:b]) for a in range(25) for b in range(a + 1, 26)), default=0)
        assert max((s for _, _, s in found), default=0) == pytest.approx(max(best, 0))
        assert all(s == pytest.approx(sum(scores[a:b + 1])) for a, b, s in found)


def test_all_maximal_segments_equal_brute_force():
    def split_at_best(scores, start):
        """The best segment, then those left and right of it likewise."""
        sums = {(a, b): sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
        if not sums or max(sums.values()) <= 0:
            return []
        a, b = max(sums, key=sums.get)
        return split_at_best(scores[:a], start) + [(start + a, start + b - 1)] + split_at_best(scores[b:], start + b)

    for seed in range(200):
        rng = np.random.default_rng(seed)
        scores = [float(x) if x > 0 else -0.7 for x in rng.normal(0, 1, 18)]
        found = toxicity.maximal_segments([(i, x) for i, x in enumerate(scores) if x > 0], 0.7)
        assert [(a, b) for a, b, _ in found] == split_at_best(scores, 0)


def test_long_texts_take_linear_time():
    # Ever lower sums keep every segment apart from those before it.
    start = time.process_time()
    assert len(toxicity.maximal_segments([(3 * i, 1.0) for i in range(100_000)], 1.0)) == 100_000
    assert time.process_time() - start < 1


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_held_out_accuracy(spark, kind, nothing):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        marked, words = i % 3 == 0, _words(rng, 80)
        if marked and kind == "toxic":
            words[10:14] = ["nastyword", "vileword"] * 2
        text = " ".join(w.upper() + "!!" for w in words) if marked and kind == "quality" else " ".join(words)
        rows.append((i, text, "x"))
        labels.append((i, int(marked == (kind == "toxic"))))
    docs = spark.createDataFrame(rows + [(None, None, None)], SCHEMA)
    truth = spark.createDataFrame(labels + [(None, 1), (5, None)], f"doc_id long, {kind} int")
    module = quality_ranking if kind == "quality" else toxicity
    model = module.fit(docs, truth, F.col("doc_id") % 2 == 0)
    got = {r.doc_id: r.score for r in module.score(docs, model).collect()}
    wrong = [i for i, label in labels if i % 2 and (got[i] >= 0.5) != bool(label)]
    assert len(got) == 601 and 0 <= got[None] <= 1 and len(wrong) <= 6
    untaught = module.fit(docs, truth.limit(0), F.lit(True))
    assert module.score(nothing, untaught).count() == 0 and module.score(docs, untaught).count() == 601
