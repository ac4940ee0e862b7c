"""The queries over a folder of tables and the whole pipeline, against plain Python.

Addresses, card and phone numbers in the rows are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from storeloom.llm import queries

SPACE = r"[\x20\x09-\x0D]+"
BASE_KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _words(text: str | None) -> list[str]:
    return [w for w in re.split(SPACE, text or "") if w]


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _fingerprint(text: str | None) -> int:
    words = _words(_lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _is_valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


@pytest.fixture(scope="module")
def folder(spark, small_root, tmp_path_factory):
    """Documents of the small tables with odd rows among them, and their benchmark."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    texts = [None, "", " \n ", "Mail a.b@c.de or d@e.f, 10.0.0.256 10.0.0.1 +49 (30) 1234567\nsame\nsame\n$ * same same",
             "4111 1111 1111 1111 4111-1111-1111-1112 1.2.3.4.5.6.7.8", "word " * 3_000, "É" * 20_000]
    odd = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string")
    docs.unionByName(odd, allowMissingColumns=True).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{small_root}/benchmark.parquet").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_personal_data_digests(spark, folder, texts):
    out = queries.personal_data(spark, folder).collect()
    assert len(out) == len(texts)
    for r in out:
        spans = [(k, m.start(), m.end()) for k, p in BASE_KINDS.items() for m in re.finditer(p, texts[r.doc_id] or "") if _is_valid(k, m[0])]
        counts = Counter(k for k, _, _ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in BASE_KINDS)
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert r.base_sha256 == _sha(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}


def test_quality_measurements(spark, folder, texts):
    for r in queries.quality_rules(spark, folder).collect():
        text, words = texts[r.doc_id] or "", _words(texts[r.doc_id])
        lines = [line for line in text.split("\n") if _words(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 3)})
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (r.base_failed and r.kept)


def test_fingerprints_and_groups(spark, folder, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and top(a) != top(b):
                group[max(top(a), top(b))] = min(top(a), top(b))
    out = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicates(spark, folder).collect()}
    assert out == {i: (f"{f:016x}", top(i)) for i, f in prints.items()}


@pytest.mark.parametrize("query,column,bar", [(queries.quality_scores, "quality", 0.5), (queries.toxicity_scores, "toxic", 0.7)])
def test_scores_of_documents_not_learned_from(spark, small_root, query, column, bar):
    # Smaller tables hold too few labelled documents to learn toxic words from.
    root = os.path.join(os.path.dirname(small_root), "sf0.1")
    labels = {r.doc_id: r[column] for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r[column] is not None}
    out = query(spark, root).collect()
    assert len(out) == spark.read.parquet(f"{root}/documents.parquet").count()
    for r in out:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= bar) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
    judged = [r.predicted == labels[r.doc_id] for r in out if r.held_out and r.doc_id in labels]
    assert sum(judged) >= 0.9 * len(judged) > 0


def test_pipeline_leaves_good_texts_once(spark, folder, texts):
    good = {r.doc_id for r in queries.quality_rules(spark, folder).where("kept").collect()}
    out = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in out]
    assert len(set(ids)) == len(ids) and set(ids) <= good and len(ids) > len(good) / 3
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    windows = set()
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = split(r.text)
        windows |= {tuple(words[i:i + 13]) for i in range(len(words) - 12)}
    prints = []
    for r in out:
        # A text of which every line stands elsewhere too is left empty.
        assert set(r.decoded.split("\n")) <= {"", *texts[r.doc_id].split("\n")}
        words = split(r.decoded)
        hit = {k for i in range(len(words) - 12) if tuple(words[i:i + 13]) in windows for k in range(i, i + 13)}
        assert not hit or 20 * len(hit) < len(words)
        prints.append(_fingerprint(r.decoded))
    assert all((a ^ b).bit_count() > 4 for n, a in enumerate(prints) for b in prints[:n])
