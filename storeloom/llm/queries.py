"""The operators applied to the tables of a folder.

Each function takes a session and the folder of ``<table>.parquet`` tables,
works on every row and whole texts, and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.llm import bpe, collocations, contamination, language, pii, quality_ranking, ranked_search, repeats, simhash
from storeloom.llm import toxicity
from storeloom.llm import line_dedup as alike_lines
from storeloom.llm import quality_rules as rules
from storeloom.llm.texts import in_training_part, sha256_hex


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("found", lambda s: s.kind.isin(*kinds))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the basic kinds."""
    found = pii.personal_data(_table(spark, root, "documents"))
    basic = pii.KINDS[:pii.ALWAYS_REPORTED]
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select(
        "doc_id", *counts,
        sha256_hex(_span_list(_of_kinds(*basic))).alias("base_sha256"),
        _span_list(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s.score).alias("span_scores"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of the ids."""
    docs = _table(spark, root, "documents")
    model = quality_ranking.fit(docs, _table(spark, root, "labels"), in_training_part(F.col("doc_id")))
    return quality_ranking.score(docs, model).select(
        "doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, learned from the labels of two thirds of the ids."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit(docs, _table(spark, root, "labels"), in_training_part(F.col("doc_id")))
    return toxicity.score(docs, model).select(
        "doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages",
    )


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and the text they decode to, as digests."""
    shared = bpe.vocabulary(spark)
    encoded = bpe.encode(_table(spark, root, "documents"), shared)
    return bpe.decode(encoded, shared).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256_hex(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256_hex(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a passage found elsewhere too, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", sha256_hex(F.col("kept")).alias("kept_sha256"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document, and what the base and the standard policy say of it."""
    entries = rules.ledger(_table(spark, root, "documents"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return entries.select(
        "doc_id", *(F.col(f"measured.{n}").alias(n) for n in names), rules.rejected(rules.BASE).alias("base_failed"),
        (~rules.rejected(rules.STANDARD)).alias("kept"), "failures")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a benchmark item, and which items they are from."""
    found = contamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        sha256_hex(F.array_join("items", ",")).alias("items_sha256"), contamination.is_contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, and which of them repeat a line that stays elsewhere."""
    docs = _table(spark, root, "documents")
    return alike_lines.repeated_in_rows(docs, F.col("doc_id")).select(
        F.col("row").alias("doc_id"), F.col("n_lines").cast("long").alias("n_lines"),
        F.size("repeated").cast("long").alias("n_repeated"), F.array_sort("repeated").alias("repeated_lines"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs, ~held_out)
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))
