"""From raw documents to training tokens.

Five stages, each of which works on all that the one before it kept: quality
rules reject poor documents, lines repeated anywhere in the corpus go, one of
every group of near duplicates stays, documents contaminated by the benchmark
go, and the rest is turned into token ids. Every stage but the last returns
the columns of ``documents``.

``n_chars`` follows the text; other columns are carried along unchanged. Null texts
count as empty and are rejected by the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.llm import bpe, contamination, line_dedup, quality_rules, simhash
from storeloom.operators.materialize import materialize


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, lang, source`` and the token ids of each text, with the text that they decode to."""
    shared = bpe.vocabulary(spark)
    encoded = bpe.encode(docs, shared, keep=("doc_id", "lang", "source"))
    return bpe.decode(encoded, shared, keep=("doc_id", "lang", "source", "ids"))


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each one's result before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
