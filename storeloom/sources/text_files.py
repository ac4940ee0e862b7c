"""CSV files, tab-separated files mislabelled as CSV, and header names.

CSV is read with Spark's reader (splittable unless values span lines), with
doubled quotes as the escape. Headers are normalized to staging names, and a
file whose header parses to a single column is read again as tab-separated.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INDEX_COLUMN = "unnamed_0"


def normalize_name(raw: str | None) -> str:
    """Staging name of a raw header.

    Lower case, spaces to ``_``, every other character outside a-z, 0-9 and
    ``_`` removed. ``Unnamed: 0`` and a blank header both give ``unnamed_0``.
    """
    name = re.sub(r"[^a-z0-9_]", "", (raw or "").lower().replace(" ", "_"))
    return name or INDEX_COLUMN


def normalized_name(raw: Column) -> Column:
    """:func:`normalize_name` as a column expression over header text."""
    name = F.regexp_replace(F.replace(F.lower(raw), F.lit(" "), F.lit("_")), "[^a-z0-9_]", "")
    return F.when(F.coalesce(name, F.lit("")) == "", F.lit(INDEX_COLUMN)).otherwise(name)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its staging name.

    Spark names a blank header ``_c<i>``; those become ``unnamed_0`` too.
    """
    names = [INDEX_COLUMN if re.fullmatch(r"_c[0-9]+", c) else normalize_name(c) for c in df.columns]
    return df.toDF(*names)


# Stands for "no value" inside the CSV parser: an empty unquoted field becomes
# this marker and then NULL, while a quoted empty field stays empty text.
_NULL_MARK = "\u0000null\u0000"


def _reader(spark: SparkSession, sep: str, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
    )


def _files_by_header(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """The files in groups that share one header line; files without any line are left out."""
    fields = F.array_sort(F.collect_list(F.struct("position", "raw_name")))
    headers = header_rows(spark, paths).groupBy("path").agg(fields.alias("header"))
    groups = headers.groupBy("header").agg(F.array_sort(F.collect_list("path")).alias("paths")).select("paths").collect()
    return sorted([unquote(p) for p in r.paths] for r in groups)


def scan_csv(spark: SparkSession, paths: str | Sequence[str], multiline: bool = True,
             with_path: bool = False) -> DataFrame:
    """Comma-separated files with a header; every value read as text.

    Columns are matched by name: files may order them differently, and a
    column that a file lacks is NULL. A quoted field may hold line breaks;
    with ``multiline=False`` it may not, and large files are read in splits.

    An empty unquoted field is NULL and a quoted empty field is empty text.
    Headers are normalized to staging names.
    """
    groups = _files_by_header(spark, [paths] if isinstance(paths, str) else paths)
    parts = [normalize_columns(_reader(spark, ",", multiline).csv(files).withColumn("path", F.col("_metadata.file_path")))
             for files in groups]
    if not parts:
        return spark.createDataFrame([], "path string") if with_path else spark.createDataFrame([], StructType([]))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return df if with_path else df.drop("path")


def header_fields(spark: SparkSession, path: str) -> int:
    """Number of comma-separated fields in the header line of one file."""
    return len(_reader(spark, ",", False).csv(path).columns)


def scan_mislabelled_tsv(spark: SparkSession, path: str, drop_index: bool = True,
                         multiline: bool = True) -> DataFrame:
    """A ``.csv`` file that may really be tab-separated.

    When its header parses to a single comma-separated column the file is read
    again with tabs. Quoted fields keep tabs and surrounding spaces, doubled
    quotes become one quote, and the leading index field is dropped.
    """
    sep = "\t" if header_fields(spark, path) == 1 else ","
    df = normalize_columns(_reader(spark, sep, multiline).csv(path))
    if drop_index and INDEX_COLUMN in df.columns:
        df = df.drop(INDEX_COLUMN)
    return df


def header_rows(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(path, position, raw_name)`` of every header field of every file.

    The first line of each file is read as data, so blank headers stay
    blank instead of being renamed by the reader.
    """
    lines = (
        spark.read.text(list(paths))
        .select(F.col("_metadata.file_path").alias("path"), "value",
                F.col("_metadata.file_block_start").alias("_block"))
        .withColumn("_line", F.monotonically_increasing_id())
        .filter(F.col("_block") == 0)
    )
    first = lines.groupBy("path").agg(F.min_by("value", "_line").alias("header"))
    return first.select("path", F.posexplode(F.split("header", ",")).alias("position", "raw_name"))
