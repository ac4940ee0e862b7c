"""Folders of department files in mixed formats.

Files are listed with Spark's ``binaryFile`` source (only paths and sizes,
contents are not read), grouped by lower-cased extension, and each group is
read by its own reader; the results are matched by column name and cast to
one staging schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeloom.sources import binary_files, json_files, text_files

# Reader of each file extension (lower case, without the dot).
READERS = {
    "csv": "csv",
    "parquet": "parquet",
    "json": "json",
    "xlsx": "xlsx",
    "html": "html",
    "htm": "html",
    "pkl": "pickle",
    "pickle": "pickle",
}


def _uri(root: str) -> str:
    return root if ":" in root.split("/")[0] else "file:" + root


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, relative_path, extension, reader)`` of every file under ``root``.

    The extension is the lower-cased text after the last dot of the file
    name, empty without one; files with no known reader get ``skipped``.
    """
    base = _uri(root).rstrip("/") + "/"
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path")
    )
    name = F.regexp_extract("path", "([^/]*)$", 1)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    mapping = F.create_map(*[x for k, v in READERS.items() for x in (F.lit(k), F.lit(v))])
    return listed.select(
        "path",
        F.when(F.col("path").startswith(base), F.substring("path", len(base) + 1, 1 << 30))
        .otherwise(F.col("path")).alias("relative_path"),
        ext.alias("extension"),
        F.coalesce(mapping[ext], F.lit("skipped")).alias("reader"),
    )


def _as_text(df: DataFrame, columns: Sequence[str], path_col: str = "path") -> DataFrame:
    return df.select(
        F.col(path_col).alias("path"),
        *[(F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c) for c in columns],
    )


def read_group(spark: SparkSession, reader: str, paths: Sequence[str], columns: Sequence[str],
               trusted_pickles: bool = False) -> DataFrame:
    """Rows of all files of one format as ``path`` plus text columns."""
    paths = list(paths)
    if reader == "csv":
        return _as_text(text_files.scan_csv(spark, paths, with_path=True), columns)
    if reader == "parquet":
        df = spark.read.option("mergeSchema", True).parquet(*paths).withColumn("path", F.col("_metadata.file_path"))
        return _as_text(df, columns)
    if reader == "json":
        return _as_text(json_files.scan_json(spark, paths, columns).withColumn("path", F.lit(None).cast("string")),
                        columns)
    if reader == "xlsx":
        return binary_files.scan_xlsx(spark, paths, columns)
    if reader == "html":
        return binary_files.scan_html_tables(spark, paths, columns)
    if reader == "pickle":
        return binary_files.scan_pickle(spark, paths, columns, trusted=trusted_pickles)
    raise ValueError(f"no reader for {reader!r}")


def scan_folder(spark: SparkSession, root: str, schema: StructType, trusted_pickles: bool = False) -> DataFrame:
    """All readable files under ``root`` as one table of ``schema``.

    Unknown extensions are skipped. Columns are matched by normalized name,
    a column missing from a file is NULL, and values are cast safely.
    """
    from storeloom.plans.staging import conform_schema

    columns = [f.name for f in schema.fields]
    files = list_files(spark, root).filter(F.col("reader") != "skipped").select("path", "reader").collect()
    groups: dict[str, list[str]] = {}
    for r in files:
        groups.setdefault(r.reader, []).append(r.path)
    parts = [read_group(spark, reader, paths, columns, trusted_pickles) for reader, paths in sorted(groups.items())]
    if not parts:
        return spark.createDataFrame([], schema)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return conform_schema(union, schema)


def rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    """One row per file found: relative path, extension, reader, rows decoded.

    CSV and Parquet rows are counted per file from the readers' file
    metadata; skipped files count 0.
    """
    listing = list_files(spark, root)
    files = listing.filter(F.col("reader").isin("csv", "parquet")).select("path", "reader").collect()
    counted = []
    csv_paths = [r.path for r in files if r.reader == "csv"]
    pq_paths = [r.path for r in files if r.reader == "parquet"]
    if csv_paths:
        counted.append(text_files._reader(spark, ",", True).csv(csv_paths)
                       .groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("n")))
    if pq_paths:
        counted.append(spark.read.parquet(*pq_paths)
                       .groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("n")))
    out = listing
    if counted:
        counts = counted[0]
        for c in counted[1:]:
            counts = counts.unionByName(c)
        out = listing.join(counts, "path", "left")
    else:
        out = listing.withColumn("n", F.lit(None).cast("bigint"))
    return out.select(
        F.col("relative_path").alias("path"), "extension", "reader",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows_read"),
    )
