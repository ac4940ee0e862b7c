"""Readers of files that differ in columns, hold line breaks or are damaged; appending to stored tables.

All file contents are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from storeloom.jobs import reports
from storeloom.plans.warehouse_load import RunFailed
from storeloom.sinks.tables import Warehouse
from storeloom.sources.folders import scan_folder
from storeloom.sources.text_files import scan_csv


def test_csv_files_are_matched_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("order_id,user_id\nORD1,USER1\n")
    (tmp_path / "b.csv").write_text("user_id,order_id,extra\nUSER2,ORD2,x\n")
    rows = {(r.order_id, r.user_id, r.extra) for r in scan_csv(spark, str(tmp_path)).collect()}
    assert rows == {("ORD1", "USER1", None), ("ORD2", "USER2", "x")}


def test_csv_field_keeps_its_line_break(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines"\n2,one\n')
    assert {(r.id, r.note) for r in scan_csv(spark, str(tmp_path)).collect()} == {("1", "two\nlines"), ("2", "one")}


def test_parquet_files_of_a_folder_keep_all_columns(spark, tmp_path):
    spark.createDataFrame([("1",)], "a string").write.parquet(str(tmp_path / "x"))
    spark.createDataFrame([("2", "b")], "a string, b string").write.parquet(str(tmp_path / "y"))
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    assert {tuple(r) for r in scan_folder(spark, str(tmp_path), schema).collect()} == {("1", None), ("2", "b")}


def test_append_after_replace_and_one_file_per_bucket(spark):
    warehouse = Warehouse(spark)
    stored = warehouse.replace("appended_numbers", spark.range(1000).toDF("id").repartition(5), bucket_by=(4, "id"))
    assert len(stored.inputFiles()) == 4
    assert warehouse.append("appended_numbers", spark.range(1000, 1010).toDF("id")).count() == 1010


def test_gate_fails_without_products(spark, small_root, tmp_path):
    for table in ("customer_profiles", "order_headers"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{small_root}/{table}.parquet")
    spark.read.parquet(f"{small_root}/product_catalog.parquet").limit(0).write.parquet(str(tmp_path / "product_catalog.parquet"))
    with pytest.raises(RunFailed):
        reports.staging_gate(spark, str(tmp_path))
