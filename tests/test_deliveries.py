"""Appending deliveries: repeated and stopped ones, and the orders that one touches."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from storeloom.plans import deliveries, staging
from storeloom.sinks.tables import Warehouse
from tables import make_tables

NOW, LATER = datetime(2024, 1, 1), datetime(2024, 1, 2)


def test_a_delivery_takes_the_place_of_its_earlier_attempt(spark):
    w = Warehouse(spark, "append_test")
    rows = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "id int, name string")
    w.replace("t", rows(1, 2), bucket_by=(2, "id"), delivery="a")
    w.append("t", rows(3).select("name", "id"), delivery="b")
    w.append("t", rows(3, 4, 4), delivery="b")
    assert w.table("t").columns == ["id", "name"] and sorted(r.id for r in w.table("t").collect()) == [1, 2, 3, 4, 4]
    assert {(r.delivery, r["count"]) for r in w.by_delivery("t").groupBy("delivery").count().collect()} == {("a", 2), ("b", 3)}
    for bad in (None, "b' --"):
        with pytest.raises(ValueError):
            w.append("t", rows(5), delivery=bad)


def test_deliveries_are_recorded_when_complete(spark):
    w = Warehouse(spark, "delivery_test")
    header = lambda i, user="USER1": (f"ORD{i}", user, None, datetime(2024, 1, 1).date())
    staging.ingest_staging(make_tables(spark, order_headers=[header(1)]), w, NOW, "first")
    second = {n: t for n, t in make_tables(spark, order_headers=[header(2), header(2)]).items() if n in staging.ORDER_KEYED}
    stopped = {**second, "line_prices": second["order_headers"].select(F.raise_error(F.lit("stopped")).cast("string").alias("order_id"))}
    with pytest.raises(Exception, match="stopped"):
        deliveries.append_delivery(stopped, w, "second", LATER)
    assert not deliveries.recorded(w, "second")
    for _ in range(2):
        counts = {r.source_table: r.rows_loaded for r in deliveries.append_delivery(second, w, "second", LATER).collect()}
        assert counts["order_headers"] == 2 and counts["line_prices"] == 0 and len(counts) == 6
    staged = w.table("staging_order_headers")
    assert {(r.order_id, r.loaded_at, r["count"]) for r in staged.groupBy("order_id", "loaded_at").count().collect()} == {
        ("ORD1", NOW, 1), ("ORD2", LATER, 2)}


def test_orders_of_new_members_are_touched(spark):
    w = Warehouse(spark, "touched_test")
    header = lambda i, user: (f"ORD{i}", user, None, None)
    first = make_tables(spark, order_headers=[header(1, "USER1"), header(2, "USER2"), header(3, "USER2x")],
                        campaign_touches=[(None, None, "CMP-7-2023", "ORD4", None, 1)])
    staging.ingest_staging(first, w, NOW, "first")
    late = make_tables(spark, delivery_delays=[(1, "ORD5", 3), (2, None, 3)])
    deliveries.append_delivery(late, w, "late", LATER)
    member = lambda column, *n: spark.createDataFrame([(i,) for i in n], f"{column} int")
    names = {d: c for _, _, _, d, c in deliveries.MEMBER_REFERENCES}
    known = {d: member(c, 1) for d, c in names.items()}
    now = {**known, "dim_customer": member("customer_id", 1, 2), "dim_campaign": member("campaign_id", 1, 7)}
    assert {r.order_id for r in deliveries.touched_orders(w, "late", known, now).collect()} == {"ORD2", "ORD4", "ORD5"}


def test_changes_are_named(spark):
    table = lambda *rows: spark.createDataFrame(rows, "id int, a string, b int")
    out = deliveries.row_changes(table((1, None, 1), (2, "x", 1)), table((1, None, 1), (2, None, 1), (3, "x", 1)), "id", ["a", "b"])
    assert {(r.id, r.change) for r in out.collect()} == {(1, "unchanged"), (2, "changed"), (3, "new")}
