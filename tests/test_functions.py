"""Column functions on hand-made values with hand-computed answers."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from storeloom.functions import dates, delivery, ids, money, values


def one_col(spark, vals, typ="string"):
    return spark.createDataFrame([(v,) for v in vals], f"v {typ}")


def test_strict_and_lenient_ids(spark):
    df = one_col(spark, ["USER007", "USER7x", "user7", "USER7\n", "USER99999999999", None, "xUSER12"])
    got = df.select(ids.strict_id("v", "USER").alias("s"), ids.lenient_id("v", "USER").alias("l")).collect()
    assert [(r.s, r.l) for r in got] == [(7, 7), (None, 7), (None, None), (None, 7), (None, None),
                                         (None, None), (None, 12)]


def test_staff_decimal_suffix(spark):
    r = one_col(spark, ["STAFF3.0"]).select(ids.strict_id("v", "STAFF").alias("s"),
                                            ids.lenient_id("v", "STAFF").alias("l")).first()
    assert (r.s, r.l) == (None, 3)


def test_first_number(spark):
    df = one_col(spark, ["42", "CAMPAIGN0042", "a1b2", "none", "", "CMP-7-2023", None])
    assert [r[0] for r in df.select(ids.first_number("v")).collect()] == [42, 42, 1, None, None, 7, None]


def test_parse_quantity(spark):
    df = one_col(spark, ["1.5kg", "-3", "", "2px", "3pcs", " 4 pieces", "none", None])
    assert [r[0] for r in df.select(values.parse_quantity("v")).collect()] == [15, 3, None, 2, 3, 4, None, None]


def test_parse_arrival(spark):
    df = spark.createDataFrame(
        [("3days", date(2024, 2, 27)), ("2024-03-05", date(2024, 2, 27)), ("3 days", date(2024, 2, 27)),
         ("5Days", date(2024, 2, 27)), ("2024-13-40", date(2024, 2, 27)), ("3days", None), (None, date(2024, 1, 1))],
        "t string, d date")
    got = [r[0] for r in df.select(values.parse_arrival("t", "d")).collect()]
    assert got == [date(2024, 3, 1), date(2024, 3, 5), None, None, None, None, None]


def test_delivery_rules(spark):
    df = one_col(spark, [None, 0, 1, -1], "int")
    cols = delivery.delivery_columns("v")
    got = df.select(cols["delivery_status"], cols["processing_time_hours"], cols["on_time_delivery"]).collect()
    assert [tuple(r) for r in got] == [("Delivered", 24, True), ("Delivered", 24, True), ("Delayed", 48, False),
                                       ("Unknown", 0, False)]


def test_grace_rule(spark):
    df = spark.createDataFrame([(True, 3), (True, 4), (True, None), (True, -2), (False, None)],
                               "h boolean, d int")
    got = [r[0] for r in df.select(delivery.on_time_with_grace("h", "d")).collect()]
    assert got == [True, False, False, True, None]


def test_date_parts(spark):
    p = dates.date_parts("v")
    r = one_col(spark, [date(2021, 1, 3)], "date").select(*[c.alias(n) for n, c in p.items()]).first()
    assert (r.year, r.week, r.day_of_week, r.is_weekend, r.month_name, r.day_name) == (
        2021, 53, 0, True, "January", "Sunday")


def test_mean_price_amount_rounds_once(spark):
    # three lines of 10000 units at 1.00, 1.00 and 2.00
    df = spark.createDataFrame([(30000, Decimal("4.00"), 3)], "q bigint, s decimal(20,2), n bigint")
    r = df.select(money.mean_price_amount("q", "s", "n").alias("g"), money.ratio("s", "n", 2, 12).alias("u")).first()
    assert (r.g, r.u) == (Decimal("40000.00"), Decimal("1.33"))


def test_ratio_half_up_and_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00"), 8), (Decimal("5.00"), 0), (Decimal("-1.00"), 8)],
                               "n decimal(10,2), d bigint")
    got = [r[0] for r in df.select(money.ratio("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), None, Decimal("-0.13")]
    assert df.select(money.percent(F.lit(1), F.lit(3), 1)).first()[0] == Decimal("33.3")
