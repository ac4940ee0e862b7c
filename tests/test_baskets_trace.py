"""Products bought together and the trace of order ids, against brute force."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from conftest import data_dir
from storeloom.jobs import reports
from storeloom.jobs.common import context
from storeloom.plans import baskets
from tables import make_tables


def brute_pairs(rows):
    orders = defaultdict(set)
    for order, product in rows:
        match = re.fullmatch(r"PRODUCT([0-9]+)", product or "", re.ASCII)
        if order is not None and match and int(match[1]) < 2**31:
            orders[order].add(int(match[1]))
    single = Counter(p for found in orders.values() for p in found)
    pairs = Counter(pair for found in orders.values() for pair in combinations(sorted(found), 2))
    return {(a, b, n, single[a], single[b], round(n * len(orders) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items()}


@pytest.mark.parametrize("piece", [baskets.PIECE, 3])
def test_pairs_equal_brute_force(spark, piece):
    root = os.path.join(data_dir(), "odd")
    c = context(spark, root)
    lines = c.tables["line_products"].unionByName(make_tables(spark, line_products=[
        (None, "ORDbig", None, f"PRODUCT{i}") for i in range(60)])["line_products"])
    got = baskets.products_bought_together(lines, c.star.product, piece).collect()
    want = brute_pairs([(r.order_id, r.product_id) for r in lines.collect()])
    assert len(got) == len(want)
    assert {(r.product_a, r.product_b, r.orders_together, r.orders_a, r.orders_b, round(r.lift, 9)) for r in got} == want
    assert baskets.products_bought_together(lines.limit(0), c.star.product).count() == 0


def test_trace_equals_the_tables_and_the_fact(spark):
    root = os.path.join(data_dir(), "odd")
    c = context(spark, root)
    rows = {r.order_id: r for r in reports.order_load_trace(spark, root).collect()}
    counts = {n: Counter(r.order_id for r in c.tables[t].select("order_id").collect()) for t, n in (
        ("order_headers", "header_rows"), ("line_prices", "price_rows"), ("delivery_delays", "delay_rows"))}
    assert all(r[name] == found[i] for i, r in rows.items() for name, found in counts.items())
    fact = {r.order_id: r for r in c.fact_orders.select("order_id", "gross_amount", "order_date_key").collect()}
    assert {i for i, r in rows.items() if r.outcome in ("loaded", "outside calendar")} == fact.keys()
    assert all(rows[i].gross_amount == r.gross_amount and (rows[i].outcome == "loaded") == (r.order_date_key is not None)
               for i, r in fact.items())
    tidy = defaultdict(list)
    for i in counts["header_rows"]:
        if i is not None:
            tidy[i.strip(" ").upper()].append(i)
    lost = [r for r in rows.values() if r.outcome == "no header"]
    assert lost and all(r.similar_order_id == min(tidy[r.order_id.strip(" ").upper()], default=None) for r in lost)
    assert all(r.similar_order_id is None for r in rows.values() if r.outcome != "no header")
