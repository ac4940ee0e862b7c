"""Physical plans: no Python in the hot path, no cross joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from storeloom.jobs import reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = ["dedupe_order_headers", "order_line_rollup", "customer_segments", "merchant_performance",
        "daily_sales", "dashboard_summary", "orders_with_dimensions", "campaign_effectiveness",
        "roas_trends", "check_foreign_keys", "profile_sources", "run_metrics"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cross_join(spark, small_root, name):
    plan = _plan(getattr(reports, name)(spark, small_root))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(reports.order_line_rollup(spark, small_root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("unnamed_0" not in s for s in schemas)


def test_filter_reaches_the_scan(spark, small_root):
    plan = _plan(reports.dedupe_order_headers(spark, small_root))
    assert re.search(r"PushedFilters: \[IsNotNull\(order_id\)", plan)
