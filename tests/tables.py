"""Small department tables built in memory for tests."""

from __future__ import annotations

from storeloom.plans.staging import STAGING_SCHEMAS
from storeloom.sources.departments import DEPARTMENT_TABLES


def make_tables(spark, **rows):
    """Every department table, empty unless rows are given (tuples in column order)."""
    return {name: spark.createDataFrame(rows.get(name, []), STAGING_SCHEMAS[name]) for name in DEPARTMENT_TABLES}
