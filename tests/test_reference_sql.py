"""Jobs against their reference SQL on the small table set and the odd one.

The odd table set has NULLs, repeated rows and repeated keys everywhere.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from conftest import data_dir
from storeloom.jobs import reports
from storeloom.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, table_set):
    root = os.path.join(data_dir(), table_set)
    df = getattr(reports, name)(spark, root)
    assert_same_rows(df, root, REFERENCE_SQL[name])
