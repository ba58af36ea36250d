"""Every job with reference SQL returns the same rows as DuckDB on that SQL."""

from __future__ import annotations

import os

import pytest

from cohortkit.plans.catalog import JOBS, reference_sql
from tests.oracle import assert_same, duck

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    assert_same(df, duck(sf001), SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The same on the small tables full of nulls, repeated rows and keys."""
    odd = os.path.join(data_root, "odd")
    df = JOBS[name](spark, odd)
    assert_same(df, duck(odd), SQL[name])
