"""Each job against its reference SQL, on the small tables and the odd rows."""

from __future__ import annotations

import pytest

from storelens.plans import jobs
from storelens.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_result

ORDERED = {"store_conversion_ranking", "top_conversion_stores", "weekday_weekend_conversion", "reject_reason_counts"}
NAMES = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_on_small_tables(spark, sf_small, name):
    result = getattr(jobs, name)(spark, sf_small)
    expected = duckdb_result(sf_small, REFERENCE_SQL[name])
    assert_same_rows(result, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_on_odd_rows(spark, sf_odd, name):
    result = getattr(jobs, name)(spark, sf_odd)
    expected = duckdb_result(sf_odd, REFERENCE_SQL[name])
    assert_same_rows(result, expected, ordered=name in ORDERED)
