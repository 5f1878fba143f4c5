"""Search-log jobs agree with their SQL statements."""

from __future__ import annotations

import pytest

from churnforge.plans import search_logs as L
from tests.sqlcheck import assert_matches_sql

CASES = [
    ("search_round_schedule", L.search_round_schedule, L.SEARCH_ROUND_SCHEDULE_SQL),
    ("search_method_summary", L.search_method_summary, L.SEARCH_METHOD_SUMMARY_SQL),
    ("search_method_comparison", L.search_method_comparison, L.SEARCH_METHOD_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_job_matches_sql(spark, name, job, sql, which, odd_dir, sf_mid):
    base = odd_dir if which == "odd" else sf_mid
    assert_matches_sql(job(spark, base), sql, base)
