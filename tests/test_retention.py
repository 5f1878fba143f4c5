"""Survival curves and drift agree with their SQL statements and with small tables worked by hand."""

from __future__ import annotations

import pytest

from churnforge.operators.retention import column_drift, survival_curve
from churnforge.plans import retention as R
from tests.sqlcheck import assert_matches_sql

CASES = [(R.tenure_survival_curve, R.TENURE_SURVIVAL_CURVE_SQL), (R.request_feature_drift, R.REQUEST_FEATURE_DRIFT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_job_matches_sql(spark, job, sql, which, odd_dir, sf_mid):
    base = odd_dir if which == "odd" else sf_mid
    assert_matches_sql(job(spark, base), sql, base)


def test_survival_by_hand(spark):
    rows = [("a", 1, 1), ("a", 2, 1), ("a", 2, 0), ("a", 3, 0), (None, 5, 1)]
    curve = survival_curve(spark.createDataFrame(rows, "g string, t bigint, left int"), "g", "t", "left")
    found = {(r.g, r.t): (r.at_risk, r.churned, r.survival) for r in curve.collect()}
    assert found == {("a", 1): (4, 1, 0.75), ("a", 2): (3, 1, 0.5), ("a", 3): (1, 0, 0.5), (None, 5): (1, 1, 0.0)}


def test_drift_by_hand(spark):
    schema = "n double, t string, empty string"
    first = spark.createDataFrame([(-1.0, "x", None), (2.0, "x", None), (2.0, "y", "z"), (900.0, None, None)], schema)
    second = spark.createDataFrame([(2.0, "x", None), (900.0, "w", None)], schema)
    found = {r.column_name: r for r in column_drift(first, second, ["n"], ["t", "empty"]).collect()}
    # Up to 2: three of four against one of two. x: 2/3 against 1/2, y: 1/3 against 0, w: 0 against 1/2.
    assert found["n"].distance == pytest.approx(0.25)
    assert found["t"].distance == pytest.approx((1 / 6 + 1 / 3 + 1 / 2) / 2) and found["t"].first_nulls == 0.25
    assert found["empty"].distance is None and found["empty"].second_nulls == 1
    same = column_drift(first, first, ["n"], ["t", "empty"]).collect()
    assert [r.distance for r in same] == [0, 0, 0]
