"""Small operators on rows built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnforge.functions.columns import parse_decimal, round_half_even, strip_ws
from churnforge.operators import clean as C
from churnforge.operators import stats as S
from churnforge.operators.relational import attach_scores, top_k


def test_parse_decimal_rules(spark):
    vals = [" 12.5 ", "\t7", "", " ", "n/a", "1e3", "NaN", "-3.", ".25", None, "approx. 720 per statement"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [12.5, 7.0, None, None, None, None, None, -3.0, 0.25, None, None]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got[0] == 0.12 and got[3] == -0.12


def test_strip_removes_tabs(spark):
    df = spark.createDataFrame([("\tYes ",), ("  No\t\t",)], "t string")
    assert [r[0] for r in df.select(strip_ws("t")).collect()] == ["Yes", "No"]


def test_filter_rows_nulls_fail_and_empty_lists(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), (None, 3), ("a", 5)], "k string, v long")
    assert C.filter_rows(df, isin={"k": ["a"]}, between={"v": (1, 4)}).count() == 1
    assert C.filter_rows(df, isin={"k": []}).count() == 4
    assert C.filter_rows(df, isin={"k": []}, empty="none").count() == 0


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert S.exact_quantiles(df, ["x"], [0.5])["x"] == [2.5]


def test_schema_helpers(spark):
    df = spark.createDataFrame([("1", "No", 2.0, "x")], "customer_id string, phone_service string, a double, t string")
    conformed = C.conform_schema(df, ["tenure"], ["multiple_lines", "contract"])
    r = conformed.first()
    assert r["tenure"] == 0.0 and r["multiple_lines"] == "No phone service" and r["contract"] == "No"
    aligned = C.align_features(df, ["b", "a"], keep=["customer_id"])
    assert aligned.columns == ["customer_id", "b", "a"] and aligned.first()["b"] == 0.0
    roles = C.select_roles(df, label="t", id_cols=["customer_id"])
    assert roles.columns == ["customer_id", "phone_service", "a", "t"]
    norm = C.normalize_categories(spark.createDataFrame([(" No internet service\t",)], "s string"), ["s"],
                                  {"No internet service": "No"})
    assert norm.first()["s"] == "No"
    derived = C.fill_derived(spark.createDataFrame([(" ", 2, 3.5), ("9.5", 1, 1.0)], "t string, n long, m double"),
                             "t", ["n", "m"])
    assert [r["t"] for r in derived.collect()] == [7.0, 9.5]


def test_top_k_and_attach(spark):
    df = spark.createDataFrame([(str(i), float(i % 7)) for i in range(50)], "id string, s double")
    top = top_k(df, [F.col("s").desc(), F.col("id")], 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5] and all(r["s"] == 6.0 for r in top[:5])
    joined = attach_scores(df.select("id"), df.where(F.col("s") > 3), "id")
    assert joined.count() == 50 and joined.where(F.col("s").isNull()).count() > 0


@pytest.mark.parametrize("lo,hi,step", [(0, 72, 5.0), (18.25, 118.75, 5.0), (3.0, 3.0, 1.0), (0.0, 0.9, 0.05)])
def test_nice_step(lo, hi, step):
    assert S.nice_step(lo, hi, 30) == pytest.approx(step)


def test_rows_without_a_class_are_split_and_folded(spark):
    from churnforge.operators.sampling import split_rows, stratified_folds

    df = spark.createDataFrame([(i, None if i % 5 == 0 else i % 2) for i in range(100)], "id int, label int")
    parts = split_rows(df, "id", [0.2], ["train", "test"], stratify="label")
    assert parts.count() == 100 and parts.where("split = 'test' and label is null").count() == 4
    assert stratified_folds(df, "id", "label").where("fold is not null").count() == 100


def test_decimals_are_finite(spark):
    from churnforge.functions.columns import parse_decimal

    df = spark.createDataFrame([("9" * 400,), (" 12.5\t",), ("1e5",)], "v string")
    assert [r[0] for r in df.select(parse_decimal("v")).collect()] == [None, 12.5, None]


def test_histogram_counts_follow_the_edges_shown(spark):
    from churnforge.operators.stats import histogram

    values = [18.25 + i * 0.05 for i in range(2001)]
    bins = histogram(spark.createDataFrame([(v,) for v in values], "v double"), ["v"]).collect()
    assert sum(b["count"] for b in bins) == len(values)
    for b in bins:
        assert b["count"] == sum(b["lower"] <= v < b["upper"] or (b["bin"] == 30 and v >= b["upper"]) for v in values)
