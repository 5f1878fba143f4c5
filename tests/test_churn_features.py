"""Churn preparation, splits, folds and samples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnforge.operators import sampling as SM
from churnforge.plans import churn_features as CF
from tests.sqlcheck import assert_matches_sql


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_prepared_features_match_sql(spark, which, odd_dir, sf_mid):
    base = odd_dir if which == "odd" else sf_mid
    out = CF.prepare_churn_features(spark, base)
    assert out.select("feature").distinct().count() == 27
    assert_matches_sql(out, CF.PREPARE_CHURN_FEATURES_SQL, base)


def test_split_sizes_and_strata(spark, odd_dir):
    out = CF.stratified_split(spark, odd_dir)
    n = out.count()
    sizes = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    test = math.ceil(0.2 * n)
    assert sizes["test"] == test
    assert sizes["validation"] == math.ceil(0.25 * (n - test))
    share = out.where(F.col("churn") == 1).count() / n
    for r in out.groupBy("split").agg(F.count("*").alias("k"), F.sum("churn").alias("pos")).collect():
        assert abs(r["pos"] - r["k"] * share) < 1


def test_split_ignores_partitioning(spark, odd_dir):
    from churnforge.plans.explore import cleaned_subscribers
    lab = cleaned_subscribers(spark, odd_dir, fill_total=False).where(F.col("churn").isin(0, 1)).select(
        "customer_id", "churn")
    a = SM.split_rows(lab.repartition(3), "customer_id", [0.2, 0.25], ["train", "test", "validation"], "churn")
    b = SM.split_rows(lab.repartition(11, "churn"), "customer_id", [0.2, 0.25], ["train", "test", "validation"],
                      "churn")
    assert a.exceptAll(b).count() == 0


def test_folds_balanced(spark, odd_dir):
    out = CF.stratified_folds(spark, odd_dir)
    for cls in (0, 1):
        counts = [r["count"] for r in out.where(F.col("churn") == cls).groupBy("fold").count().collect()]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_sample_is_exact_and_stable(spark, odd_dir):
    a = CF.sample_customers(spark, odd_dir)
    assert a.count() == 1000 and a.select("customer_id").distinct().count() == 1000
    from churnforge.operators.clean import dedupe
    from churnforge.sources.tables import read_table
    subs = dedupe(read_table(spark, odd_dir, "subscribers"), ["customer_id"]).repartition(7)
    b = SM.sample_rows(subs, "customer_id", 1000).select(*a.columns)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_class_quotas_within_one():
    q = SM.class_quotas({0: 2213, 1: 797}, SM.holdout_sizes(3010, [0.2, 0.25]))
    sizes = SM.holdout_sizes(3010, [0.2, 0.25])
    for s, size in enumerate(sizes):
        assert q[0][s] + q[1][s] == size
        assert abs(q[1][s] - size * 797 / 3010) < 1
