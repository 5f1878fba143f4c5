"""Fitted models and bundles: laws that hold whatever the fitted values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from churnforge.operators import models as MD


def test_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=400) > 0).astype(float)
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense(r), float(t)) for r, t in zip(x, y)], ["features", "label"])
    model = MD.fit_logistic(df, C=1.0).model
    # Newton's method on sum(log loss) + 0.5 * |w|^2 (intercept not penalised).
    xa = np.hstack([x, np.ones((400, 1))])
    w = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y) + np.r_[w[:3], 0.0]
        h = xa.T @ (xa * (p * (1 - p))[:, None]) + np.diag([1.0, 1.0, 1.0, 0.0])
        w -= np.linalg.solve(h, g)
    assert np.allclose(model.coefficients.toArray(), w[:3], atol=1e-4)
    assert model.intercept == pytest.approx(w[3], abs=1e-4)


def test_rbf_svm_separates_rings(spark):
    rng = np.random.default_rng(0)
    n = 400
    r = np.r_[rng.uniform(0, 1, n // 2), rng.uniform(2, 3, n // 2)]
    t = rng.uniform(0, 2 * np.pi, n)
    pts = np.c_[r * np.cos(t), r * np.sin(t)]
    lab = np.r_[np.zeros(n // 2), np.ones(n // 2)]
    df = spark.createDataFrame([(str(i), [float(a), float(b)], float(c)) for i, ((a, b), c) in
                                enumerate(zip(pts, lab))], "customer_id string, features_arr array<double>, label double")
    model = MD.fit_rbf_svm(df, C=10.0, gamma=1.0, components=200)
    scored = model.score(df).collect()
    acc = np.mean([(s["score"] >= 0.5) == (s["label"] == 1.0) for s in scored])
    assert acc > 0.9
    assert model.platt_a > 0


def test_variance_decreases_of_one_tree(spark, tmp_path):
    # Feature 0 splits four rows each from the others, then feature 1 splits one half: variances 6.75, 1 and 0.
    rows = [([0.0, 0.0], 0.0), ([0.0, 1.0], 2.0), ([1.0, 0.0], 6.0), ([1.0, 1.0], 6.0)] * 2
    df = spark.createDataFrame(rows, "x array<double>, label double").withColumn("features", array_to_vector("x"))
    tree = RandomForestRegressor(numTrees=1, bootstrap=False, featureSubsetStrategy="all").fit(df)
    found = {r.feature: r.decrease for r in MD.variance_decreases(spark, tree, f"{tmp_path}/forest").collect()}
    assert found == pytest.approx({0: 8 * 6.75 - 4 * 1, 1: 4 * 1})


def test_rows_spread_over_more_tasks_as_their_features_grow(spark):
    rows = spark.range(1000).coalesce(1)
    most = MD.MAPPED_BYTES // 1000
    assert MD.spread_rows(rows, 1000, most).rdd.getNumPartitions() == 1
    many = MD.spread_rows(rows, 1000, 100 * most)
    assert many.rdd.getNumPartitions() >= 100 and many.count() == 1000


def jobs_of(spark, name, action):
    """The number of Spark jobs that ``action`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        action()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setJobGroup("", "")


def random_rows(spark, rows=3000):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(rows, 6))
    y = (np.abs(x[:, 0]) + x[:, 1] + rng.normal(size=rows) > 1).astype(float)
    return x, y, spark.createDataFrame([(str(i), a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                                       "customer_id string, features_arr array<double>, label double")


def test_svm_plane_has_the_least_hinge_loss(spark):
    x, y, df = random_rows(spark)
    model = MD.fit_rbf_svm(df, C=1.0, components=60)
    z = np.column_stack([MD.fourier_features(x, model.weights, model.offsets), np.ones(len(x))])

    def loss(w):
        return np.maximum(1 - (2 * y - 1) * (z @ w), 0).sum() + (w[:-1] ** 2).sum() / 2

    least = loss(model.plane)
    rng = np.random.default_rng(6)
    assert all(loss(model.plane + size * rng.normal(size=61)) > 0.998 * least for size in (0.01, 0.1, 1.0) for _ in range(50))
    other = MD.LogisticRegression(featuresCol="z").fit(
        spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(z[:, :-1], y)], "a array<double>, label double")
        .withColumn("z", array_to_vector("a")))
    assert least < loss(np.append(other.coefficients.toArray(), other.intercept))


def test_lasso_takes_few_passes_and_meets_its_conditions(spark):
    x, y, df = random_rows(spark)
    found = []
    assert jobs_of(spark, "lasso", lambda: found.append(MD.lasso_coefficients(df, C=0.02))) < 60
    w, intercept = found[0], 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w + intercept)))
        intercept -= (p - y).sum() / (p * (1 - p)).sum()
    slope = x.T @ (1 / (1 + np.exp(-(x @ w + intercept))) - y)
    # At the optimum the loss falls by the penalty's slope for weights in use, and by no more for the others.
    assert 0 < (w != 0).sum() < len(w)
    assert np.allclose(slope[w != 0], -50 * np.sign(w[w != 0]), atol=0.05) and (np.abs(slope[w == 0]) <= 50.05).all()
