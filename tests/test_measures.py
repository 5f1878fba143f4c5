"""Exact quantiles, recoding, model measures and permutation importance on small tables made for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from churnforge.functions.columns import binarize_label
from churnforge.operators.clean import recode
from churnforge.operators.evaluators import ScoreEvaluator
from churnforge.operators.importance import permutation_importance, permuted_rows
from churnforge.operators.stats import quantile_table
from churnforge.plans import churn_features
from tests.sqlcheck import assert_matches_sql


def test_quantiles_equal_sorted_columns(spark):
    rng = random.Random(1)
    values = {"wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(999)], "narrow": [rng.gauss(50, 1) for _ in range(999)],
              "tied": [rng.choice([0.0, -0.0, 1.0, 7.5]) for _ in range(999)], "one": [3.0] + [None] * 998, "none": [None] * 999}
    rows = [(n % 2 or None, *row) for n, row in enumerate(zip(*values.values()))]
    df = spark.createDataFrame(rows, "half int, " + ", ".join(f"{name} double" for name in values))
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = {(r.half, r.column_name): r.q for r in quantile_table(df, list(values), probs, ["half"]).collect()}
    for half in (1, None):
        for place, name in enumerate(values, 1):
            column = [row[place] for row in rows if row[0] == half and row[place] is not None]
            if column:
                assert found.pop((half, name)) == pytest.approx(np.quantile(column, probs), rel=1e-12)
    assert not found
    endless = spark.createDataFrame([(math.inf,), (-math.inf,), (5.0,), (math.nan,), (6.0,)], "x double")
    assert quantile_table(endless, ["x"], [0.0, 0.25, 0.5, 0.75]).first().q == [-math.inf, 5.0, 6.0, math.inf]


def test_recode_keeps_unlisted_values(spark):
    df = spark.createDataFrame([("Yes", 1, "a"), ("1", 0, "b"), ("maybe", 5, None)], "flag string, number int, kept string")
    rows = recode(df, {"flag": {"Yes": 1, "No": 0}, "number": {1: "Yes", 0: "No"}, "kept": {"a": "z"}}).collect()
    assert [tuple(r) for r in rows] == [(1, "Yes", "z"), (1, "No", "b"), (None, "5", None)]


def test_labels_of_any_type(spark):
    df = spark.createDataFrame([(" YES ", 1.9, True), ("2", 0.0, False), (None, None, None)], "t string, d double, b boolean")
    assert [tuple(r) for r in df.select(*map(binarize_label, df.columns)).collect()] == [(1, 1, 1), (0, 0, 0), (0, None, 0)]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_stacked_inputs_match_sql(spark, which, odd_dir, sf_mid):
    base = odd_dir if which == "odd" else sf_mid
    assert_matches_sql(churn_features.stack_model_inputs(spark, base), churn_features.STACK_MODEL_INPUTS_SQL, base)


@pytest.fixture(scope="module")
def points(spark):
    """Rows whose label follows ``a`` strongly, ``b`` weakly and ``c`` not at all."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 3))
    label = (x @ [3, 1, 0] + rng.normal(size=600) > 0).astype(float)
    rows = [(n, *map(float, row), float(y)) for n, (row, y) in enumerate(zip(x, label))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, label double").withColumn(
        "features", array_to_vector(F.array("a", "b", "c"))).persist()


@pytest.mark.parametrize("measure", ["roc_auc", "f1", "log_loss"])
def test_cross_validation_picks_as_a_loop_by_hand(points, measure):
    folded = points.withColumn("fold", (F.col("id") % 3).cast("int"))
    model, evaluator = LogisticRegression(), ScoreEvaluator(measure=measure)
    grid = ParamGridBuilder().addGrid(model.regParam, [5.0, 0.01]).build()
    found = CrossValidator(estimator=model, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold", numFolds=3).fit(folded)
    by_hand = []
    for params in grid:
        values = []
        for fold in range(3):
            held = model.fit(folded.where(F.col("fold") != fold), params).transform(folded.where(F.col("fold") == fold))
            score, y = (np.array(v) for v in zip(*[(r.probability[1], r.label) for r in held.collect()]))
            hits = score >= 0.5
            above = (score[y == 1][:, None] > score[y == 0]).mean() + (score[y == 1][:, None] == score[y == 0]).mean() / 2
            values.append({"roc_auc": above, "f1": 2 * (hits & (y == 1)).sum() / (hits.sum() + y.sum()),
                           "log_loss": -np.mean(np.where(y == 1, np.log(score), np.log(1 - score)))}[measure])
        by_hand.append(np.mean(values))
    assert found.avgMetrics == pytest.approx(by_hand)
    best = int(np.argmin(by_hand) if measure == "log_loss" else np.argmax(by_hand))
    assert found.bestModel.getRegParam() == grid[best][model.regParam]


def test_measures_without_a_value(spark):
    rows = spark.createDataFrame([(1.0, 0.5)], "label double, p double").select("label", array_to_vector(F.array(1 - F.col("p"), "p")).alias("probability"))
    assert math.isnan(ScoreEvaluator(measure="roc_auc").evaluate(rows))
    assert math.isnan(ScoreEvaluator(measure="log_loss").evaluate(rows.limit(0)))
    with pytest.raises(ValueError):
        ScoreEvaluator(measure="other").evaluate(rows)


def test_permutations_move_one_column(points):
    found = permuted_rows(points, "id", "label", ["a", "b", "c"], 2, 1).toPandas()
    own = points.select("id", "a", "b", "c").toPandas().set_index("id")
    for (name, _), rows in found.groupby(["shuffled", "repeat"]):
        rows = rows.set_index("id").loc[own.index]
        assert (rows[name] != own[name]).all() and sorted(rows[name]) == sorted(own[name])
        assert all((rows[c] == own[c]).all() for c in own if c != name)


def test_importance_by_three_measures(points):
    score = lambda rows: rows.withColumn("score", 1 / (1 + F.exp(-3 * F.col("a") - F.col("b"))))
    found = permutation_importance(points, score, "id", ["a", "b", "c"]).toPandas().set_index("group_name")
    for loss in ("auc_loss", "f1_loss", "log_loss_rise"):
        assert found.loc["a", loss] > found.loc["b", loss] > found.loc["c", loss] == pytest.approx(0, abs=1e-12)
