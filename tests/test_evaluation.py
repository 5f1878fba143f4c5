"""Evaluation jobs agree with their SQL statements; metric operators match hand-worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnforge.operators import metrics as M
from churnforge.plans import evaluation as V
from tests.sqlcheck import assert_matches_sql

CASES = [
    ("confusion_matrix", V.confusion_matrix, V.CONFUSION_MATRIX_SQL),
    ("binary_metrics", V.binary_metrics, V.BINARY_METRICS_SQL),
    ("classification_report", V.classification_report, V.CLASSIFICATION_REPORT_SQL),
    ("roc_curve", V.roc_curve, V.ROC_CURVE_SQL),
    ("pr_curve", V.pr_curve, V.PR_CURVE_SQL),
    ("roc_auc", V.roc_auc, V.ROC_AUC_SQL),
    ("average_precision", V.average_precision, V.AVERAGE_PRECISION_SQL),
    ("log_loss", V.log_loss, V.LOG_LOSS_SQL),
    ("best_f1_threshold", V.best_f1_threshold, V.BEST_F1_THRESHOLD_SQL),
    ("recall_target_threshold", V.recall_target_threshold, V.RECALL_TARGET_THRESHOLD_SQL),
    ("tuned_threshold_evaluation", V.tuned_threshold_evaluation, V.TUNED_THRESHOLD_EVALUATION_SQL),
    ("scenario_impact", V.scenario_impact, V.SCENARIO_IMPACT_SQL),
    ("model_leaderboard", V.model_leaderboard, V.MODEL_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_job_matches_sql(spark, name, job, sql, which, odd_dir, sf_mid):
    base = odd_dir if which == "odd" else sf_mid
    assert_matches_sql(job(spark, base), sql, base)


# Ten labelled scores used for hand-checked metric values.
LABELS = [1, 0, 1, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.7, 0.5, 0.5, 0.4, 0.35, 0.2, 0.1, 0.1]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [(1, "test", s, y) for s, y in zip(SCORES, LABELS)]
    return spark.createDataFrame(rows, "model_id long, split string, score double, label int")


def test_metrics_at_half(ten):
    r = M.binary_metrics(M.confusion_counts(ten, ["model_id"], 0.5), ["model_id"]).first()
    assert r["accuracy"] == pytest.approx(0.7)
    assert r["precision"] == pytest.approx(0.6)
    assert r["recall"] == pytest.approx(0.75)
    assert r["f1"] == pytest.approx(2 / 3)


def test_areas_and_loss(ten):
    a = M.areas(M.curve_points(ten, ["model_id"]), ["model_id"]).first()
    assert a["roc_auc"] == pytest.approx(0.770833, abs=1e-6)
    assert a["average_precision"] == pytest.approx(0.709524, abs=1e-6)
    ll = M.log_loss(ten, ["model_id"]).first()
    assert ll["log_loss"] == pytest.approx(0.545228, abs=1e-6)


def test_best_f1_on_grid(ten):
    b = M.best_f1_threshold(M.threshold_sweep(ten, ["model_id"]), ["model_id"]).first()
    assert b["grid_index"] == 41
    assert b["threshold"] == pytest.approx(0.205)
    assert b["f1"] == pytest.approx(0.727273, abs=1e-6)


def test_cumsum_is_independent_of_bucket_count(ten):
    counts = M.score_counts(ten, ["model_id"])
    a = {r["score"]: r["cum_pos"] for r in M.descending_cumsum(counts, ["model_id"], "score", ["pos"], 2).collect()}
    b = {r["score"]: r["cum_pos"] for r in M.descending_cumsum(counts, ["model_id"], "score", ["pos"], 4096).collect()}
    assert a == b
    assert a[0.1] == 4


def test_grid_index_matches_double_grid(spark):
    df = spark.range(0, 201).select((F.col("id") * F.lit(0.005)).alias("score"), F.col("id").alias("i"))
    bad = df.where(M.grid_index(F.col("score")) != F.col("i")).count()
    assert bad == 0


@pytest.mark.parametrize("name,job,sql", [
    ("calibration_curve", V.calibration_curve, V.CALIBRATION_CURVE_SQL),
    ("score_lift_deciles", V.score_lift_deciles, V.SCORE_LIFT_DECILES_SQL),
], ids=["calibration_curve", "score_lift_deciles"])
def test_added_views_match_sql(spark, name, job, sql, sf_mid):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)
