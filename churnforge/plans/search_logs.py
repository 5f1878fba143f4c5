"""Jobs over hyperparameter search logs: halving schedules, per-run bests, method comparison.

Logs have one row per trial and fold; rows logged twice are exact copies and
count once. A trial's score is the mean of its non-null fold F1 values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.columns import round_half_even
from churnforge.operators.clean import dedupe
from churnforge.sources.tables import read_table

PARAMS = ["max_depth", "n_estimators", "svm_c", "svm_gamma"]


def trial_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe(read_table(spark, base_dir, "search_trials"), ["run_id", "trial", "fold"])


def trial_scores(rows: DataFrame) -> DataFrame:
    """One row per run and trial: round, resource, parameters, CV mean and population std of F1."""
    return rows.groupBy("run_id", "method", "trial").agg(
        F.max("search_round").alias("search_round"), F.max("resource").alias("resource"),
        *[F.first(p, ignorenulls=True).alias(p) for p in PARAMS],
        F.avg("f1").alias("cv_mean"), F.stddev_pop("f1").alias("cv_std"))


def search_schedule(rows: DataFrame) -> DataFrame:
    """Per run and halving round: candidates, largest resource, best trial mean F1 to 4 places.

    A trial's mean F1 is over all its folds; it is a candidate of every round
    its rows name (a row without a round forms its own group).
    """
    means = rows.groupBy("run_id", "trial").agg(F.avg("f1").alias("cv_mean"))
    per_round = rows.groupBy("run_id", "search_round", "trial").agg(F.max("resource").alias("resource"))
    joined = per_round.join(means, ["run_id", "trial"])
    return joined.groupBy("run_id", "search_round").agg(
        F.count(F.lit(1)).alias("candidates"), F.max("resource").alias("max_resource"),
        round_half_even(F.max("cv_mean"), 4).alias("best_mean_f1"))


def search_round_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates, budget and best CV F1 of every successive-halving round of every run."""
    return search_schedule(trial_rows(spark, base_dir).where(F.col("method") == "halving"))


SEARCH_ROUND_SCHEDULE_SQL = """
WITH d AS (SELECT DISTINCT * FROM search_trials WHERE method = 'halving'),
m AS (SELECT run_id, trial, avg(f1) AS m FROM d GROUP BY ALL),
t AS (SELECT run_id, search_round, trial, max(resource) AS resource FROM d GROUP BY ALL)
SELECT run_id, search_round, count(*) AS candidates, max(resource) AS max_resource,
       round_even(max(m) * 10000, 0) / 10000 AS best_mean_f1
FROM t JOIN m USING (run_id, trial) GROUP BY ALL"""


def run_summary(rows: DataFrame) -> DataFrame:
    """Per run: best trial (highest CV mean, ties to the lower trial), its parameters and spread, effort."""
    trials = trial_scores(rows)
    last_round = trials.groupBy("run_id").agg(F.max("search_round").alias("last_round"))
    # One row per run: small next to the trials.
    cands = trials.join(last_round, "run_id").where(
        F.col("cv_mean").isNotNull()
        & ((F.col("method") != "halving") | (F.col("search_round") == F.col("last_round"))))
    best = cands.groupBy("run_id").agg(F.min_by(
        F.struct(F.col("trial").alias("best_trial"), *PARAMS, "cv_mean", "cv_std"),
        F.struct((-F.col("cv_mean")).alias("m"), F.col("trial"))).alias("b"))
    effort = rows.groupBy("run_id", "method").agg(
        F.count(F.lit(1)).alias("evaluations"), F.sum("seconds").alias("total_seconds"))
    return effort.join(best, "run_id", "left").select(
        "run_id", "method", "b.best_trial", *[f"b.{p}" for p in PARAMS], "b.cv_mean", "b.cv_std",
        "evaluations", "total_seconds")


def search_method_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best parameters, CV mean and spread, evaluations and time of every search run."""
    return run_summary(trial_rows(spark, base_dir))


_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM search_trials),
t AS (SELECT run_id, method, trial, max(search_round) AS search_round, any_value(max_depth) AS max_depth,
        any_value(n_estimators) AS n_estimators, any_value(svm_c) AS svm_c, any_value(svm_gamma) AS svm_gamma,
        avg(f1) AS cv_mean, stddev_pop(f1) AS cv_std FROM d GROUP BY ALL),
lr AS (SELECT run_id, max(search_round) AS last_round FROM t GROUP BY run_id),
b AS (SELECT t.* FROM t JOIN lr USING (run_id)
      WHERE cv_mean IS NOT NULL AND (method <> 'halving' OR search_round = last_round)
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY cv_mean DESC, trial) = 1),
e AS (SELECT run_id, method, count(*) AS evaluations, sum(seconds) AS total_seconds FROM d GROUP BY ALL),
s AS (SELECT e.run_id, e.method, b.trial AS best_trial, b.max_depth, b.n_estimators, b.svm_c, b.svm_gamma,
        b.cv_mean, b.cv_std, e.evaluations, e.total_seconds FROM e LEFT JOIN b USING (run_id))"""

SEARCH_METHOD_SUMMARY_SQL = _SUMMARY_SQL + "\nSELECT * FROM s"


def search_method_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per method: runs, evaluations, mean and max best CV F1, mean seconds per run."""
    s = run_summary(trial_rows(spark, base_dir))
    return s.groupBy("method").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("evaluations").alias("evaluations"),
        F.avg("cv_mean").alias("mean_best_f1"), F.max("cv_mean").alias("max_best_f1"),
        F.avg("total_seconds").alias("mean_seconds"))


SEARCH_METHOD_COMPARISON_SQL = _SUMMARY_SQL + """
SELECT method, count(*) AS runs, sum(evaluations)::BIGINT AS evaluations, avg(cv_mean) AS mean_best_f1,
       max(cv_mean) AS max_best_f1, avg(total_seconds) AS mean_seconds FROM s GROUP BY method"""
