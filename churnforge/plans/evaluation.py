"""Evaluation jobs over the past batch scores of every model, per split.

Scored rows are the distinct, valid scores of ``churn_scores`` joined to the
customers' yes/no churn label. The registry ``churn_models`` (one row per
model) supplies each model's own decision threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnforge import presets as P
from churnforge.functions.columns import folded, safe_ratio, valid_score
from churnforge.operators import metrics as M
from churnforge.operators.clean import dedupe
from churnforge.operators.relational import broadcast_if_small, bucketed_row_number
from churnforge.plans.sql_text import SCORED_CTE
from churnforge.session import materialize
from churnforge.sources.tables import read_table

GROUP = ["model_id", "split"]
MAX_MODELS = 10_000


def distinct_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct churn_scores rows (copies share model and customer) with a usable score."""
    scores = read_table(spark, base_dir, "churn_scores").select("model_id", P.ID, "split", "score")
    return dedupe(scores, ["model_id", P.ID]).where(valid_score("score"))


def customer_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    subs = dedupe(read_table(spark, base_dir, "subscribers").select(P.ID, "churn"), [P.ID])
    return subs.where(folded("churn").isin("yes", "no")).select(
        P.ID, (folded("churn") == "yes").cast("int").alias("label"))


def scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """(model_id, customer_id, split, score, label) for every labelled, validly scored customer."""
    scores = distinct_scores(spark, base_dir).select("model_id", P.ID, "split", "score")
    return scores.join(customer_labels(spark, base_dir), P.ID)


def models(spark: SparkSession, base_dir: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, base_dir, "churn_models"), MAX_MODELS)


def with_model_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    m = models(spark, base_dir).select("model_id", "model_name", "threshold")
    return scored_rows(spark, base_dir).join(m, "model_id")


def own_threshold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.confusion_counts(with_model_threshold(spark, base_dir), GROUP, F.col("threshold"))


# --- threshold-based metrics ----------------------------------------------------

def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four cells per model and split at each model's threshold, with shares of the actual class."""
    return M.confusion_matrix(own_threshold_counts(spark, base_dir), GROUP)


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1, specificity, FPR, FNR per model and split."""
    return M.binary_metrics(own_threshold_counts(spark, base_dir), GROUP)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means."""
    return M.classification_report(own_threshold_counts(spark, base_dir), GROUP)


_COUNTS_SQL = f"""WITH {SCORED_CTE},
t AS (SELECT s.*, m.threshold, (s.score >= m.threshold)::INT AS pred FROM scored s JOIN churn_models m USING (model_id)),
k AS (SELECT model_id, split, count(*) AS rows,
        count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp, count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp,
        count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn, count(*) FILTER (WHERE pred = 0 AND label = 0) AS tn
      FROM t GROUP BY ALL)"""


def _r(num: str, den: str) -> str:
    return f"coalesce(({num})::DOUBLE / nullif({den}, 0), 0.0)"


BINARY_METRICS_SQL = f"""{_COUNTS_SQL}
SELECT model_id, split, rows, {_r('tp + tn', 'rows')} AS accuracy, {_r('tp', 'tp + fp')} AS precision,
  {_r('tp', 'tp + fn')} AS recall, {_r('2 * tp', '2 * tp + fp + fn')} AS f1, {_r('tn', 'tn + fp')} AS specificity,
  {_r('fp', 'fp + tn')} AS fpr, {_r('fn', 'fn + tp')} AS fnr FROM k"""

CONFUSION_MATRIX_SQL = f"""{_COUNTS_SQL}
SELECT model_id, split, 0 AS actual, 0 AS predicted, tn AS rows, {_r('tn', 'tn + fp')} AS share FROM k
UNION ALL SELECT model_id, split, 0, 1, fp, {_r('fp', 'tn + fp')} FROM k
UNION ALL SELECT model_id, split, 1, 0, fn, {_r('fn', 'fn + tp')} FROM k
UNION ALL SELECT model_id, split, 1, 1, tp, {_r('tp', 'fn + tp')} FROM k"""

CLASSIFICATION_REPORT_SQL = f"""{_COUNTS_SQL},
c AS (SELECT *, {_r('tp', 'tp + fp')} AS p1, {_r('tp', 'tp + fn')} AS r1, {_r('2 * tp', '2 * tp + fp + fn')} AS f1_1,
        {_r('tn', 'tn + fn')} AS p0, {_r('tn', 'tn + fp')} AS r0, {_r('2 * tn', '2 * tn + fn + fp')} AS f1_0,
        tp + fn AS s1, tn + fp AS s0 FROM k)
SELECT model_id, split, '0' AS entry, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM c
UNION ALL SELECT model_id, split, '1', p1, r1, f1_1, s1 FROM c
UNION ALL SELECT model_id, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, rows FROM c
UNION ALL SELECT model_id, split, 'weighted avg', {_r('p0 * s0 + p1 * s1', 'rows')}, {_r('r0 * s0 + r1 * s1', 'rows')},
  {_r('f1_0 * s0 + f1_1 * s1', 'rows')}, rows FROM c
UNION ALL SELECT model_id, split, 'accuracy', NULL, NULL, {_r('tp + tn', 'rows')}, rows FROM c"""


# --- curves and areas -------------------------------------------------------------

def curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.curve_points(scored_rows(spark, base_dir), GROUP)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """FPR and TPR at every distinct score of each model and split, from the origin."""
    return M.roc_curve(curve_points(spark, base_dir), GROUP)


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall at every distinct score of each model and split."""
    return M.pr_curve(curve_points(spark, base_dir), GROUP)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC-AUC, ties counting half, per model and split."""
    return M.areas(curve_points(spark, base_dir), GROUP).select(*GROUP, "positives", "negatives", "roc_auc")


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step-wise area under the precision-recall curve per model and split."""
    return M.areas(curve_points(spark, base_dir), GROUP).select(*GROUP, "average_precision")


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean binary cross-entropy of the scores per model and split."""
    return M.log_loss(scored_rows(spark, base_dir), GROUP)


_POINTS_SQL = f"""WITH {SCORED_CTE},
d AS (SELECT model_id, split, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM scored GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
             sum(pos) OVER (PARTITION BY model_id, split) AS P, sum(neg) OVER (PARTITION BY model_id, split) AS N
      FROM d WINDOW w AS (PARTITION BY model_id, split ORDER BY score DESC))"""

ROC_CURVE_SQL = f"""{_POINTS_SQL}
SELECT model_id, split, score AS threshold, cum_neg / N AS fpr, cum_pos / P AS tpr FROM c WHERE P > 0 AND N > 0
UNION ALL SELECT DISTINCT model_id, split, NULL::DOUBLE, 0.0, 0.0 FROM c WHERE P > 0 AND N > 0"""

PR_CURVE_SQL = f"""{_POINTS_SQL}
SELECT model_id, split, score AS threshold, cum_pos / (cum_pos + cum_neg) AS precision, cum_pos / P AS recall
FROM c WHERE P > 0"""

ROC_AUC_SQL = f"""WITH {SCORED_CTE},
pn AS (SELECT model_id, split, count(*) FILTER (WHERE label = 1) AS positives,
              count(*) FILTER (WHERE label = 0) AS negatives FROM scored GROUP BY ALL),
pairs AS (SELECT p.model_id, p.split,
            sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
          FROM scored p JOIN scored n ON p.model_id = n.model_id AND p.split = n.split AND p.label = 1 AND n.label = 0
          GROUP BY ALL)
SELECT model_id, split, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS roc_auc
FROM pn LEFT JOIN pairs USING (model_id, split)"""

AVERAGE_PRECISION_SQL = f"""{_POINTS_SQL}
SELECT model_id, split, CASE WHEN max(P) > 0 THEN sum(pos * cum_pos / (cum_pos + cum_neg)) / max(P) END
  AS average_precision FROM c GROUP BY ALL"""

LOG_LOSS_SQL = f"""WITH {SCORED_CTE},
p AS (SELECT *, least(greatest(score, 2.220446049250313e-16), 1 - 2.220446049250313e-16) AS q FROM scored)
SELECT model_id, split, count(*) AS rows, avg(-(label * ln(q) + (1 - label) * ln(1 - q))) AS log_loss
FROM p GROUP BY ALL"""


# --- thresholds -----------------------------------------------------------------

def sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.threshold_sweep(scored_rows(spark, base_dir), GROUP)


def best_f1_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 201-point grid threshold with the highest F1 per model and split."""
    return M.best_f1_threshold(sweep(spark, base_dir), GROUP)


def recall_target_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest-F1 grid threshold among those with recall >= 0.75, per model and split."""
    return M.recall_target_threshold(sweep(spark, base_dir), GROUP, 0.75)


_SWEEP_SQL = f"""WITH {SCORED_CTE},
g AS (SELECT range::INTEGER AS grid_index, range * 0.005 AS threshold FROM range(0, 201)),
k AS (SELECT model_id, split, grid_index, threshold,
        count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
        count(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
        count(*) FILTER (WHERE score < threshold AND label = 1) AS fn
      FROM scored, g GROUP BY ALL),
sw AS (SELECT model_id, split, grid_index, threshold, {_r('2 * tp', '2 * tp + fp + fn')} AS f1,
         {_r('tp', 'tp + fp')} AS precision, {_r('tp', 'tp + fn')} AS recall FROM k)"""

BEST_F1_THRESHOLD_SQL = f"""{_SWEEP_SQL}
SELECT model_id, split, grid_index, threshold, f1, precision, recall FROM sw
QUALIFY row_number() OVER (PARTITION BY model_id, split ORDER BY f1 DESC, grid_index) = 1"""

RECALL_TARGET_THRESHOLD_SQL = f"""{_SWEEP_SQL},
b AS (SELECT model_id, split, threshold, f1, recall FROM sw WHERE recall >= 0.75
      QUALIFY row_number() OVER (PARTITION BY model_id, split ORDER BY f1 DESC, grid_index) = 1),
grp AS (SELECT DISTINCT model_id, split FROM scored)
SELECT model_id, split, coalesce(b.threshold, 0.5) AS threshold, coalesce(b.f1, -1.0) AS f1, b.recall
FROM grp LEFT JOIN b USING (model_id, split)"""


def tuned_threshold_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold tuned on validation F1, then quality on validation and test at that threshold.

    The scored rows are reduced once to counts per distinct score; the sweep,
    the confusion counts and the areas all read that smaller table.
    """
    scored = scored_rows(spark, base_dir).where(F.col("split").isin("validation", "test"))
    points = M.curve_points(scored, GROUP).transform(materialize)
    val = points.where(F.col("split") == "validation")
    tuned = M.best_f1_threshold(M.threshold_sweep(val, ["model_id"], counted=True), ["model_id"]).select(
        "model_id", F.col("threshold").alias("tuned"))
    # One row per model: bounded by the registry size.
    thr = points.select("model_id").distinct().join(tuned, "model_id", "left").select(
        "model_id", F.coalesce("tuned", F.lit(0.5)).alias("threshold_used"))
    with_t = points.join(F.broadcast(thr), "model_id")
    counts = M.counts_at_threshold(with_t, [*GROUP, "threshold_used"], F.col("threshold_used"))
    quality = M.binary_metrics(counts, [*GROUP, "threshold_used"])
    ar = M.areas(points, GROUP)
    return quality.join(ar, GROUP).select(*GROUP, "threshold_used", "accuracy", "precision", "recall", "f1",
                                          "roc_auc", "average_precision")


TUNED_THRESHOLD_EVALUATION_SQL = f"""{_SWEEP_SQL},
tuned AS (SELECT model_id, threshold FROM sw WHERE split = 'validation'
          QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, grid_index) = 1),
e AS (SELECT s.*, coalesce(t.threshold, 0.5) AS threshold_used FROM scored s LEFT JOIN tuned t USING (model_id)
      WHERE s.split IN ('validation', 'test')),
kt AS (SELECT model_id, split, threshold_used, count(*) AS rows,
        count(*) FILTER (WHERE score >= threshold_used AND label = 1) AS tp,
        count(*) FILTER (WHERE score >= threshold_used AND label = 0) AS fp,
        count(*) FILTER (WHERE score < threshold_used AND label = 1) AS fn,
        count(*) FILTER (WHERE score < threshold_used AND label = 0) AS tn FROM e GROUP BY ALL),
d AS (SELECT model_id, split, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM e GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
             sum(pos) OVER (PARTITION BY model_id, split) AS P, sum(neg) OVER (PARTITION BY model_id, split) AS N
      FROM d WINDOW w AS (PARTITION BY model_id, split ORDER BY score DESC)),
a AS (SELECT model_id, split,
        CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
        CASE WHEN max(P) > 0 THEN sum(pos * cum_pos / (cum_pos + cum_neg)) / max(P) END AS average_precision
      FROM c GROUP BY ALL)
SELECT model_id, split, threshold_used, {_r('tp + tn', 'rows')} AS accuracy, {_r('tp', 'tp + fp')} AS precision,
  {_r('tp', 'tp + fn')} AS recall, {_r('2 * tp', '2 * tp + fp + fn')} AS f1, roc_auc, average_precision
FROM kt JOIN a USING (model_id, split)"""


def scenario_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's test quality beside the logistic baseline's, with the differences.

    The baseline's three figures are one row, read once and used as literals.
    """
    # One row per model: computed once, read for the baseline and for the others.
    test = tuned_threshold_evaluation(spark, base_dir).where(F.col("split") == "test").transform(materialize)
    reg = models(spark, base_dir).select("model_id", "model_name", "scenario", "resampling")
    named = test.join(reg, "model_id")
    base = named.where(F.col("model_name") == "logistic_baseline").select(
        "f1", "roc_auc", "average_precision").first()
    b = {k: (base[k] if base is not None else None) for k in ("f1", "roc_auc", "average_precision")}
    others = named.where(F.col("model_name") != "logistic_baseline")
    lit = {k: F.lit(v).cast("double") for k, v in b.items()}
    return others.select(
        "model_id", "scenario", "resampling", "f1", "roc_auc", "average_precision",
        lit["f1"].alias("base_f1"), lit["roc_auc"].alias("base_roc_auc"),
        lit["average_precision"].alias("base_average_precision"), (F.col("f1") - lit["f1"]).alias("delta_f1"),
        (F.col("roc_auc") - lit["roc_auc"]).alias("delta_roc_auc"),
        (F.col("average_precision") - lit["average_precision"]).alias("delta_average_precision"))


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models ranked per split by F1 at their own threshold, with accuracy and ROC-AUC.

    One pass over the scored rows: they are reduced to counts per distinct
    score, from which both the area and the confusion counts at each model's
    threshold follow.
    """
    points = M.curve_points(scored_rows(spark, base_dir), GROUP)
    ar = M.areas(points, GROUP)
    reg = models(spark, base_dir).select("model_id", "model_name", "threshold")
    counts = M.counts_at_threshold(points.join(reg, "model_id"), [*GROUP, "model_name", "threshold"],
                                   F.col("threshold"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    board = counts.join(ar, GROUP).select(
        "model_id", "model_name", "split", "rows", "threshold", safe_ratio(tp + tn, F.col("rows")).alias("accuracy"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"), "roc_auc")
    # At most one row per model and split: a small table.
    w = Window.partitionBy("split").orderBy(F.col("f1").desc(), F.col("model_id"))
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


MODEL_LEADERBOARD_SQL = f"""{_POINTS_SQL},
a AS (SELECT model_id, split,
        CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
      FROM c GROUP BY ALL),
t AS (SELECT s.*, m.model_name, m.threshold FROM scored s JOIN churn_models m USING (model_id)),
k AS (SELECT model_id, model_name, split, threshold, count(*) AS rows,
        count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
        count(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
        count(*) FILTER (WHERE score < threshold AND label = 1) AS fn,
        count(*) FILTER (WHERE score < threshold AND label = 0) AS tn FROM t GROUP BY ALL),
b AS (SELECT model_id, model_name, split, rows, threshold, {_r('tp + tn', 'rows')} AS accuracy,
        {_r('2 * tp', '2 * tp + fp + fn')} AS f1, roc_auc FROM k JOIN a USING (model_id, split))
SELECT *, (row_number() OVER (PARTITION BY split ORDER BY f1 DESC, model_id))::INTEGER AS rank FROM b"""


SCENARIO_IMPACT_SQL = f"""WITH te AS ({TUNED_THRESHOLD_EVALUATION_SQL}),
n AS (SELECT te.*, m.model_name, m.scenario, m.resampling FROM te JOIN churn_models m USING (model_id)
      WHERE split = 'test'),
b AS (SELECT f1 AS base_f1, roc_auc AS base_roc_auc, average_precision AS base_average_precision
      FROM n WHERE model_name = 'logistic_baseline')
SELECT model_id, scenario, resampling, f1, roc_auc, average_precision, base_f1, base_roc_auc,
       base_average_precision, f1 - base_f1 AS delta_f1, roc_auc - base_roc_auc AS delta_roc_auc,
       average_precision - base_average_precision AS delta_average_precision
FROM n LEFT JOIN b ON true WHERE model_name <> 'logistic_baseline'"""


# --- additional views of stored scores ------------------------------------------------

def calibration_curve(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Reliability table per model and split: mean score against observed churn in equal-width score bins."""
    scored = scored_rows(spark, base_dir)
    b = F.least(F.floor(F.col("score") * F.lit(float(bins))) + 1, F.lit(bins)).cast("int")
    return scored.groupBy(*GROUP, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("churn_rate"))


CALIBRATION_CURVE_SQL = f"""WITH {SCORED_CTE}
SELECT model_id, split, least(floor(score * 10) + 1, 10)::INTEGER AS bin, count(*) AS customers,
       avg(score) AS mean_score, avg(label::DOUBLE) AS churn_rate
FROM scored GROUP BY ALL"""


def score_lift_deciles(spark: SparkSession, base_dir: str, groups: int = 10) -> DataFrame:
    """Lift table per model and split: customers ranked by score (ties by id) cut into deciles.

    Most scores fall into one decile whole, so their counts are enough. Only customers whose score lies on
    a boundary are ranked by id, in parts, so a score that very many share fills no task.
    """
    scored = scored_rows(spark, base_dir)
    counts = M.score_counts(scored, GROUP).withColumn("customers", F.col("pos") + F.col("neg"))
    totals = counts.groupBy(*GROUP).agg(F.sum("customers").alias("_n"), F.sum("pos").alias("_pos"))
    placed = M.descending_cumsum(counts, GROUP, "score", ["customers"]).join(F.broadcast(totals), GROUP)
    placed = placed.withColumn("_before", F.col("cum_customers") - F.col("customers"))

    def decile(rank: Column) -> Column:
        return F.ceil(F.lit(float(groups)) * rank / F.col("_n")).cast("int")

    first, last = decile(F.col("_before") + 1), decile(F.col("cum_customers"))
    whole = placed.where(first == last).select(*GROUP, "_n", "_pos", last.alias("decile"), "customers",
                                               F.col("pos").alias("churners"), "score")
    # At most one score for each boundary.
    cut = F.broadcast(placed.where(first < last).select(*GROUP, "score", "_n", "_pos", "_before"))
    ranked = bucketed_row_number(scored.join(cut, [*GROUP, "score"]), [F.col(P.ID)], F.substring(P.ID, 1, 4),
                                 [*GROUP, "score"], "_rank")
    single = ranked.select(*GROUP, "_n", "_pos", decile(F.col("_before") + F.col("_rank")).alias("decile"),
                           F.lit(1).alias("customers"), F.col("label").alias("churners"), "score")
    per = whole.union(single).groupBy(*GROUP, "decile", "_n", "_pos").agg(
        F.sum("customers").alias("customers"), F.sum("churners").alias("churners"), F.min("score").alias("min_score"))
    w = Window.partitionBy(*GROUP).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        *GROUP, "decile", "customers", F.col("churners").cast("bigint").alias("churners"), "min_score",
        (F.col("churners") / F.col("customers")).alias("churn_rate"),
        (F.sum("churners").over(w) / F.col("_pos")).alias("cumulative_capture"),
        ((F.col("churners") / F.col("customers")) / (F.col("_pos") / F.col("_n"))).alias("lift"))


SCORE_LIFT_DECILES_SQL = f"""WITH {SCORED_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY model_id, split ORDER BY score DESC, customer_id) AS rk,
             count(*) OVER (PARTITION BY model_id, split) AS n, sum(label) OVER (PARTITION BY model_id, split) AS pos
      FROM scored),
d AS (SELECT model_id, split, ceil(10.0 * rk / n)::INTEGER AS decile, n, pos, count(*) AS customers,
             sum(label)::BIGINT AS churners, min(score) AS min_score FROM r GROUP BY ALL)
SELECT model_id, split, decile, customers, churners, min_score, churners / customers AS churn_rate,
       sum(churners) OVER (PARTITION BY model_id, split ORDER BY decile) / pos AS cumulative_capture,
       (churners / customers) / (pos / n) AS lift
FROM d"""
