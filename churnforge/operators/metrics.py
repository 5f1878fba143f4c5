"""Evaluation of scored tables: confusion counts, curves, areas and threshold sweeps.

Every operator takes a scored table with a 0/1 ``label`` and a ``score``
column plus group keys (model, split, fold, ...), so all models and splits are
evaluated in one job. A row is predicted positive when ``score >= threshold``.

Curves and areas need cumulative counts over scores in descending order. The
table is first reduced to one row per distinct score and group (map-side
partial aggregation, so a score shared by a third of the rows is one row),
then the running sums are computed by :func:`descending_cumsum`, which splits
each group's score range into buckets: bucket totals are small and give the
offsets, and the window runs inside each bucket only. No task ever holds a
whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnforge.functions.columns import MACHINE_EPSILON, safe_ratio

GRID_STEPS = 200  # thresholds 0, 0.005, ..., 1
SCORE_BUCKETS = 4096


def score_counts(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def descending_cumsum(counts: DataFrame, by: Sequence[str], score: str, cols: Sequence[str],
                      buckets: int = SCORE_BUCKETS, bucket: Column | None = None) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the group with score >= this row's score.

    Scores are bucketed by value (monotone; ``bucket`` does it for values beyond 0 to 1), bucket totals give each bucket's
    offset, and a window inside each (group, bucket) adds the local running sum.
    The offsets table has at most groups x buckets rows.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(float(buckets))), F.lit(-1)), F.lit(buckets)).cast("int")
    with_b = counts.withColumn("_bucket", b if bucket is None else bucket)
    totals = with_b.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in cols])
    wo = Window.partitionBy(*by).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[F.coalesce(F.sum(f"_bt_{c}").over(wo), F.lit(0)).alias(f"_off_{c}")
                                               for c in cols])
    wi = Window.partitionBy(*by, "_bucket").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    joined = with_b.join(offsets, [*by, "_bucket"])
    return joined.select(*counts.columns, *[(F.col(f"_off_{c}") + F.sum(c).over(wi)).alias(f"cum_{c}") for c in cols])


def confusion_counts(scored: DataFrame, by: Sequence[str], threshold: Column | float,
                     score: str = "score", label: str = "label") -> DataFrame:
    """TP, FP, FN, TN per group at ``score >= threshold``."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(score) >= t
    y = F.col(label) == 1
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))


def _metric_cols(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    return {
        "accuracy": safe_ratio(tp + tn, tp + fp + fn + tn),
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
        "specificity": safe_ratio(tn, tn + fp),
        "fpr": safe_ratio(fp, fp + tn),
        "fnr": safe_ratio(fn, fn + tp),
    }


def binary_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Accuracy, precision, recall, F1, specificity, FPR and FNR from confusion counts (0 on 0/0)."""
    m = _metric_cols(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return counts.select(*by, "rows", *[v.alias(k) for k, v in m.items()])


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """All four cells per group with each cell's share of its actual class."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows"),
                 safe_ratio(F.col("tn"), F.col("tn") + F.col("fp")).alias("share")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows"),
                 safe_ratio(F.col("fp"), F.col("tn") + F.col("fp")).alias("share")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows"),
                 safe_ratio(F.col("fn"), F.col("fn") + F.col("tp")).alias("share")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows"),
                 safe_ratio(F.col("tp"), F.col("fn") + F.col("tp")).alias("share")))
    return counts.select(*by, F.explode(cells).alias("c")).select(*by, "c.*")


def classification_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = F.col("rows")
    p1, r1, f1_1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), safe_ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp

    def weighted(a: Column, b: Column) -> Column:
        return safe_ratio(a * s0 + b * s1, n)

    null = F.lit(None).cast("double")

    def entry(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("entry"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    entries = F.array(
        entry("0", p0, r0, f1_0, s0), entry("1", p1, r1, f1_1, s1),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        entry("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
        entry("accuracy", null, null, safe_ratio(tp + tn, n), n))
    return counts.select(*by, F.explode(entries).alias("e")).select(*by, "e.*")


def curve_points(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per group and distinct score: pos, neg, cumulative pos/neg at score >= t, and group totals P, N."""
    counts = score_counts(scored, by, score, label)
    cum = descending_cumsum(counts, by, score, ["pos", "neg"])
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per group: the number of models x splits, tiny next to the points.
    return cum.join(F.broadcast(totals), list(by))


def roc_curve(points: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """FPR and TPR at every distinct score plus the origin; groups with one class give no rows."""
    both = points.where((F.col("P") > 0) & (F.col("N") > 0))
    pts = both.select(*by, F.col(score).alias("threshold"), (F.col("cum_neg") / F.col("N")).alias("fpr"),
                      (F.col("cum_pos") / F.col("P")).alias("tpr"))
    origin = both.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(origin)


def pr_curve(points: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score of groups with positives."""
    pos = points.where(F.col("P") > 0)
    return pos.select(*by, F.col(score).alias("threshold"),
                      (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                      (F.col("cum_pos") / F.col("P")).alias("recall"))


def areas(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact ROC-AUC (ties count half) and average precision per group.

    ROC-AUC sums, over distinct scores, the negatives there times the
    positives strictly above plus half the positives tied there. Average
    precision sums recall steps (pos/P) times the precision at each score.
    """
    above = F.col("cum_pos") - F.col("pos")
    auc_term = F.col("neg").cast("double") * (above.cast("double") + F.col("pos") / F.lit(2.0))
    ap_term = F.col("pos").cast("double") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = points.groupBy(*by, "P", "N").agg(F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap"))
    return agg.select(
        *by, F.col("P").alias("positives"), F.col("N").alias("negatives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"))


def score_quality(scored: DataFrame, by: Sequence[str], threshold: float = 0.5, score: str = "score", label: str = "label") -> DataFrame:
    """``roc_auc``, ``f1`` at ``threshold`` and ``log_loss`` of each group, from one count of its distinct scores."""
    points = curve_points(scored, by, score, label)
    p = F.least(F.greatest(F.col(score), F.lit(MACHINE_EPSILON)), F.lit(1 - MACHINE_EPSILON))
    above, hit = F.col("cum_pos") - F.col("pos"), F.col(score) >= F.lit(float(threshold))
    sums = points.groupBy(*by, "P", "N").agg(
        F.sum(F.col("neg").cast("double") * (above + F.col("pos") / F.lit(2.0))).alias("area"),
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"), F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(-F.col("pos") * F.log(p) - F.col("neg") * F.log(F.lit(1.0) - p)).alias("loss"))
    return sums.select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("area") / (F.col("P") * F.col("N"))).alias("roc_auc"),
                       safe_ratio(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("P")).alias("f1"),
                       (F.col("loss") / (F.col("P") + F.col("N"))).alias("log_loss"))


def log_loss(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Mean cross-entropy with scores clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(score), F.lit(MACHINE_EPSILON)), F.lit(1 - MACHINE_EPSILON))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("log_loss"))


def grid_index(score: Column, steps: int = GRID_STEPS) -> Column:
    """Largest i with i * (1/steps) <= score, checked against the double grid values, in [-1, steps]."""
    step = 1.0 / steps
    i0 = F.floor(score * F.lit(float(steps)))
    i1 = F.when(i0 * F.lit(step) > score, i0 - 1).otherwise(i0)
    i2 = F.when((i1 + 1) * F.lit(step) <= score, i1 + 1).otherwise(i1)
    return F.least(F.greatest(i2, F.lit(-1)), F.lit(steps)).cast("int")


def threshold_sweep(scored: DataFrame, by: Sequence[str], steps: int = GRID_STEPS,
                    score: str = "score", label: str = "label", counted: bool = False) -> DataFrame:
    """F1, precision and recall at every grid threshold i / steps, for every group, in one scan.

    Each score falls in the bucket of the highest grid threshold it reaches;
    a descending running sum over the ``steps + 1`` buckets gives TP and FP.
    With ``counted`` the input already holds ``pos`` and ``neg`` per score.
    """
    step = 1.0 / steps
    if counted:
        sums = [F.sum("pos").alias("pos"), F.sum("neg").alias("neg")]
    else:
        sums = [F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")]
    bucketed = scored.groupBy(*by, grid_index(F.col(score), steps).alias("grid_index")).agg(*sums)
    totals = bucketed.groupBy(*by).agg(F.sum("pos").alias("P"))
    grid = totals.select(*by, "P", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("grid_index"))
    full = grid.join(bucketed.where(F.col("grid_index") >= 0), [*by, "grid_index"], "left").fillna(0, ["pos", "neg"])
    w = Window.partitionBy(*by).orderBy(F.col("grid_index").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = full.select(*by, "grid_index", "P", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("P") - F.col("tp")
    return cum.select(*by, F.col("grid_index").cast("int").alias("grid_index"),
                      (F.col("grid_index") * F.lit(step)).alias("threshold"),
                      safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"), safe_ratio(tp, tp + fp).alias("precision"),
                      safe_ratio(tp, F.col("P")).alias("recall"))


def best_f1_threshold(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """Grid point with the highest F1 per group, the lowest index on ties."""
    best = sweep.groupBy(*by).agg(F.min_by(
        F.struct("grid_index", "threshold", "f1", "precision", "recall"),
        F.struct((-F.col("f1")).alias("nf1"), F.col("grid_index"))).alias("b"))
    return best.select(*by, "b.*")


def recall_target_threshold(sweep: DataFrame, by: Sequence[str], target: float = 0.75) -> DataFrame:
    """Among grid points reaching the recall target, the highest F1 (lowest threshold on ties).

    Groups where no point reaches the target get threshold 0.5, F1 -1 and a null recall.
    """
    ok = F.col("recall") >= F.lit(target)
    best = sweep.groupBy(*by).agg(
        F.min_by(F.when(ok, F.struct("threshold", "f1", "recall")),
                 F.when(ok, F.struct((-F.col("f1")).alias("nf1"), F.col("grid_index")))).alias("b"))
    return best.select(*by, F.coalesce(F.col("b.threshold"), F.lit(0.5)).alias("threshold"),
                       F.coalesce(F.col("b.f1"), F.lit(-1.0)).alias("f1"), F.col("b.recall").alias("recall"))


def counts_at_threshold(points: DataFrame, by: Sequence[str], threshold: Column) -> DataFrame:
    """TP, FP, FN, TN per group from per-score counts (``pos``, ``neg``, ``P``, ``N``) at ``score >= threshold``."""
    hit = F.col("score") >= threshold
    agg = points.groupBy(*by, "P", "N").agg(F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
                                            F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"))
    return agg.select(*by, (F.col("P") + F.col("N")).alias("rows"), "tp", "fp", (F.col("P") - F.col("tp")).alias("fn"),
                      (F.col("N") - F.col("fp")).alias("tn"))
