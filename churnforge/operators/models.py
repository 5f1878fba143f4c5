"""Models trained on distributed tables.

Each fit returns a model whose ``score`` method appends a ``score`` column
(the positive-class probability, or the prediction for regressors). Stock
MLlib estimators do the training; where MLlib lacks the method the model is
composed from them:

* RBF SVM: random Fourier features (Rahimi and Recht, 2007) computed by an
  Arrow-batched ``mapInPandas`` (one matrix product per block), a linear SVM
  on them by Newton steps, and a Platt sigmoid fitted on out-of-fold margins.
* Soft vote, hard vote and stacking combine the score columns of their members.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.columns import hash_unit, sigmoid
from churnforge.operators.deep_forest import DeepForest, fit_deep_forest
from churnforge.operators.newton import hinge_sums, lasso_search, log_loss_sums, pack_blocks, run_searches, svm_search, unpack_block
from churnforge.session import ensure_checkpoint_dir

ENGINE_MAX_DEPTH = 30
#: Deeper forests have too many nodes for MLlib's histograms and for one machine; they are grown part by part.
SHALLOW_DEPTH = 10
#: Most bytes of Fourier features that a task keeps and reads in every step of a fit.
MAPPED_BYTES = 128_000_000


def positive_probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


@dataclass
class FittedScorer:
    """A fitted MLlib model that writes ``score`` from its probability (or prediction)."""

    model: object
    features: str = "features"
    regression: bool = False

    def score(self, df: DataFrame, out: str = "score") -> DataFrame:
        m = self.model.copy()
        tmp = {p: f"_{out}_{p}" for p in ("prediction", "probability", "rawPrediction")
               if m.hasParam(f"{p}Col")}
        for p, name in tmp.items():
            m = m._set(**{f"{p}Col": name})
        m = m._set(featuresCol=self.features)
        scored = m.transform(df)
        value = F.col(tmp["prediction"]) if self.regression else positive_probability(tmp["probability"])
        return scored.withColumn(out, value).drop(*tmp.values())


def fit_logistic(train: DataFrame, C: float = 1.0, penalty: str = "l2", max_iter: int = 5000,
                 features: str = "features", label: str = "label", rows: int | None = None) -> FittedScorer:
    """Logistic regression with the penalty ``(1/C) * ||w||`` on the summed log loss.

    MLlib averages the loss, so ``regParam = 1 / (C * rows)`` gives the same
    optimum; features are not rescaled (``standardization=False``).
    """
    n = rows if rows is not None else train.count()
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, tol=1e-8,
                            regParam=1.0 / (C * max(n, 1)), elasticNetParam=1.0 if penalty == "l1" else 0.0,
                            standardization=False, family="binomial")
    return FittedScorer(lr.fit(train), features)


def lasso_coefficients(train: DataFrame, C: float = 1.0, features_arr: str = "features_arr", label: str = "label") -> np.ndarray:
    """Coefficients of the logistic regression with the penalty ``(1/C) * |w|`` on the summed log loss."""
    blocks = pack_blocks(train, features_arr, label)
    width = train.select(F.size(features_arr)).first()[0]
    return run_searches(blocks, [lasso_search(width, C)], [None], log_loss_sums)[0][:-1]


def fit_random_forest(train: DataFrame, trees: int = 100, max_depth: int | None = None,
                      feature_subset: str = "sqrt", seed: int = 42, min_leaf: int = 1,
                      features: str = "features", label: str = "label") -> FittedScorer | DeepForest:
    """Bootstrap forest with Gini splits; ``max_depth=None`` means 30 splits deep."""
    if (max_depth or ENGINE_MAX_DEPTH) > SHALLOW_DEPTH:
        return fit_deep_forest(train, trees, feature_subset, max_depth or ENGINE_MAX_DEPTH, min_leaf, 64, seed, features, label)
    return fit_histogram_forest(train, trees, max_depth, feature_subset, seed, min_leaf, features, label)


def fit_histogram_forest(train: DataFrame, trees: int, max_depth: int, feature_subset: str = "sqrt", seed: int = 42,
                         min_leaf: int = 1, features: str = "features", label: str = "label") -> FittedScorer:
    """MLlib's bootstrap forest with Gini splits."""
    rf = RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees,
                                maxDepth=max_depth, featureSubsetStrategy=feature_subset,
                                impurity="gini", seed=seed, minInstancesPerNode=min_leaf, bootstrap=True,
                                maxBins=64, cacheNodeIds=True, checkpointInterval=10)
    ensure_checkpoint_dir(train.sparkSession)
    return FittedScorer(rf.fit(train), features)


def fit_gradient_boosting(train: DataFrame, iterations: int = 100, depth: int = 3, rate: float = 0.1,
                          seed: int = 42, features: str = "features", label: str = "label") -> FittedScorer:
    """Log-loss gradient boosting of regression trees; lineage is checkpointed every 10 rounds.

    Shallow trees gain nothing from node-id caching, which costs a pass per level.
    """
    ensure_checkpoint_dir(train.sparkSession)
    gbt = GBTClassifier(featuresCol=features, labelCol=label, maxIter=iterations, maxDepth=depth,
                        stepSize=rate, lossType="logistic", seed=seed, maxBins=32, cacheNodeIds=False,
                        checkpointInterval=10)
    return FittedScorer(gbt.fit(train), features)


def fit_decision_tree(train: DataFrame, max_depth: int = 5, min_leaf: int = 5, seed: int = 42,
                      features: str = "features", label: str = "label") -> FittedScorer:
    """Gini tree; a leaf's score is the training positive share of that leaf."""
    dt = DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                minInstancesPerNode=min_leaf, impurity="gini", seed=seed, maxBins=64)
    return FittedScorer(dt.fit(train), features)


def fit_forest_regression(train: DataFrame, trees: int = 100, min_leaf: int = 2, feature_subset: str = "all",
                          seed: int = 42, features: str = "features", label: str = "label") -> DeepForest:
    """Regression forest with variance splits, bootstrap samples and all features per split."""
    return fit_deep_forest(train, trees, feature_subset, ENGINE_MAX_DEPTH, min_leaf, 128, seed, features, label)


def variance_decreases(spark: SparkSession, model, path: str) -> DataFrame:
    """``feature`` (its number) and ``decrease``: how far its splits lower the variance of a regression forest's labels.

    A split counts by the rows that reach it. Trees in which splits achieve more weigh more, unlike in the model's own
    importances, which are scaled for each tree. The nodes are read from a copy of the forest saved under the new ``path``; features without a split have no row.
    """
    model.write().save(path)
    node = F.col("nodeData")
    return (spark.read.load(f"{path}/data").where(node["leftChild"] >= 0)
            .groupBy(node["split"]["featureIndex"].alias("feature"))
            .agg(F.sum(node["gain"] * F.get(node["impurityStats"], F.lit(0))).alias("decrease")))


# --- RBF SVM -----------------------------------------------------------------------

def feature_variance(df: DataFrame, features_arr: str) -> tuple[int, float]:
    """Dimension and population variance of all entries of an array feature column (one pass)."""
    row = df.select(F.explode(features_arr).alias("x")).agg(
        F.count("x").alias("k"), F.var_pop("x").alias("v")).first()
    d = df.select(F.size(features_arr).alias("d")).first()["d"]
    return d, row["v"] or 0.0


def fourier_features(x: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Random Fourier features ``sqrt(2/D) cos(x W + b)`` of the rows ``x``."""
    return math.sqrt(2.0 / weights.shape[1]) * np.cos(x @ weights + offsets)


def spread_rows(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """``df`` in partitions of about ``MAPPED_BYTES`` at most, if its ``rows`` take ``row_bytes`` each; unchanged if one would do."""
    parts = math.ceil(rows * row_bytes / MAPPED_BYTES)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism)) if parts > 1 else df


@dataclass
class RbfSvmModel:
    """RBF SVM as random Fourier features, a separating plane (weights, then intercept) and a Platt sigmoid (increasing in the margin)."""

    weights: np.ndarray
    offsets: np.ndarray
    plane: np.ndarray
    platt_a: float
    platt_b: float
    features_arr: str = "features_arr"

    def margin(self, df: DataFrame, out: str = "margin") -> DataFrame:
        """``df`` with the distance from the separating plane; the Fourier features stay inside the batch."""
        weights, offsets, plane = self.weights, self.offsets, self.plane

        def distance(features: pd.Series) -> pd.Series:
            if features.empty:
                return pd.Series([], dtype=float)
            return pd.Series(fourier_features(np.stack(features.to_numpy()), weights, offsets) @ plane[:-1] + plane[-1])

        return df.withColumn(out, F.pandas_udf(distance, "double")(self.features_arr))

    def score(self, df: DataFrame, out: str = "score") -> DataFrame:
        m = self.margin(df, "_margin")
        return m.withColumn(out, sigmoid(F.lit(self.platt_a) * F.col("_margin") + F.lit(self.platt_b))).drop("_margin")


def fit_rbf_svm(train: DataFrame, C: float = 1.0, gamma: float | str = "scale", components: int = 300,
                calibration_folds: int = 2, seed: int = 42, max_iter: int = 40, features_arr: str = "features_arr",
                label: str = "label", id_col: str = "customer_id") -> RbfSvmModel:
    """Soft-margin SVM with kernel ``exp(-gamma |a - b|^2)``, approximated by random Fourier features.

    ``gamma='scale'`` is ``1 / (d * variance of all training entries)``. Probabilities
    come from a sigmoid fitted on margins of rows held out of the SVM fit
    (``calibration_folds`` partial fits), or on the training margins of the
    single fit when ``calibration_folds`` is below 2 (cheaper, for searches).
    All fits share their passes over the rows, and no Fourier features are kept between passes.
    """
    d, var = feature_variance(train, features_arr)
    g = (1.0 / (d * var) if var > 0 else 1.0) if gamma == "scale" else (1.0 / d if gamma == "auto" else float(gamma))
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * g), size=(d, components))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    fold = F.floor(hash_unit(f"{seed}:platt", id_col) * calibration_folds).cast("int")
    blocks = pack_blocks(train.withColumn("_cal_fold", fold), features_arr, label, "_cal_fold")
    left_out = [None, *range(calibration_folds)] if calibration_folds >= 2 else [None]
    searches = [svm_search(components, C, max_iter) for _ in left_out]
    # Single precision is far finer than the differences between rows, and takes half the time.
    w32, b32 = w.astype(np.float32), b.astype(np.float32)
    planes = run_searches(blocks, searches, left_out, hinge_sums, lambda x: fourier_features(x.astype(np.float32), w32, b32))

    def held_margins(batches):
        for block in (row for batch in batches for row in batch.itertuples()):
            x, y, folds = unpack_block(block)
            z = fourier_features(x, w, b)
            margins = np.column_stack([z @ plane[:-1] + plane[-1] for plane in planes])
            yield pd.DataFrame({"m": margins[np.arange(len(x)), folds + 1 if len(planes) > 1 else 0], "label": y})

    a, c = fit_platt(blocks.mapInPandas(held_margins, "m double, label double"), "m", "label")
    return RbfSvmModel(w, b, planes[0], max(a, 1e-6), c, features_arr)


def fit_platt(df: DataFrame, margin: str, label: str, iterations: int = 25) -> tuple[float, float]:
    """Sigmoid ``1 / (1 + exp(-(a m + c)))`` fitted to labels by Newton's method (Platt, 1999).

    Each step is one aggregate of the 2 x 2 Hessian and the gradient, with
    Platt's smoothed targets; a few steps converge.
    """
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")).first()
    hi = (counts["p"] + 1.0) / (counts["p"] + 2.0)
    lo = 1.0 / (counts["n"] + 2.0)
    t = F.when(F.col(label) == 1, F.lit(hi)).otherwise(F.lit(lo))
    m = F.col(margin)
    a, c = 1.0, 0.0
    data = df.select(m.alias("m"), t.alias("t")).persist()
    try:
        for _ in range(iterations):
            z = F.lit(a) * F.col("m") + F.lit(c)
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
            wgt = p * (F.lit(1.0) - p) + F.lit(1e-12)
            r = data.agg(F.sum((p - F.col("t")) * F.col("m")).alias("ga"), F.sum(p - F.col("t")).alias("gc"),
                         F.sum(wgt * F.col("m") * F.col("m")).alias("haa"), F.sum(wgt * F.col("m")).alias("hac"),
                         F.sum(wgt).alias("hcc")).first()
            h = np.array([[r["haa"] + 1e-9, r["hac"]], [r["hac"], r["hcc"] + 1e-9]])
            step = np.linalg.solve(h, np.array([r["ga"], r["gc"]]))
            a, c = a - float(step[0]), c - float(step[1])
            if float(np.abs(step).max()) < 1e-9:
                break
    finally:
        data.unpersist()
    return a, c


# --- ensembles -----------------------------------------------------------------------

@dataclass
class SoftVote:
    """Unweighted mean of member probabilities."""

    members: list = field(default_factory=list)

    def score(self, df: DataFrame, out: str = "score") -> DataFrame:
        cols = []
        for i, m in enumerate(self.members):
            df = m.score(df, f"_vote{i}")
            cols.append(F.col(f"_vote{i}"))
        total = cols[0]
        for c in cols[1:]:
            total = total + c
        return df.withColumn(out, total / F.lit(float(len(cols)))).drop(*[f"_vote{i}" for i in range(len(cols))])


def hard_vote(votes: Sequence, out_votes: str = "votes", out_yes: str = "yes_votes"):
    """Majority of 0/1 votes (nulls abstain): prediction 1 when 2 x yes > votes, so a tie is 0."""
    present = [F.when(v.isNotNull(), 1).otherwise(0) for v in votes]
    yes = [F.coalesce(v, F.lit(0)) for v in votes]
    n = sum(present[1:], present[0])
    y = sum(yes[1:], yes[0])
    return n.cast("int").alias(out_votes), y.cast("int").alias(out_yes), (2 * y > n).cast("int").alias("prediction")


@dataclass
class Stacked:
    """Logistic meta-model on member scores only (no raw features)."""

    members: list
    meta: FittedScorer

    def score(self, df: DataFrame, out: str = "score") -> DataFrame:
        names = [f"_base{i}" for i in range(len(self.members))]
        for m, n in zip(self.members, names):
            df = m.score(df, n)
        df = df.withColumn("_meta_x", array_to_vector(F.array(*names)))
        return self.meta.score(df.drop(*names), out).drop("_meta_x")


def fit_stacking(train: DataFrame, base_fitters: Sequence, fold_col: str = "fold", folds: int = 5,
                 label: str = "label", parallel: int = 5) -> Stacked:
    """Stacking: out-of-fold base scores train the meta-model; bases are refitted on all rows.

    No training row's meta input comes from a base model that saw the row.
    """
    def out_of_fold(k: int) -> DataFrame:
        fit_rows = train.where(F.col(fold_col) != k)
        held = train.where(F.col(fold_col) == k)
        for i, fitter in enumerate(base_fitters):
            held = fitter(fit_rows).score(held, f"_base{i}")
        return held.select(*[f"_base{i}" for i in range(len(base_fitters))], label)

    # Fold fits are independent Spark jobs: run them concurrently.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        parts = list(pool.map(out_of_fold, range(folds)))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    oof = oof.withColumn("_meta_x", array_to_vector(F.array(*[f"_base{i}" for i in range(len(base_fitters))])))
    meta = fit_logistic(oof, C=1.0, features="_meta_x", label=label)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        bases = list(pool.map(lambda f: f(train), base_fitters))
    return Stacked(bases, meta)


# --- bagging with out-of-bag rows ------------------------------------------------------

@dataclass
class BaggedTrees:
    """Trees of which it is known which rows each one drew."""

    forest: DeepForest
    id_col: str

    def oob(self, df: DataFrame, out: str = "oob_prediction") -> DataFrame:
        """Mean prediction of the trees whose bootstrap left the row out (null if none did)."""
        return self.forest.score(df, out, unseen_by=self.id_col)


def fit_bagged_regression_trees(train: DataFrame, id_col: str, trees: int = 100, min_leaf: int = 2,
                                seed: int = 42, features: str = "features", label: str = "label") -> BaggedTrees:
    """Regression trees on Poisson(1) bootstrap weights hashed from the ids, so each row's bags are known."""
    forest = fit_deep_forest(train, trees, "all", ENGINE_MAX_DEPTH, min_leaf, 128, seed, features, label, key=id_col)
    return BaggedTrees(forest, id_col)
