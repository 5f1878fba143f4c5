"""Searches: grown forests equal separate ones, budgets are kept, and the jobs obey their laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from churnforge.operators.sampling import nested_samples


class DepthFavoured:
    """Scores parameters by a formula, without fitting anything."""

    def evaluate_many(self, params_list):
        return [[(k, 1 / (1 + (p["max_depth"] or 30)), 0.0) for k in range(5)] for p in params_list]


def two_rings(spark, rows=400):
    rng = np.random.default_rng(1)
    inner = rng.uniform(size=rows) < 0.5
    angle, radius = rng.uniform(0, 2 * np.pi, rows), np.where(inner, 1.0, 2.5) + rng.normal(0, 0.2, rows)
    x = np.column_stack([radius * np.cos(angle), radius * np.sin(angle), rng.normal(size=rows)])
    table = spark.createDataFrame([(i, v.tolist(), float(p)) for i, (v, p) in enumerate(zip(x, inner))],
                                  "id long, features_arr array<double>, label double")
    return table.withColumn("features", array_to_vector("features_arr")), x, inner


def test_nested_samples_grow_and_keep_shares(spark):
    table = spark.range(500).select(F.col("id"), (F.col("id") % 10 < 3).cast("double").alias("label"))
    sizes, before = [1, 20, 33, 167, 500], set()
    for size, sample in zip(sizes, nested_samples(table, "id", "label", sizes)):
        rows = {(r["id"], r["label"]) for r in sample.collect()}
        assert len(rows) == size and before <= rows
        assert abs(sum(label for _, label in rows) - 0.3 * size) <= 1
        before = rows
