"""Forests grown part by part: splits are the best ones, upper nodes and parts fit together, and all rows count."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnforge.operators import deep_forest as D
from churnforge.operators import models as MD


def squares(spark, rows=600):
    x = np.random.default_rng(4).uniform(size=(rows, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    table = spark.createDataFrame([(i, v.tolist(), t) for i, (v, t) in enumerate(zip(x, y.tolist()))], "id long, x array<double>, label double")
    return table.withColumn("features", array_to_vector("x")), x, y


def test_best_splits_equal_a_search_over_all_cuts():
    rng = np.random.default_rng(0)
    node, bins = rng.integers(0, 5, 300), rng.integers(0, 9, 300)
    y, w = rng.normal(size=300), rng.integers(1, 4, 300).astype(float)
    gain, cut = D.best_splits(node, bins, w, w * y, 5, 3)

    def error(rows):
        return (w[rows] * (y[rows] - np.average(y[rows], weights=w[rows])) ** 2).sum() if rows.any() else 0.0

    for n in range(5):
        here = node == n
        gains = {c: error(here) - error(here & (bins <= c)) - error(here & (bins > c)) for c in range(9)
                 if min(w[here & (bins <= c)].sum(), w[here & (bins > c)].sum()) >= 3}
        assert gain[n] == pytest.approx(max(gains.values())) and gains[cut[n]] == pytest.approx(gain[n])


def test_parts_and_upper_nodes_make_whole_trees(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(D, "PART_ROWS", 100)
    monkeypatch.setattr(D, "BLOCK_ROWS", 70)
    table, _, y = squares(spark)
    forest = MD.fit_random_forest(table, trees=20)
    assert all(len(top) > 1 for top in forest.tops) and forest.parts.count() > 20
    scores = np.array([r["score"] for r in forest.score(table).orderBy("id").collect()])
    assert len(scores) == 600 and ((scores > 0.5) == (y == 1)).mean() > 0.97
    shares = forest.importances()
    assert shares.sum() == pytest.approx(1) and shares[2] < shares[:2].min()
    D.save_forest(forest, f"{tmp_path}/forest")
    again = D.load_forest(spark, f"{tmp_path}/forest").score(table).orderBy("id").collect()
    assert [r["score"] for r in again] == scores.tolist()


def test_out_of_bag_predictions_come_from_other_rows(spark):
    # Labels are noise: trees that saw a row know its label, the others can't.
    noise = np.random.default_rng(5).normal(size=600)
    table, _, _ = squares(spark)
    labels = spark.createDataFrame(list(enumerate(noise.tolist())), "id long, label double")
    table = table.drop("label").join(labels, "id")
    bags = MD.fit_bagged_regression_trees(table, "id", trees=30, min_leaf=1)
    seen = bags.forest.score(table).select(F.corr("score", "label")).first()[0]
    unseen = bags.oob(table).select(F.corr("oob_prediction", "label"), F.count("oob_prediction")).first()
    assert seen > 0.8 and abs(unseen[0]) < 0.2 and unseen[1] == 600


@pytest.mark.parametrize("cells", [40, 100_000])
def test_cells_are_summed_alike_whether_many_or_few_hold_rows(cells):
    rng = np.random.default_rng(6)
    cell = rng.choice(rng.permutation(cells)[:30], 200)
    w, wy = rng.integers(1, 4, 200).astype(float), rng.integers(-5, 5, 200).astype(float)
    found, sums, labels = D.sum_cells(cell, cells, w, wy)
    assert found.tolist() == sorted(set(cell.tolist()))
    assert sums.tolist() == [w[cell == c].sum() for c in found] and labels.tolist() == [wy[cell == c].sum() for c in found]
