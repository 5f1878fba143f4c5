"""What must hold for fitted models, importances and repeated fits, whatever their random draws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.operators import models as MD


def test_stack_learns_only_from_scores_of_unseen_rows(spark, monkeypatch):
    class Memory:
        """Scores a row 1 if its fold was among the rows it was fitted on."""

        def __init__(self, rows):
            self.folds = [r.fold for r in rows.select("fold").distinct().collect()]

        def score(self, df, out):
            return df.withColumn(out, F.col("fold").isin(self.folds).cast("double"))

    learned = []
    monkeypatch.setattr(MD, "fit_logistic", lambda rows, **_: learned.append(rows))
    rows = spark.range(40).select((F.col("id") % 5).cast("int").alias("fold"), (F.col("id") % 2).cast("double").alias("label"))
    stack = MD.fit_stacking(rows, [Memory, Memory], "fold", 5)
    assert learned[0].count() == 40 and learned[0].where("_base0 + _base1 > 0").count() == 0
    assert [sorted(m.folds) for m in stack.members] == [[0, 1, 2, 3, 4]] * 2
