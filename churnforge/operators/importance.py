"""Permutation importance of any model's input columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.columns import hash_bucket, hash_order
from churnforge.operators.metrics import score_quality
from churnforge.operators.relational import bucketed_row_number


def permuted_rows(rows: DataFrame, id_col: str, label: str, cols: Sequence[str], repeats: int, seed: int) -> DataFrame:
    """``rows`` once for each repeat and column of ``cols``, with that column's value taken from another row.

    Rows are numbered in a seeded hash order and take the value of the next row in it, so each repeat is a random
    permutation. ``shuffled`` names the column, ``repeat`` the repeat. ``id_col`` must be unique.
    """
    count = rows.count()
    pairs = None
    for repeat in range(repeats):
        salt = f"{seed}:perm:{repeat}"
        numbered = bucketed_row_number(rows.select(id_col, label, F.struct(*cols).alias("own")),
                                       [hash_order(salt, id_col), F.col(id_col)], hash_bucket(salt, 4, id_col), name="place")
        donors = numbered.select((F.col("place") % F.lit(count) + 1).alias("place"), F.col("own").alias("other"))
        found = numbered.join(donors, "place").withColumn("repeat", F.lit(repeat))
        pairs = found if pairs is None else pairs.unionByName(found)
    swapped = [F.struct(F.lit(name).alias("shuffled"), *[F.col(f"{'other' if c == name else 'own'}.{c}").alias(c) for c in cols])
               for name in cols]
    return pairs.select(id_col, label, "repeat", F.inline(F.array(*swapped)))


def permutation_importance(rows: DataFrame, score: Callable[[DataFrame], DataFrame], id_col: str, cols: Sequence[str],
                           repeats: int = 3, seed: int = 42, label: str = "label") -> DataFrame:
    """How much worse a model gets when one of its input columns is shuffled, by ROC-AUC, F1 at 0.5 and log loss.

    ``score`` adds a ``score`` column to rows with the columns ``cols``. A positive loss always means that the model
    needs the column. One row for each column: the baselines, the mean losses over the repeats, and the spread of the AUC.
    """
    base = score_quality(score(rows).withColumn("all", F.lit(1)), ["all"], label=label).first()
    found = score_quality(score(permuted_rows(rows, id_col, label, cols, repeats, seed)), ["shuffled", "repeat"], label=label)
    baseline = {name: F.lit(None if base is None else base[name]).cast("double") for name in ("roc_auc", "f1", "log_loss")}
    return found.groupBy(F.col("shuffled").alias("group_name")).agg(
        baseline["roc_auc"].alias("baseline_auc"), F.avg("roc_auc").alias("mean_auc"),
        (baseline["roc_auc"] - F.avg("roc_auc")).alias("auc_loss"), F.stddev_pop("roc_auc").alias("std_auc"),
        baseline["f1"].alias("baseline_f1"), (baseline["f1"] - F.avg("f1")).alias("f1_loss"),
        baseline["log_loss"].alias("baseline_log_loss"), (F.avg("log_loss") - baseline["log_loss"]).alias("log_loss_rise"))
