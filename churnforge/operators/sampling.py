"""Reproducible splits, folds and samples.

Randomness comes from a seeded md5 of each row's key, never from ``rand()``
or ``randomSplit``, so the same seed gives the same rows on any cluster
layout and file order. Exact sizes come from ranks in hash order, computed
with :func:`bucketed_row_number` (hash-prefix buckets, so a class holding
most rows still spreads over many tasks).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.columns import hash_bucket, hash_order
from churnforge.operators.relational import bucketed_row_number
from churnforge.session import materialize

HASH_BUCKET_DIGITS = 3  # 4,096 rank buckets per class: their offsets are broadcast, so they stay few
MAX_CLASSES = 10_000


def holdout_sizes(n: int, fractions: Sequence[float]) -> list[int]:
    """Sizes of consecutive cuts: each held-out part rounds up, the first part takes the rest.

    ``fractions`` lists the held-out shares cut one after another from what is
    left (0.2 then 0.25 gives 60/20/20); the result is [rest, cut1, cut2, ...].
    """
    left, cuts = n, []
    for f in fractions:
        c = math.ceil(f * left - 1e-9)
        cuts.append(c)
        left -= c
    return [left] + cuts


def class_quotas(class_counts: dict, sizes: Sequence[int]) -> dict:
    """Rows of each class in each part, each within 1 of its proportional share.

    Shares are floored, then the remaining units go to cells with the largest
    fractional parts, subject to each class's and each part's total (a small
    rounding problem on classes x parts, solved on the driver).
    """
    n = sum(class_counts.values())
    classes = sorted(class_counts, key=lambda c: (str(type(c)), c))
    base, frac = {}, {}
    for c in classes:
        for s, size in enumerate(sizes):
            share = size * class_counts[c] / n if n else 0.0
            base[c, s] = math.floor(share + 1e-12)
            frac[c, s] = share - base[c, s]
    need_c = {c: class_counts[c] - sum(base[c, s] for s in range(len(sizes))) for c in classes}
    need_s = {s: sizes[s] - sum(base[c, s] for c in classes) for s in range(len(sizes))}
    for s in sorted(range(len(sizes)), key=lambda s: -need_s[s]):
        order = sorted(classes, key=lambda c: (-need_c[c], -frac[c, s]))
        for c in order:
            if need_s[s] == 0:
                break
            if need_c[c] > 0 and frac[c, s] > 0:
                base[c, s] += 1
                need_c[c] -= 1
                need_s[s] -= 1
        for c in order:
            if need_s[s] == 0:
                break
            if need_c[c] > 0:
                base[c, s] += 1
                need_c[c] -= 1
                need_s[s] -= 1
    return {c: [base[c, s] for s in range(len(sizes))] for c in classes}


def hash_rank(df: DataFrame, id_col: str, seed: int | str, partition: Sequence[str] = (),
              name: str = "hash_rank") -> DataFrame:
    """1-based rank of each row in seeded hash order of ``id_col``, per ``partition`` group."""
    key = hash_order(seed, id_col)
    return bucketed_row_number(df, [key, F.col(id_col)], hash_bucket(seed, HASH_BUCKET_DIGITS, id_col),
                               list(partition), name)


def split_rows(df: DataFrame, id_col: str, fractions: Sequence[float], names: Sequence[str],
               stratify: str | None = None, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Assign every row to a part: ``names[0]`` takes the rest, later names the held-out cuts.

    Held-out sizes round up (``ceil``) on what is left; with ``stratify`` each
    class's count per part is within 1 of its proportional share.
    """
    salt = f"{seed}:split"
    if stratify is None:
        n = df.count()
        sizes = holdout_sizes(n, fractions)
        ranked = hash_rank(df, id_col, salt)
        bounds = _cuts(sizes)
        return ranked.withColumn(split_col, _part_of(F.col("hash_rank"), bounds, names)).drop("hash_rank")
    counts = {r[0]: r[1] for r in df.groupBy(stratify).count().limit(MAX_CLASSES + 1).collect()}
    if len(counts) > MAX_CLASSES:
        raise ValueError("too many classes to stratify on")
    sizes = holdout_sizes(sum(counts.values()), fractions)
    quotas = class_quotas(counts, sizes)
    ranked = hash_rank(df, id_col, salt, [stratify])
    expr = None
    for c, q in quotas.items():
        cond = F.col(stratify).isNull() if c is None else F.col(stratify) == F.lit(c)
        part = _part_of(F.col("hash_rank"), _cuts(q), names)
        expr = F.when(cond, part) if expr is None else expr.when(cond, part)
    return ranked.withColumn(split_col, expr).drop("hash_rank")


def _cuts(sizes: Sequence[int]) -> list[int]:
    """Rank bounds in the order held-out parts first (test, validation, ...), the rest last."""
    out, acc = [], 0
    for s in list(sizes[1:])[::-1]:
        acc += s
        out.append(acc)
    return out


def _part_of(rank, bounds: list[int], names: Sequence[str]):
    held = list(names[1:])[::-1]
    expr = None
    for b, name in zip(bounds, held):
        expr = F.when(rank <= F.lit(b), F.lit(name)) if expr is None else expr.when(rank <= F.lit(b), F.lit(name))
    return F.lit(names[0]) if expr is None else expr.otherwise(F.lit(names[0]))


def stratified_folds(df: DataFrame, id_col: str, label: str, k: int = 5, seed: int = 42,
                     fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row: rank in a seeded hash order within each class, modulo k."""
    ranked = hash_rank(df, id_col, f"{seed}:folds", [label])
    return ranked.withColumn(fold_col, ((F.col("hash_rank") - 1) % F.lit(k)).cast("int")).drop("hash_rank")


def nested_samples(df: DataFrame, id_col: str, stratify: str, sizes: Sequence[int], seed: int = 42) -> list[DataFrame]:
    """Samples of the given sizes, each containing every smaller one; the two classes keep their shares, within one row."""
    ranked = materialize(hash_rank(df, id_col, f"{seed}:nested", [stratify]))
    counts = {r[0]: r[1] for r in ranked.groupBy(stratify).count().limit(3).collect()}
    if len(counts) > 2:
        raise ValueError("nested samples keep the shares of two classes only")
    total, first = sum(counts.values()), min(counts, default=None)
    samples = []
    for size in sizes:
        # Rounding one class's share and leaving the rest to the other never takes a row back as sizes grow.
        quota = (2 * size * counts.get(first, 0) + total) // (2 * total) if total else 0
        taken = F.when(F.col(stratify) == F.lit(first), quota).otherwise(size - quota)
        samples.append(ranked.where(F.col("hash_rank") <= taken).drop("hash_rank"))
    return samples


def sample_rows(df: DataFrame, id_col: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: the first ``n`` in seeded hash order."""
    key = hash_order(f"{seed}:sample", id_col)
    return df.withColumn("_k", key).orderBy("_k", id_col).limit(n).drop("_k")
