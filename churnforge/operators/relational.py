"""Joins, ranks and ordering helpers that stay distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Beyond the bound the join falls back to a shuffle join chosen by Spark.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bucketed_row_number(df: DataFrame, order: Sequence[Column], bucket: Column,
                        partition: Sequence[str] = (), name: str = "row_number") -> DataFrame:
    """Exact 1-based row number over ``order`` without a single-task window.

    ``bucket`` must be non-decreasing along ``order`` (a coarse prefix of the
    sort key, such as a hash prefix or a time bucket). Rows are counted per
    bucket, the bucket offsets come from a running sum over the small bucket
    table, and the window runs inside each bucket only. Null is a group of its own.
    """
    with_b = df.withColumn("_bucket", bucket)
    totals = with_b.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, "_bucket", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    offsets = offsets.toDF(*[f"_of_{c}" for c in [*partition, "_bucket"]], "_off")
    same = [with_b[c].eqNullSafe(offsets[f"_of_{c}"]) for c in [*partition, "_bucket"]]
    wi = Window.partitionBy(*partition, "_bucket").orderBy(*order)
    return (with_b.join(offsets, same)
            .withColumn(name, F.col("_off") + F.row_number().over(wi))
            .select(*df.columns, name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k (a top-k sort, never a full one)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def stack_results(frames: dict[str, DataFrame], tag: str) -> DataFrame:
    """Union frames by column name with a tag column naming each frame's source."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def attach_scores(df: DataFrame, scores: DataFrame, id_col: str) -> DataFrame:
    """Customer attributes with their scores by id (left join; customers without a score keep nulls)."""
    return df.join(scores, id_col, "left")
