"""How long customers stay, and how far one table of customers lies from another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.operators.metrics import SCORE_BUCKETS, descending_cumsum
from churnforge.operators.stats import long_values
from churnforge.session import materialize


def survival_curve(df: DataFrame, group: str, time: str, event: str) -> DataFrame:
    """Kaplan-Meier estimate: the share of each group for which ``event`` (0 or 1) hasn't happened by each ``time``.

    Rows without the event count as at risk until their time. Null is a group of its own. The windows
    run over one row for each distinct time, not over customers.
    """
    counts = df.groupBy(group, time).agg(F.count("*").alias("leaving"), F.sum(event).cast("bigint").alias("churned"))
    later = Window.partitionBy(group).orderBy(F.col(time).desc())
    earlier = Window.partitionBy(group).orderBy(time)
    at_risk = counts.withColumn("at_risk", F.sum("leaving").over(later))
    staying = 1 - F.col("churned") / F.col("at_risk")
    return at_risk.select(group, time, "at_risk", "churned", F.product(staying).over(earlier).alias("survival"))


def column_drift(first: DataFrame, second: DataFrame, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """``column_name``, ``first_nulls``, ``second_nulls`` (shares of rows) and ``distance`` of each column's values, 0 to 1.

    For ``numbers`` the distance is the largest difference between the shares of values up to any number, for ``texts``
    half the sum of the differences between the values' shares. It is null if either table has no value.
    """

    def values(df: DataFrame, side: str) -> DataFrame:
        long = long_values(df, [*numbers, *texts], cast="string")
        return long.select("column_name", "v", *[F.lit(int(side == name)).alias(name) for name in ("first", "second")])

    counts = (values(first, "first").union(values(second, "second")).groupBy("column_name", "v")
              .agg(F.sum("first").alias("first"), F.sum("second").alias("second")))
    number = F.when(F.col("column_name").isin(*numbers), F.col("v").cast("double"))
    counts = materialize(counts.withColumn("number", number))
    known = F.col("v").isNotNull()
    totals = counts.groupBy("column_name").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in ("first", "second")],
        *[F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"{side}_known") for side in ("first", "second")],
        F.min("number").alias("lowest"), F.max("number").alias("highest"))
    # One row for each column.
    found = counts.where(known).join(F.broadcast(totals), "column_name")

    def apart(first_count: str, second_count: str) -> F.Column:
        return F.abs(F.try_divide(first_count, "first_known") - F.try_divide(second_count, "second_known"))

    place = F.try_divide(F.col("number") - F.col("lowest"), F.col("highest") - F.col("lowest"))
    running = descending_cumsum(found.where("number is not null"), ["column_name"], "number", ["first", "second"],
                                bucket=F.coalesce(F.floor(place * SCORE_BUCKETS), F.lit(0)))
    distances = (running.groupBy("column_name").agg(F.max(apart("cum_first", "cum_second")).alias("distance"))
                 .union(found.where(~F.col("column_name").isin(*numbers)).groupBy("column_name")
                        .agg((F.sum(apart("first", "second")) / 2).alias("distance"))))
    return totals.join(distances, "column_name", "left").select(
        "column_name", *[(1 - F.try_divide(f"{side}_known", f"{side}_rows")).alias(f"{side}_nulls") for side in ("first", "second")],
        "distance")
