"""Profiling and aggregation operators.

Each operator profiles many columns in one job: columns are unpivoted into
``(column_name, value)`` rows and aggregated together, so the table is scanned
once whatever the number of columns. Results that are bounded by the number
of columns or categories (never by rows) may be collected to the driver, for
instance the min and max that place histogram edges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnforge.functions.columns import round_half_even


def long_values(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), cast: str | None = "double",
                name_col: str = "column_name", value_col: str = "v") -> DataFrame:
    """Unpivot ``cols`` into ``(ids..., column_name, v)`` rows; nulls are kept."""
    base = df.select(*ids, *[(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in cols])
    return base.unpivot(list(ids), list(cols), name_col, value_col)


def value_count_table(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Non-null values of ``cols`` with their frequencies, per ``by`` group.

    Pre-aggregating by value before any per-group work means later steps see
    each distinct value once: exact quantiles and kernel sums then scale with
    the number of distinct values, not rows.
    """
    long = long_values(df, cols, ids=by)
    return long.where(F.col("v").isNotNull()).groupBy(*by, "column_name", "v").agg(F.count("*").alias("cnt"))


def value_range(v: Column) -> Column:
    """A number that grows with ``v``: the same for values within 0.3% of each other, NaN above all."""
    size = F.least(F.floor(F.log2(F.abs(v)) * 256), F.lit(1024 * 256)) + 300_000
    return F.when(F.isnan(v), 1_000_000).when(v > 0, size).when(v < 0, -size).otherwise(0).cast("int")


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles, interpolated at position p(n - 1), per column and group.

    Returns ``(by..., column_name, q)`` with ``q`` an array aligned with ``probs``. Values are counted by ranges first;
    only the few ranges that hold a wanted position are then sorted, each by itself, so no task holds a whole column.
    """
    keys = [*by, "column_name"]
    counts = value_count_table(df, cols, by).withColumn("range", value_range(F.col("v")))
    ordered = Window.partitionBy(*keys).orderBy("range")
    position = lambda p, n: F.lit(float(p)) * (n - 1)
    places = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(position(p, F.col("n"))), F.ceil(position(p, F.col("n")))) for p in probs])))
    ranges = (counts.groupBy(*keys, "range").agg(F.sum("cnt").alias("rows"))
              .select(*keys, "range", "rows", (F.sum("rows").over(ordered) - F.col("rows")).alias("before"),
                      F.sum("rows").over(Window.partitionBy(*keys)).alias("n"))
              .withColumn("places", F.filter(places, lambda at: (at >= F.col("before")) & (at < F.col("before") + F.col("rows"))))
              .where(F.size("places") > 0))
    # At most two ranges for each column, group and probability: a bounded broadcast.
    chosen = F.broadcast(ranges.select(*[F.col(c).alias(f"_{c}") for c in [*keys, "range"]], "before", "n", "places"))
    # One shuffle of the chosen ranges serves their sorting and the last grouping.
    inside = counts.join(chosen, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*keys, "range"]]).repartition(*keys)
    end = F.col("before") + F.sum("cnt").over(Window.partitionBy(*keys, "range").orderBy("v"))
    held = F.filter("places", lambda at: (at >= F.col("end") - F.col("cnt")) & (at < F.col("end")))
    values = inside.withColumn("end", end).select(*keys, "n", "v", F.explode(held).alias("place"))
    found = values.groupBy(*keys, "n").agg(F.map_from_entries(F.collect_list(F.struct("place", "v"))).alias("at"))

    def quantile(p: float) -> Column:
        where = position(p, F.col("n"))
        low, high = F.floor(where), F.ceil(where)
        below, above = F.col("at")[low], F.col("at")[high]
        return F.when(below == above, below).otherwise((high - where) * below + (where - low) * above)

    return found.select(*keys, F.array(*map(quantile, probs)).alias("q"))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Exact quantiles of each column as a small dict (bounded by columns x probs)."""
    rows = quantile_table(df, cols, probs).collect()
    found = {r["column_name"]: list(r["q"]) for r in rows}
    return {c: found.get(c, [None] * len(probs)) for c in cols}


def profile_columns(df: DataFrame) -> DataFrame:
    """Row count, SQL type, non-null and null count of every column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(c) for c in df.columns]
    one = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(c).alias("non_null")) for c in df.columns]))
    out = one.select(F.col("__rows").alias("rows"), rows.alias("p")).select(
        "p.column_name", "p.data_type", "rows", "p.non_null")
    return out.select("column_name", "data_type", "rows", "non_null",
                      (F.col("rows") - F.col("non_null")).alias("nulls"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column (nulls ignored)."""
    long = long_values(df, cols).where(F.col("v").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quarts = quantile_table(df, cols, [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    joined = names.join(moments, "column_name", "left").join(F.broadcast(quarts), "column_name", "left")
    return joined.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of every value of every column, exact comparison, null as its own value."""
    long = long_values(df, cols, cast="string", value_col="value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties: smallest) and its count."""
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    agg = counts.groupBy("column_name").agg(
        F.sum("rows").alias("count"), F.count("value").alias("distinct"),
        F.min_by("value", F.struct((-F.col("rows")).alias("r"), F.col("value"))).alias("top"),
        F.max("rows").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(agg, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"), "top", F.col("freq").cast("bigint"))


def binary_summary(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Totals, ones, zeros and percentages (2 places, half to even) of 0/1 flags."""
    aggs = []
    for c in flags:
        aggs += [F.count(c).alias(f"{c}__t"), F.count_if(F.col(c) == 1).alias(f"{c}__1"),
                 F.count_if(F.col(c) == 0).alias(f"{c}__0")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("flag"), F.col(f"{c}__t").alias("total"), F.col(f"{c}__1").alias("ones"),
                 F.col(f"{c}__0").alias("zeros")) for c in flags]))
    out = one.select(rows.alias("r")).select("r.*")

    def pct(x: str) -> Column:
        return F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
            round_half_even(F.lit(100.0) * F.col(x) / F.col("total"), 2))

    return out.select("flag", "total", "ones", "zeros", pct("ones").alias("pct_ones"), pct("zeros").alias("pct_zeros"))


def row_counts(df: DataFrame, id_col: str) -> DataFrame:
    """How often each complete record occurs; records with any null are left out."""
    return df.dropna().groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).select(id_col, "copies")


def class_shares(counts: DataFrame, group_cols: Sequence[str], count_col: str = "customers") -> DataFrame:
    """Add ``share``: each row's count over its group's total (a small table)."""
    w = Window.partitionBy(*group_cols)
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(w))


def column_domains(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Sorted distinct values of categorical columns; min and max of numeric ones, in one aggregate."""
    aggs = [F.array_sort(F.collect_set(c)).alias(f"{c}__d") for c in categorical]
    for c in numeric:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__lo"), F.max(F.col(c).cast("double")).alias(f"{c}__hi")]
    one = df.agg(*aggs)
    null_arr = F.lit(None).cast("array<string>")
    null_d = F.lit(None).cast("double")
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__d").alias("domain"),
                      null_d.alias("min_value"), null_d.alias("max_value")) for c in categorical]
    items += [F.struct(F.lit(c).alias("column_name"), null_arr.alias("domain"),
                       F.col(f"{c}__lo").alias("min_value"), F.col(f"{c}__hi").alias("max_value")) for c in numeric]
    return one.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def segment_kpis(df: DataFrame, segments: Sequence[str], label: str, measures: dict[str, str],
                 decimals: int = 2) -> DataFrame:
    """Per value of each segment column: size, label rate in percent and measure means.

    A null segment value is kept as its own segment. Rates and means are
    rounded half to even; rows are ordered by rate descending, then segment.
    """
    ids = [label] + list(measures.values())
    long = df.select(*ids, *[F.col(s).cast("string").alias(s) for s in segments]).unpivot(
        ids, list(segments), "dimension", "segment")
    aggs = [F.count(F.lit(1)).alias("customers"),
            round_half_even(F.lit(100.0) * F.avg(F.col(label)), decimals).alias(f"{label}_rate_pct")]
    aggs += [round_half_even(F.avg(F.col(src)), decimals).alias(name) for name, src in measures.items()]
    out = long.groupBy("dimension", "segment").agg(*aggs)
    return out.orderBy("dimension", F.col(f"{label}_rate_pct").desc_nulls_last(), F.col("segment").asc_nulls_first())


def target_rate(df: DataFrame, dims: Sequence[str], label: str, count_name: str, rate_name: str) -> DataFrame:
    """Mean label per value of each dimension, one dimension at a time; null values dropped."""
    long = df.select(label, *[F.col(d).cast("string").alias(d) for d in dims]).unpivot(
        [label], list(dims), "dimension", "value").where(F.col("value").isNotNull())
    out = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias(count_name), F.avg(F.col(label).cast("double")).alias(rate_name))
    return out.orderBy("dimension", F.col(rate_name).desc(), "value")


def crosstab_counts(df: DataFrame, dims: Sequence[str], label: str) -> DataFrame:
    """Count per category and class; rows with a null value or label are left out."""
    long = df.select(label, *[F.col(d).cast("string").alias(d) for d in dims]).unpivot(
        [label], list(dims), "dimension", "value")
    long = long.where(F.col("value").isNotNull() & F.col(label).isNotNull())
    return long.groupBy("dimension", "value", label).agg(F.count(F.lit(1)).alias("customers"))


def share_within_group(df: DataFrame, dims: Sequence[str], label: str) -> DataFrame:
    """Class counts and shares inside each category; a null category is its own segment."""
    long = df.select(label, *[F.col(d).cast("string").alias(d) for d in dims]).unpivot(
        [label], list(dims), "dimension", "value")
    counts = long.groupBy("dimension", "value", label).agg(F.count(F.lit(1)).alias("customers"))
    return class_shares(counts, ["dimension", "value"])


def top_segment(df: DataFrame, dims: Sequence[str], label: str) -> DataFrame:
    """The highest-rate value of each dimension, ties to the smallest value."""
    long = df.select(label, *[F.col(d).cast("string").alias(d) for d in dims]).unpivot(
        [label], list(dims), "dimension", "value").where(F.col("value").isNotNull())
    rates = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col(label).cast("double")).alias(f"{label}_rate"))
    best = rates.groupBy("dimension").agg(F.min_by(
        F.struct("value", "customers", f"{label}_rate"),
        F.struct((-F.col(f"{label}_rate")).alias("r"), F.col("value"))).alias("b"))
    return best.select("dimension", "b.*")


def _min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__lo"), F.max(F.col(c).cast("double")).alias(f"{c}__hi")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column, the max in the last bin, empty bins kept.

    A constant column gets the range ``[v - 0.5, v + 0.5]``. The edges come
    from one small aggregate; the counting is one grouped scan.
    """
    spark = df.sparkSession
    ranges = {}
    for c, (lo, hi) in _min_max(df, cols).items():
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[c] = (lo, hi)
    if not ranges:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    long = long_values(df, list(ranges)).where(F.col("v").isNotNull())
    # One row per column: a broadcast bounded by the number of columns.
    edges = spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in ranges.items()],
                                  "column_name string, lo double, hi double")
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(1)), F.lit(bins)).cast("int")
    # Division may round a value over an edge: the bin follows the edges that the result shows.
    below = F.col("v") < F.col("lo") + (F.col("bin") - 1) * width
    above = (F.col("v") >= F.col("lo") + F.col("bin") * width) & (F.col("bin") < bins)
    binned = long.join(F.broadcast(edges), "column_name").withColumn("bin", b).select(
        "column_name", (F.col("bin") - below.cast("int") + above.cast("int")).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = edges.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"), (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def nice_step(lo: float, hi: float, max_bins: int = 30) -> float:
    """Smallest step of the form 1, 2 or 5 times a power of ten giving at most ``max_bins`` bins."""
    if lo == hi:
        return 1.0
    for k in range(-12, 20):
        for m in (1, 2, 5):
            step = m * 10.0 ** k if k >= 0 else m / 10.0 ** (-k)
            if math.ceil(hi / step) - math.floor(lo / step) <= max_bins:
                return float(step)
    raise ValueError("range too wide for a round step")


def nice_histogram(df: DataFrame, cols: Sequence[str], max_bins: int = 30) -> DataFrame:
    """Histogram on round edges: bins start at multiples of a 1/2/5 x 10^k step; empty bins omitted."""
    steps = {c: nice_step(lo, hi, max_bins) for c, (lo, hi) in _min_max(df, cols).items() if lo is not None}
    if not steps:
        return df.sparkSession.createDataFrame([], "column_name string, start double, step double, count bigint")
    long = long_values(df, list(steps)).where(F.col("v").isNotNull())
    sizes = df.sparkSession.createDataFrame(list(steps.items()), "column_name string, step double")
    binned = long.join(F.broadcast(sizes), "column_name").select(
        "column_name", (F.floor(F.col("v") / F.col("step")) * F.col("step")).alias("start"), "step")
    return binned.groupBy("column_name", "start", "step").agg(F.count(F.lit(1)).alias("count"))


def box_stats(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per column and group."""
    quarts = quantile_table(df, cols, [0.25, 0.5, 0.75], by=[by]).select(
        by, "column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    quarts = quarts.withColumn("iqr", F.col("q3") - F.col("q1"))
    long = long_values(df, cols, ids=[by]).where(F.col("v").isNotNull())
    # The quartile table has one row per column and group: a bounded broadcast.
    j = long.join(F.broadcast(quarts), [by, "column_name"])
    lo_f = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_f = F.col("q3") + F.lit(1.5) * F.col("iqr")
    agg = j.groupBy("column_name", by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_f) | (F.col("v") > hi_f)).alias("outliers"))
    return agg.select("column_name", by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def kde(df: DataFrame, col: str, by: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a ``points`` grid, each group normalised alone.

    Bandwidth is ``s * n^(-1/5)`` (s the sample std); the grid runs from
    ``min - 3h`` to ``max + 3h``. The kernel sum runs over distinct values
    weighted by their frequency, so the work grows with distinct values.
    """
    spark = df.sparkSession
    vals = df.select(by, F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & F.col(by).isNotNull())
    stats = vals.groupBy(by).agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                                 F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    params = {}
    for r in stats:
        if r["n"] < 2 or r["s"] is None or r["s"] == 0:
            continue
        h = r["s"] * r["n"] ** (-0.2)
        params[r[by]] = (r["n"], h, r["lo"] - 3 * h, r["hi"] + 3 * h)
    schema = f"{by} {df.schema[by].dataType.simpleString()}, point int, x double, density double"
    if not params:
        return spark.createDataFrame([], schema)
    counts = vals.where(F.col(by).isin(list(params))).groupBy(by, "v").agg(F.count(F.lit(1)).alias("cnt"))

    def per_group(i: int) -> Column:
        expr = None
        for g, p in params.items():
            cond = F.col(by) == F.lit(g)
            expr = F.when(cond, F.lit(float(p[i]))) if expr is None else expr.when(cond, F.lit(float(p[i])))
        return expr

    n, h, g_lo, g_hi = (per_group(i) for i in range(4))
    step = (g_hi - g_lo) / F.lit(float(points - 1))
    grid = counts.select(by, "v", "cnt", n.alias("n"), h.alias("h"), g_lo.alias("g_lo"), step.alias("step"),
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("g_lo") + F.col("point") * F.col("step")
    z = (x - F.col("v")) / F.col("h")
    kernel = F.col("cnt") * F.exp(-(z * z) / F.lit(2.0)) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    out = grid.groupBy(by, "point", "n", "g_lo", "step").agg(F.sum(kernel).alias("ksum"))
    return out.select(by, F.col("point").cast("int").alias("point"),
                      (F.col("g_lo") + F.col("point") * F.col("step")).alias("x"),
                      (F.col("ksum") / F.col("n")).alias("density"))


def scatter_density(df: DataFrame, x: str, y: str, by: str, bins: int = 20,
                    x_name: str = "x_bin", y_name: str = "y_bin") -> DataFrame:
    """Joint counts of two measures per group on a ``bins`` x ``bins`` equal-width grid."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    mm = _min_max(rows, [x, y])

    def bin_of(c: str) -> Column:
        lo, hi = mm[c]
        if lo is None or lo == hi:
            return F.lit(1)
        w = (hi - lo) / bins
        return F.least(F.floor((F.col(c).cast("double") - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")

    return rows.groupBy(by, bin_of(x).alias(x_name), bin_of(y).alias(y_name)).agg(
        F.count(F.lit(1)).alias("customers"))


def correlation_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> list[tuple[str, str, object]]:
    """Pearson correlation of each pair over rows where both are non-null, in one aggregate.

    Null when fewer than two rows or either column is constant on them
    (``corr`` would divide by zero; ``try_divide`` of the co-moments does not).
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
        sxy, sxx, syy = F.regr_sxy(xb, xa), F.regr_sxx(xb, xa), F.regr_syy(xb, xa)
        r = F.try_divide(sxy, F.sqrt(sxx * syy))
        aggs.append(F.when((sxx > 0) & (syy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias(f"c{i}"))
    row = df.agg(*aggs).first()
    return [(a, b, row[f"c{i}"]) for i, (a, b) in enumerate(pairs)]


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long-form Pearson matrix over every ordered pair, diagonal included."""
    pairs = [(a, b) for a in cols for b in cols]
    rows = correlation_pairs(df, pairs)
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def target_correlation(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Signed correlation of each column with the label, ranked descending (nulls last, ties by name)."""
    rows = [(a, c) for a, _, c in correlation_pairs(df, [(c, label) for c in cols])]
    out = df.sparkSession.createDataFrame(rows, "column_name string, corr double")
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column_name"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def cohort_rate(df: DataFrame, col: str, cut: float, label: str, low_name: str, high_name: str,
                count_name: str, rate_name: str) -> DataFrame:
    """Label rate of rows with ``col <= cut`` against ``col > cut``; nulls in neither."""
    low = F.col(col) <= F.lit(cut)
    high = F.col(col) > F.lit(cut)
    y = F.col(label).cast("double")
    one = df.agg(F.count_if(low).alias("n_lo"), F.avg(F.when(low, y)).alias("r_lo"),
                 F.count_if(high).alias("n_hi"), F.avg(F.when(high, y)).alias("r_hi"))
    rows = F.array(
        F.struct(F.lit(low_name).alias("cohort"), F.col("n_lo").alias(count_name), F.col("r_lo").alias(rate_name)),
        F.struct(F.lit(high_name).alias("cohort"), F.col("n_hi").alias(count_name), F.col("r_hi").alias(rate_name)))
    return one.select(F.explode(rows).alias("r")).select("r.*")


def mean_by_label(df: DataFrame, label: str, measures: dict[str, str]) -> DataFrame:
    """Row count and mean of each measure per label value."""
    aggs = [F.count(F.lit(1)).alias("customers")] + [F.avg(F.col(src)).alias(n) for n, src in measures.items()]
    return df.groupBy(label).agg(*aggs)

