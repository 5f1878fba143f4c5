"""Feature preparation as ``pyspark.ml`` stages.

A preparer is fitted on training rows only: its statistics (medians,
quartiles, means, levels) are a few numbers per column, gathered by one or
two aggregate jobs and kept as JSON in the fitted model's params. The fitted
model is a single projection, so it runs inside whole-stage code generation,
saves and loads with the pipeline, and scores new rows without refitting.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.operators.stats import quantile_table

MAX_LEVELS = 1_000


class _PrepParams(Params):
    numeric = Param(Params._dummy(), "numeric", "numeric input columns", TypeConverters.toListString)
    binary = Param(Params._dummy(), "binary", "two-level columns encoded as one indicator",
                   TypeConverters.toListString)
    categorical = Param(Params._dummy(), "categorical", "columns one-hot encoded on every level",
                        TypeConverters.toListString)
    scaling = Param(Params._dummy(), "scaling", "'robust' (median/IQR) or 'standard' (mean/std)",
                    TypeConverters.toString)
    categoricalFill = Param(Params._dummy(), "categoricalFill", "'none' or 'mode' for missing categories",
                            TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "array column of features, or '' for columns only",
                      TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numeric=[], binary=[], categorical=[], scaling="robust", categoricalFill="none",
                         outputCol="")


class TablePreparer(Estimator, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Impute, scale and encode columns into named ``double`` features.

    ``robust``: nulls become the median, then ``(x - median) / IQR`` with the
    interpolated quartiles of the filled values (a zero IQR divides by 1).
    ``standard``: nulls become the median, then ``(x - mean) / population std``
    (a zero std divides by 1). Two-level columns give one indicator for the
    larger level (``col=Yes``); categorical columns one indicator per level.
    Nulls and unseen levels give zeros, unless ``categoricalFill='mode'``.
    Feature order: numbers, then two-level, then categorical columns.
    """

    @keyword_only
    def __init__(self, numeric: Sequence[str] = (), binary: Sequence[str] = (), categorical: Sequence[str] = (),
                 scaling: str = "robust", categoricalFill: str = "none", outputCol: str = "") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PreparedTable":
        numeric = self.getOrDefault(self.numeric)
        binary = self.getOrDefault(self.binary)
        categorical = self.getOrDefault(self.categorical)
        scaling = self.getOrDefault(self.scaling)
        stats: dict = {"numeric": {}, "levels": {}, "mode": {}}
        if numeric:
            med = {r["column_name"]: r["q"][0] for r in quantile_table(df, numeric, [0.5]).collect()}
            filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(med.get(c))).alias(c) for c in numeric])
            if scaling == "robust":
                qs = {r["column_name"]: r["q"] for r in quantile_table(filled, numeric, [0.25, 0.75]).collect()}
                for c in numeric:
                    q1, q3 = (qs.get(c) or [None, None])
                    spread = (q3 - q1) if q1 is not None else None
                    stats["numeric"][c] = {"fill": med.get(c), "center": med.get(c),
                                           "scale": spread if spread else 1.0}
            else:
                row = filled.agg(*[F.avg(c).alias(f"{c}__m") for c in numeric],
                                 *[F.stddev_pop(c).alias(f"{c}__s") for c in numeric]).first()
                for c in numeric:
                    s = row[f"{c}__s"]
                    stats["numeric"][c] = {"fill": med.get(c), "center": row[f"{c}__m"],
                                           "scale": s if s else 1.0}
        text_cols = list(binary) + list(categorical)
        if text_cols:
            long = df.select(*[F.col(c).cast("string").alias(c) for c in text_cols]).unpivot(
                [], text_cols, "column_name", "value").where(F.col("value").isNotNull())
            counts = long.groupBy("column_name", "value").count()
            rows = counts.limit(MAX_LEVELS * len(text_cols) + 1).collect()
            if len(rows) > MAX_LEVELS * len(text_cols):
                raise ValueError("too many category levels to encode")
            for c in text_cols:
                vals = sorted((r["value"], r["count"]) for r in rows if r["column_name"] == c)
                stats["levels"][c] = [v for v, _ in vals]
                if vals:
                    stats["mode"][c] = min(vals, key=lambda t: (-t[1], t[0]))[0]
        model = PreparedTable(fitted=json.dumps(stats))
        return self._copyValues(model)


class PreparedTable(Model, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted :class:`TablePreparer`: one projection adding named feature columns."""

    fitted = Param(Params._dummy(), "fitted", "fitted statistics as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, fitted: str = "{}") -> None:
        super().__init__()
        self._setDefault(fitted="{}")
        self._set(**self._input_kwargs)

    def stats(self) -> dict:
        return json.loads(self.getOrDefault(self.fitted))

    def feature_specs(self) -> list[tuple[str, str, object]]:
        """(feature name, source column, level or None) in output order."""
        st = self.stats()
        specs: list[tuple[str, str, object]] = [(c, c, None) for c in self.getOrDefault(self.numeric)]
        for c in self.getOrDefault(self.binary):
            levels = st["levels"].get(c, [])
            if levels:
                specs.append((f"{c}={levels[-1]}", c, levels[-1]))
        for c in self.getOrDefault(self.categorical):
            for v in st["levels"].get(c, []):
                specs.append((f"{c}={v}", c, v))
        return specs

    def feature_names(self) -> list[str]:
        return [name for name, _, _ in self.feature_specs()]

    def feature_columns(self) -> dict[str, Column]:
        st = self.stats()
        fill_mode = self.getOrDefault(self.categoricalFill) == "mode"
        out: dict[str, Column] = {}
        for name, src, level in self.feature_specs():
            if level is None:
                p = st["numeric"][src]
                x = F.coalesce(F.col(src).cast("double"), F.lit(p["fill"]).cast("double"))
                out[name] = (x - F.lit(p["center"]).cast("double")) / F.lit(float(p["scale"]))
            else:
                v = F.col(src).cast("string")
                if fill_mode and src in st["mode"]:
                    v = F.coalesce(v, F.lit(st["mode"][src]))
                out[name] = F.when(v == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.feature_columns()
        out_col = self.getOrDefault(self.outputCol)
        if out_col:
            return df.withColumn(out_col, F.array(*cols.values()))
        return df.withColumns(cols)


def to_long(df: DataFrame, ids: Sequence[str], features: Sequence[str], name_col: str = "feature",
            value_col: str = "value") -> DataFrame:
    """Wide feature columns to ``(ids..., feature, value)`` rows, in feature order."""
    items = [F.struct(F.lit(f).alias(name_col), F.col(f"`{f}`").cast("double").alias(value_col)) for f in features]
    return df.select(*ids, F.explode(F.array(*items)).alias("_kv")).select(*ids, f"_kv.{name_col}", f"_kv.{value_col}")


def array_to_long(df: DataFrame, ids: Sequence[str], array_col: str, features: Sequence[str],
                  name_col: str = "feature", value_col: str = "value") -> DataFrame:
    """An array feature column to ``(ids..., feature, value)`` rows."""
    names = F.array(*[F.lit(f) for f in features])
    z = F.arrays_zip(names.alias("n"), F.col(array_col).alias("v"))
    return df.select(*ids, F.explode(z).alias("_kv")).select(
        *ids, F.col("_kv.n").alias(name_col), F.col("_kv.v").alias(value_col))
