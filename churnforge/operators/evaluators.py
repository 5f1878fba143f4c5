"""Measures of scored rows for Spark ML's cross-validation and train-validation split."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators.metrics import score_quality
from churnforge.operators.models import positive_probability

MEASURES = ("roc_auc", "f1", "log_loss")


class ScoreEvaluator(Evaluator, HasLabelCol, HasProbabilityCol, DefaultParamsReadable, DefaultParamsWritable):
    """Exact ROC-AUC, F1 at ``threshold`` or log loss of a binary classifier's probabilities.

    Areas count every distinct score, unlike evaluators that sample the curve. Rows without a label are left out; a
    measure without a value (no rows, or one class for the area) is NaN.
    """

    measure = Param(Params._dummy(), "measure", "roc_auc, f1 or log_loss", typeConverter=TypeConverters.toString)
    threshold = Param(Params._dummy(), "threshold", "lowest probability that counts as positive, for f1", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, measure: str = "roc_auc", threshold: float = 0.5, labelCol: str = "label", probabilityCol: str = "probability") -> None:
        super().__init__()
        self._set(**{"measure": measure, "threshold": threshold, "labelCol": labelCol, "probabilityCol": probabilityCol} | self._input_kwargs)

    def _evaluate(self, dataset: DataFrame) -> float:
        measure = self.getOrDefault(self.measure)
        if measure not in MEASURES:
            raise ValueError(f"measure must be one of {', '.join(MEASURES)}, not {measure}")
        scored = dataset.select(F.lit(1).alias("all"), F.col(self.getLabelCol()).alias("label"),
                                positive_probability(self.getProbabilityCol()).alias("score")).where("label is not null")
        found = score_quality(scored, ["all"], self.getOrDefault(self.threshold)).first()
        return float("nan") if found is None or found[measure] is None else float(found[measure])

    def isLargerBetter(self) -> bool:
        return self.getOrDefault(self.measure) != "log_loss"
