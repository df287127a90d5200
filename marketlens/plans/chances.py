"""Probabilities learned from yes-or-no outcomes by logistic regression, on distributed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame


def learned_chances(past: DataFrame, now: DataFrame, features: Sequence[str], label: str = "label",
                    falling: Sequence[str] = (), out: str = "chance") -> DataFrame:
    """``now`` with the probability ``out`` that its outcome is 1, learned from ``past`` and its 0/1 ``label``.

    ``features`` are doubles without NULLs.  The probability never rises with a feature in
    ``falling``: its coefficient is bound to be 0 or less.  With nothing to learn from, chances are even.
    """
    if past.isEmpty():
        return now.selectExpr("*", f"0.5D AS {out}")
    regression = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=100)
    if falling:
        most = [0.0 if f in falling else float("inf") for f in features]
        regression = regression.setUpperBoundsOnCoefficients(Matrices.dense(1, len(features), most))
    else:
        regression = regression.setRegParam(1e-4)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="_features"), regression]).fit(past)
    scored = fitted.transform(now).withColumn(out, vector_to_array("probability")[1])
    return scored.drop("_features", "rawPrediction", "probability", "prediction")
