"""Small generalized linear models exported as SQL expressions, so that inference is a simple projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from deskload.functions.literals import literal

# A small ridge penalty keeps the fit well defined under collinearity or perfect separation.
RIDGE_PENALTY = 1e-3


def fit_linear_predictor(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    weight: str = "1",
) -> str:
    """Fit a GLM of ``label`` on ``features`` and return its linear predictor as SQL, or ``0D`` for empty input.

    Each pass reduces the examples to a small Gram matrix. The Gaussian family takes one pass, the binomial a few.
    """
    train_df = examples.selectExpr(
        *features,
        f"CAST({label} AS DOUBLE) AS label",
        f"CAST({weight} AS DOUBLE) AS weight",
    )
    vectors = (
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(train_df)
        .drop(*features)
        .persist()
    )
    try:
        if not vectors.count():
            return "0D"
        model = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_PENALTY, weightCol="weight"
        ).fit(vectors)
    finally:
        vectors.unpersist()
    terms = (
        f"{literal(float(coef))} * {name}"
        for coef, name in zip(model.coefficients.toArray(), features)
    )
    return "(" + " + ".join([literal(float(model.intercept)), *terms]) + ")"
