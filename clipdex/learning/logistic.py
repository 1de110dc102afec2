"""Logistic regression over column expressions, fitted by MLlib and applied as a plain column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from clipdex.sources.workspace import checkpoint

# L2 regularization strength in equivalent examples, so it weakens as the training set grows.
_PRIOR_EXAMPLES = 2.0

# Round the weights for reproducibility: distributed floating-point sums vary between runs.
_WEIGHT_DECIMALS = 5


def fit_probability(
    df: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Fit a logistic regression and return a column with the probability that ``label`` is true.

    Rows with a null label are excluded from training. Returns ``fallback`` if the training data
    does not contain both classes.
    """
    training_data = checkpoint(
        df.filter(label.isNotNull()).select(
            array_to_vector(
                array(*(feature.cast("double") for feature in features))
            ).alias("features"),
            label.cast("double").alias("label"),
        )
    )
    total_count, positive_count = training_data.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        return fallback

    # With so few features, Newton's method needs far fewer passes than a gradient method.
    reg_param = _PRIOR_EXAMPLES / total_count
    model = GeneralizedLinearRegression(family="binomial", regParam=reg_param).fit(
        training_data
    )
    log_odds = lit(round(model.intercept, _WEIGHT_DECIMALS))
    for weight, feature in zip(model.coefficients.toArray().tolist(), features):
        log_odds += round(weight, _WEIGHT_DECIMALS) * feature.cast("double")
    return 1 / (1 + exp(-log_odds))
