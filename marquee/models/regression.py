"""Linear models that are fitted by MLlib and applied as plain column expressions."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p

from marquee.workspace import checkpoint

# Default cap on the admissions growth factor that any model can predict.
MAX_GROWTH = 1000

# Growth from a few tickets is mostly noise, so sample weight rises with tickets up to this count.
_FULL_WEIGHT_THRESHOLD = 50
# A small ridge penalty keeps the solution unique when features are constant or collinear.
_RIDGE_PENALTY = 1e-4
# Round coefficients for reproducibility: floating-point sums vary slightly with row order.
_COEFFICIENT_DIGITS = 6


def fit_linear_predictor(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str = "gaussian",
    weight: Column | None = None,
) -> Column | None:
    """Fit a GLM and return its linear predictor, or None with fewer than two distinct labels."""
    features = [feature.cast("double") for feature in features]
    feature_names = [f"feature_{index}" for index in range(len(features))]
    # Collapse duplicate examples into one weighted row before the solver iterates over them.
    weighted_df = checkpoint(
        train_df.groupBy(*features, label.cast("double"))
        .agg(F.sum(lit(1) if weight is None else weight).cast("double"))
        .toDF(*feature_names, "label", "weight")
    )
    if not weighted_df.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(weighted_df)
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY
    )
    model = regression.fit(assembled_df)
    intercept, *slopes = (
        round(float(value), _COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (slope * feature for slope, feature in zip(slopes, features)), lit(intercept)
    )


def fit_growth_model(
    train_df: DataFrame,
    features: Sequence[Column],
    base_col: str,
    target_col: str,
    max_growth: float = MAX_GROWTH,
) -> Column:
    """Fit admissions growth and return an expression that predicts `target_col` from `base_col`.

    The label is the change in log(1 + admissions), which targets the median and so absolute error.
    Growth is clamped between 1 and `max_growth`. Falls back to `base_col` if no fit is possible.
    """
    log_growth = fit_linear_predictor(
        train_df,
        features,
        label=log1p(target_col) - log1p(base_col),
        weight=least(base_col, lit(_FULL_WEIGHT_THRESHOLD)) + 1,
    )
    if log_growth is None:
        return col(base_col).cast("double")
    return expm1(log1p(base_col) + clamp(log_growth, 0.0, math.log(max_growth)))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
