"""Linear models that are fitted with MLlib and scored with plain column expressions."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, isnotnull, lit

from sellerhouse.sources.journal import Journal

# Distributed floating-point sums vary between runs, so round saved weights for reproducibility.
WEIGHT_DIGITS = 6


class LinearModel(NamedTuple):
    """An intercept and a weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Convert the linear predictor from log odds to a probability."""
        return 1 / (1 + exp(-self.value()))


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float
) -> LinearModel:
    """Fit an L2-regularized logistic regression on the rows with a non-null label."""
    estimator = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-5)
    return _to_linear_model(
        estimator.fit(_assemble_training_data(df, feature_cols, label_col)),
        feature_cols,
    )


def fit_ridge(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float
) -> LinearModel:
    """Fit a ridge regression in one pass over the rows with a non-null label."""
    estimator = LinearRegression(regParam=reg_param, solver="normal")
    return _to_linear_model(
        estimator.fit(_assemble_training_data(df, feature_cols, label_col)),
        feature_cols,
    )


def pad_with_both_labels(
    training_data: DataFrame, blank: dict[str, Column]
) -> DataFrame:
    """Append one row per label with ``blank`` features, so empty or single-class input can be fit."""
    padding = training_data.sparkSession.range(0, 2, 1, 1).select(
        col("id").cast("double").alias("label")
    )
    return training_data.unionByName(padding.withColumns(blank))


def save_parameters(spark: SparkSession, model_dir: str, **parameters: Any) -> None:
    """Save model parameters as JSON, superseding any previous version."""
    Journal(spark, f"{model_dir}/parameters").append(parameters)


def load_parameters(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Load the latest parameters written by ``save_parameters``."""
    parameters = Journal(spark, f"{model_dir}/parameters").latest()
    if parameters is None:
        raise FileNotFoundError(f"there is no fitted model at {model_dir}")
    return parameters


def _assemble_training_data(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    labelled = df.where(isnotnull(label_col)).select(
        col(label_col).cast("double").alias("label"),
        array(*feature_cols).alias("features"),
    )
    training_data = pad_with_both_labels(
        labelled, {"features": lit([0.0] * len(feature_cols))}
    )
    return training_data.withColumn("features", array_to_vector(col("features")))


def _to_linear_model(mllib_model: Any, feature_cols: Sequence[str]) -> LinearModel:
    weights = mllib_model.coefficients.toArray().round(WEIGHT_DIGITS).tolist()
    return LinearModel(
        round(mllib_model.intercept, WEIGHT_DIGITS),
        dict(zip(feature_cols, weights, strict=True)),
    )
