"""Model expected freight cost from weight and route, and compare it with what sellers charge."""

from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from sellerhouse.functions.measures import money_mean
from sellerhouse.ml.linear import LinearModel, load_parameters, save_parameters
from sellerhouse.model.entities import with_dimension_attributes
from sellerhouse.model.star import order_lines
from sellerhouse.sources.parquet import pin

FEATURES = ("weight", "interstate")
_CROSS_PRODUCT_PAIRS = [
    *combinations_with_replacement(FEATURES, 2),
    *((name, "freight") for name in FEATURES),
]


def compute_freight_sums(
    raw_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Materialize exact per-seller sums of the features, freight and their cross products.

    These are sufficient statistics for the fit and the comparison, so order lines are scanned once.
    """
    orders_with_state = with_dimension_attributes(
        orders, customers, "customer_id", "customer_state"
    )
    lines = order_lines(raw_items.where(col("freight_value") > 0), orders_with_state)
    lines = with_dimension_attributes(lines, products, "product_id", "product_weight_g")
    lines = with_dimension_attributes(
        lines, sellers, "seller_id", "seller_state"
    ).select(
        "seller_id",
        col("product_weight_g").cast("decimal(10,0)").alias("weight"),
        (col("seller_state") != col("customer_state")).cast("int").alias("interstate"),
        col("freight_value").alias("freight"),
    )
    valid_lines = lines.where((col("weight") > 0) & isnotnull("interstate"))
    return pin(
        valid_lines.groupBy("seller_id").agg(
            count("*").alias("line_count"),
            *(F.sum(name).alias(name) for name in (*FEATURES, "freight")),
            *(
                F.sum(col(a) * col(b)).alias(_cross_product_name(a, b))
                for a, b in _CROSS_PRODUCT_PAIRS
            ),
        )
    )


def fit_freight(sums: DataFrame, model_dir: str) -> None:
    """Fit and save an ordinary least squares model of freight on weight and the interstate flag.

    Covariances are computed with exact fractions, so a constant feature has exactly zero variance
    and gets a zero coefficient.
    """
    totals = (
        sums.agg(*(F.sum(name).alias(name) for name in sums.columns[1:]))
        .first()
        .asDict()
    )
    means = {
        name: Fraction(total or 0) / (totals["line_count"] or 1)
        for name, total in totals.items()
    }

    def compute_covariances(column: str) -> list[float]:
        return [
            float(
                means[_cross_product_name(name, column)] - means[name] * means[column]
            )
            for name in FEATURES
        ]

    cov_matrix = np.array([compute_covariances(name) for name in FEATURES])
    # Weight in grams is far larger than the 0/1 flag, so scale both before the collinearity check.
    scale = np.sqrt(np.where(cov_matrix.diagonal() > 0, cov_matrix.diagonal(), 1))
    solution = np.linalg.lstsq(
        cov_matrix / np.outer(scale, scale),
        compute_covariances("freight") / scale,
        1e-12,
    )
    weights = dict(zip(FEATURES, (solution[0] / scale).tolist(), strict=True))
    intercept = means["freight"] - sum(
        weight * means[name] for name, weight in weights.items()
    )
    save_parameters(sums.sparkSession, model_dir, model=LinearModel(intercept, weights))


def compare_freight(sums: DataFrame, model_dir: str) -> DataFrame:
    """Compare each seller's mean freight with the saved model's mean prediction for their lines."""
    model = LinearModel(*load_parameters(sums.sparkSession, model_dir)["model"])
    line_count = col("line_count")
    actual = money_mean(col("freight"), line_count)
    expected = model.value()
    return sums.withColumns(
        {name: col(name).cast("double") / line_count for name in FEATURES}
    ).select(
        "seller_id",
        "line_count",
        actual.alias("avg_freight"),
        expected.alias("expected_freight"),
        when(expected > 0, actual / expected).alias("freight_ratio"),
    )


def _cross_product_name(a: str, b: str) -> str:
    return "_times_".join(sorted([a, b]))
