"""Predict an order's late-delivery risk and delivery time at the moment of purchase.

Both models use the promised lead time, the order's total weight and line count, and target
encodings of ``pace`` (log delivery time) by route type, destination state and seller. Durations
are log-transformed, so outliers such as lost parcels do not dominate the fit and need no
clipping.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    percentile,
    to_date,
    when,
)

from sellerhouse.functions.dates import days_between
from sellerhouse.functions.measures import DELIVERED, PROMISED, PURCHASED, is_late
from sellerhouse.functions.text import normalize_code
from sellerhouse.ml.linear import (
    LinearModel,
    fit_logistic,
    fit_ridge,
    load_parameters,
    save_parameters,
)
from sellerhouse.model.entities import with_dimension_attributes
from sellerhouse.operators.joins import spread_join
from sellerhouse.sources.parquet import pin, read_table, write_table

ROUTE_FACTORS = ("reach", "lane")
NUMERIC_FEATURES = ("allowance", "weight", "size", "senders")
FEATURES = (
    *(f"{route}_pace" for route in ROUTE_FACTORS),
    "seller_pace",
    "slowest_pace",
    *NUMERIC_FEATURES,
)
# Target encoding smoothing: a pseudo-count of orders that shrinks each group to the global mean.
PRIOR_ORDERS = 5
REG_PARAM = 1e-3


class OrderFeatures(NamedTuple):
    """Per-order features, plus ``parcels``: one row per order and seller with a ``lines`` count."""

    orders: DataFrame
    parcels: DataFrame

    def where(self, condition: Column) -> "OrderFeatures":
        """Return a copy with the orders filtered by ``condition``."""
        return self._replace(orders=self.orders.where(condition))

    def with_sellers(self) -> DataFrame:
        """Return the parcels of these orders, each joined with its order's ``pace``."""
        return spread_join(
            self.parcels, self.orders.select("order_id", "pace"), "order_id"
        )


def build_order_features(
    merged_orders: DataFrame,
    raw_items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> OrderFeatures:
    """Materialize each order's purchase-time features, with labels for training and evaluation."""
    grams = col("product_weight_g")
    items_with_weight = with_dimension_attributes(
        raw_items, products, "product_id", "product_weight_g"
    )
    parcels = items_with_weight.groupBy("order_id", "seller_id").agg(
        count("*").alias("lines"), F.sum(when(grams > 0, grams)).alias("grams")
    )
    parcels = pin(
        with_dimension_attributes(parcels, sellers, "seller_id", "seller_state")
    )
    order_stats = parcels.groupBy("order_id").agg(
        log(F.sum("grams")).alias("weight"),
        log(F.sum("lines")).alias("size"),
        log(count("*")).alias("senders"),
        F.min(normalize_code("seller_state")).alias("origin"),
        F.max(normalize_code("seller_state")).alias("other_origin"),
    )
    orders = merged_orders.join(order_stats, "order_id", "left")
    origin = col("origin")
    destination = normalize_code("customer_state")
    route_type = (
        when(origin != col("other_origin"), "several states")
        .when(origin != destination, "interstate")
        .when(origin == destination, "local")
        .otherwise("unknown")
    )
    order_features = with_dimension_attributes(
        orders, customers, "customer_id", "customer_state"
    ).select(
        "order_id",
        "purchase_date",
        route_type.alias("reach"),
        concat_ws(" to ", route_type, destination).alias("lane"),
        _log_days(days_between(PURCHASED, PROMISED)).alias("allowance"),
        "weight",
        "size",
        "senders",
        to_date(DELIVERED).alias("delivery_date"),
        "fulfillment_days",
        _log_days(col("fulfillment_days")).alias("pace"),
        is_late().alias("is_late"),
    )
    return OrderFeatures(pin(order_features), parcels)


def fit_late_risk(features: OrderFeatures, cutoff: date, model_dir: str) -> None:
    """Fit and save a late-delivery classifier on orders purchased and delivered before ``cutoff``."""
    training_data, means = _prepare_training_set(features, cutoff, model_dir)
    model = fit_logistic(training_data, FEATURES, "is_late", REG_PARAM)
    save_parameters(training_data.sparkSession, model_dir, model=model, typical=means)


def score_late_risk(features: OrderFeatures, model_dir: str) -> DataFrame:
    """Return each order's predicted ``late_probability`` and, where known, its actual label."""
    parameters = load_parameters(features.orders.sparkSession, model_dir)
    probability = LinearModel(*parameters["model"]).probability()
    return _encode_features(features, model_dir, parameters["typical"]).select(
        "order_id", "is_late", probability.alias("late_probability")
    )


def fit_promise(
    features: OrderFeatures, cutoff: date, model_dir: str, service_level: float = 0.9
) -> None:
    """Fit and save a delivery time regression and the margin needed to meet ``service_level``."""
    training_data, means = _prepare_training_set(features, cutoff, model_dir)
    model = fit_ridge(training_data, FEATURES, "pace", REG_PARAM)
    # Round residuals to steps of 0.1% so that the exact percentile needs only a small histogram.
    residual = F.round(col("pace") - model.value(), 3)
    margin = training_data.agg(percentile(residual, service_level)).first()[0] or 0.0
    save_parameters(
        training_data.sparkSession, model_dir, model=model, typical=means, margin=margin
    )


def score_promise(features: OrderFeatures, model_dir: str) -> DataFrame:
    """Return each order's ``promised_days`` and, where known, its actual fulfillment days."""
    parameters = load_parameters(features.orders.sparkSession, model_dir)
    predicted_log_days = (
        LinearModel(*parameters["model"]).value() + parameters["typical"]["pace"]
    )
    days = greatest(F.round(expm1(predicted_log_days + parameters["margin"])), lit(1))
    promised_days = coalesce(days.try_cast("int"), lit(2**31 - 1))
    return _encode_features(features, model_dir, parameters["typical"]).select(
        "order_id", "fulfillment_days", promised_days.alias("promised_days")
    )


def _prepare_training_set(
    features: OrderFeatures, cutoff: date, model_dir: str
) -> tuple[DataFrame, dict[str, float]]:
    """Save target encoding statistics and return the encoded training data and column means."""
    train_features = features.where(
        (col("purchase_date") < cutoff)
        & (col("delivery_date") < cutoff)
        & (col("fulfillment_days") >= 0)
    )
    means_df = train_features.orders.agg(
        *(avg(_to_decimal(name)).alias(name) for name in ("pace", *NUMERIC_FEATURES))
    )
    means = {name: float(mean or 0) for name, mean in means_df.first().asDict().items()}
    history = (
        train_features.orders.unpivot("pace", ROUTE_FACTORS, "factor", "level")
        .union(
            train_features.with_sellers().unpivot(
                "pace", "seller_id", "factor", "level"
            )
        )
        .groupBy("factor", "level")
        .agg(
            count("*").alias("orders"),
            F.sum(_to_decimal("pace")).cast("double").alias("total"),
        )
    )
    write_table(history, model_dir, "history")
    return (
        pin(_encode_features(train_features, model_dir, means, in_history=True)),
        means,
    )


def _encode_features(
    features: OrderFeatures,
    model_dir: str,
    means: dict[str, float],
    in_history: bool = False,
) -> DataFrame:
    """Target-encode the categorical features and mean-centre the numeric ones, with nulls as 0.

    Set ``in_history`` for training orders to use leave-one-out encoding. Otherwise the encoding
    of a low-volume seller would leak the label.
    """
    history = read_table(features.orders.sparkSession, model_dir, "history")
    order_count = col("orders") - int(in_history)
    target_sum = col("total") - col("pace") if in_history else col("total")
    encoding = coalesce(
        (target_sum - order_count * means["pace"]) / (order_count + PRIOR_ORDERS),
        lit(0.0),
    )

    def target_encode(df: DataFrame, factor: str) -> DataFrame:
        level_stats = history.where(col("factor") == factor).select(
            col("level").alias(factor), "orders", "total"
        )
        joined = spread_join(df, level_stats, factor, "left")
        return joined.withColumn(f"{factor}_pace", encoding).drop("orders", "total")

    weighted_mean = F.sum(_to_decimal("seller_id_pace") * col("lines")).cast(
        "double"
    ) / F.sum("lines")
    parcels_by_order = target_encode(features.with_sellers(), "seller_id").groupBy(
        "order_id"
    )
    seller_features = parcels_by_order.agg(
        weighted_mean.alias("seller_pace"),
        F.max("seller_id_pace").alias("slowest_pace"),
    )
    orders = features.orders.join(seller_features, "order_id", "left").fillna(
        0.0, seller_features.columns[1:]
    )
    for route in ROUTE_FACTORS:
        orders = target_encode(orders, route)
    return orders.withColumns(
        {name: coalesce(col(name) - mean, lit(0.0)) for name, mean in means.items()}
    )


def _log_days(days: Column) -> Column:
    """Return ``log1p(days)``, clamping negative durations to 0."""
    return when(days > 0, log1p(days)).when(days <= 0, 0.0)


def _to_decimal(column: str) -> Column:
    """Cast to decimal so that sums do not depend on row order."""
    return col(column).cast("decimal(8,6)")
