"""Run models on a directory of input tables, saving them to ``target`` or a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from sellerhouse.ml import churn, delivery, demand, freight, reviews, segments
from sellerhouse.model.tables import open_tables
from sellerhouse.session import new_scratch_path

# Time-based splits: models train on data before these dates and are scored on the rest.
TRAINING_CUTOFF = date(2018, 6, 1)
CHURN_QUARTER_START = date(2018, 7, 1)
FORECAST_START = date(2018, 9, 3)


def late_delivery_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the late-delivery probability of each order purchased on or after ``cutoff``."""
    target = target or new_scratch_path(spark, "late_risk")
    features = _build_order_features(spark, source)
    delivery.fit_late_risk(features, cutoff, target)
    return delivery.score_late_risk(
        features.where(col("purchase_date") >= cutoff), target
    )


def delivery_promise_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict delivery days at a 90% service level for orders purchased on or after ``cutoff``."""
    target = target or new_scratch_path(spark, "promise")
    features = _build_order_features(spark, source)
    delivery.fit_promise(features, cutoff, target)
    return delivery.score_promise(
        features.where(col("purchase_date") >= cutoff), target
    )


def low_review_classifier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict low-score probability from text alone for reviews created on or after ``cutoff``."""
    target = target or new_scratch_path(spark, "low_review")
    tokenized = reviews.tokenize_reviews(open_tables(spark, source)["raw_reviews"])
    reviews.fit_low_review(tokenized, cutoff, target)
    holdout = tokenized.where(to_date("review_creation_date") >= cutoff)
    return reviews.score_low_review(holdout, target)


def review_complaint_topics(
    spark: SparkSession, source: str, topics: int = 6
) -> DataFrame:
    """Extract topics from low-score reviews and return each seller's topic distribution."""
    tables = open_tables(spark, source)
    tokenized = reviews.tokenize_reviews(tables["raw_reviews"])
    return reviews.extract_complaint_topics(
        tokenized, tables["raw_order_items"], topics
    )


def freight_cost_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare each seller's mean freight with the cost predicted from weight and route."""
    target = target or new_scratch_path(spark, "freight")
    tables = open_tables(spark, source)
    sums = freight.compute_freight_sums(
        tables["raw_order_items"],
        tables["fact_orders"],
        tables["raw_products"],
        tables["dim_seller"],
        tables["dim_customer"],
    )
    freight.fit_freight(sums, target)
    return freight.compare_freight(sums, target)


def seller_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster established sellers into five segments by volume, on-time rate and delivery time."""
    target = target or new_scratch_path(spark, "segments")
    profiles = segments.build_seller_profiles(
        open_tables(spark, source)["dated_parcels"]
    )
    segments.fit_segments(profiles, target)
    return segments.assign_segments(profiles, target)


def seller_churn_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scoring_date: date = CHURN_QUARTER_START,
    history_quarters: int = churn.HISTORY_QUARTERS,
) -> DataFrame:
    """Predict the probability that each seller active last quarter has no sales in the next.

    The classifier trains on all sellers from the last ``history_quarters`` fully labelled quarters.
    """
    target = target or new_scratch_path(spark, "churn")
    tables = open_tables(spark, source)
    inputs = tables.pick(["raw_order_items", "fact_orders", "raw_reviews"])
    snapshots = churn.build_quarterly_snapshots(
        *inputs.values(), scoring_date, history_quarters
    )
    churn.fit_churn(snapshots, scoring_date, target)
    return churn.score_churn(snapshots, scoring_date, target)


def state_demand_forecast(
    spark: SparkSession, source: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily orders per customer state, with actuals and a naive baseline."""
    tables = open_tables(spark, source)
    daily_orders = demand.count_daily_state_orders(
        tables["merged_orders"], tables["dim_customer"]
    )
    return demand.forecast_demand(daily_orders, start)


def _build_order_features(spark: SparkSession, source: str) -> delivery.OrderFeatures:
    tables = open_tables(spark, source)
    return delivery.build_order_features(
        tables["merged_orders"],
        tables["raw_order_items"],
        tables["dim_seller"],
        tables["dim_customer"],
        tables["raw_products"],
    )
