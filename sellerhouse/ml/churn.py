"""Predict seller churn: which sellers active last quarter will have no sales in the next."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_distinct,
    datediff,
    every,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    to_date,
    try_divide,
    when,
)

from sellerhouse.functions.measures import (
    DELIVERED,
    is_late,
    is_low_score,
    coalesce_zero,
    sum_where,
)
from sellerhouse.ml.linear import (
    LinearModel,
    fit_logistic,
    load_parameters,
    save_parameters,
)
from sellerhouse.model.parcels import aggregate_orders, parcels_from_items
from sellerhouse.operators.joins import spread_join
from sellerhouse.sources.parquet import pin

FEATURES = ("volume", "silence", "missed_orders", "late_share", "complaint_share")
QUARTER_MONTHS = 3
# One year of labelled examples covers a full seasonal cycle.
HISTORY_QUARTERS = 4
REG_PARAM = 0.02


def build_quarterly_snapshots(
    raw_items: DataFrame,
    order_fact: DataFrame,
    raw_reviews: DataFrame,
    scoring_date: date,
    history_quarters: int = HISTORY_QUARTERS,
) -> DataFrame:
    """Snapshot each active seller as of ``scoring_date`` and the same day of earlier quarters.

    Features are point-in-time: they use only events before the row's ``as_of`` date, while the
    ``churned`` label covers the following quarter. Each order line feeds two snapshots, so all
    snapshots are built in one pass.
    """
    # A review is available only once it has been both sent and answered.
    available_date = to_date(
        greatest("review_creation_date", "review_answer_timestamp")
    )
    complaints = (
        raw_reviews.where(is_low_score())
        .groupBy("order_id")
        .agg(F.min(available_date).alias("complained_on"))
    )
    purchase_date = col("purchase_date")
    as_of = col("as_of")
    snapshot_dates = array(
        *(
            add_months(lit(scoring_date), -QUARTER_MONTHS * n)
            for n in range(history_quarters + 1)
        )
    )
    late_delivery_date = when(is_late(), to_date(DELIVERED)).alias("came_late_on")
    parcels = parcels_from_items(
        raw_items, aggregate_orders(order_fact, "purchase_date", late_delivery_date)
    )
    snapshot_parcels = (
        spread_join(
            parcels.where(isnotnull("seller_id")), complaints, "order_id", "left"
        )
        .withColumn("as_of", explode(snapshot_dates))
        .where(purchase_date >= add_months(as_of, -QUARTER_MONTHS))
        .where(purchase_date < add_months(as_of, QUARTER_MONTHS))
    )
    is_past = purchase_date < as_of
    snapshots = snapshot_parcels.groupBy("as_of", "seller_id").agg(
        count_distinct(when(is_past, col("order_id"))).alias("recent_orders"),
        F.min(when(is_past, datediff(as_of, purchase_date))).alias("idle_days"),
        _historical_share(is_past, col("came_late_on") < as_of).alias("late_share"),
        _historical_share(is_past, col("complained_on") < as_of).alias(
            "complaint_share"
        ),
        every(is_past).alias("churned"),
    )
    recent_orders = col("recent_orders")
    idle_days = col("idle_days")
    quarter_days = datediff(as_of, add_months(as_of, -QUARTER_MONTHS))
    features = {
        "volume": log(recent_orders),
        "silence": idle_days / quarter_days,
        # Inactivity is a stronger churn signal for a frequent seller than for an occasional one.
        "missed_orders": log1p(recent_orders * idle_days / quarter_days),
    }
    return pin(snapshots.where(recent_orders > 0).withColumns(features))


def fit_churn(snapshots: DataFrame, scoring_date: date, model_dir: str) -> None:
    """Fit and save the churn model on snapshots whose label quarter ended by ``scoring_date``."""
    training_data = snapshots.where(add_months("as_of", QUARTER_MONTHS) <= scoring_date)
    model = fit_logistic(training_data, FEATURES, "churned", REG_PARAM)
    save_parameters(snapshots.sparkSession, model_dir, model=model)


def score_churn(snapshots: DataFrame, scoring_date: date, model_dir: str) -> DataFrame:
    """Predict ``churn_probability`` for sellers active in the quarter before ``scoring_date``."""
    model = LinearModel(*load_parameters(snapshots.sparkSession, model_dir)["model"])
    return snapshots.where(col("as_of") == scoring_date).select(
        "seller_id",
        "recent_orders",
        "churned",
        model.probability().alias("churn_probability"),
    )


def _historical_share(is_past: Column, condition: Column) -> Column:
    share = try_divide(
        sum_where(is_past & condition, "lines"), sum_where(is_past, "lines")
    )
    return coalesce_zero(share, "double")
