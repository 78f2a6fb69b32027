"""Delivery time breakdowns and the impact of late deliveries."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from sellerhouse.functions.dates import hours_between, month_start
from sellerhouse.functions.geo import great_circle_km
from sellerhouse.functions.measures import (
    ABANDONED_STATUSES,
    APPROVED,
    DELIVERED,
    HANDED_OVER,
    PROMISED,
    PURCHASED,
    is_low_score,
    sum_where,
    weighted_mean,
)
from sellerhouse.functions.text import normalize_code
from sellerhouse.model.entities import attributes, with_dimension_attributes
from sellerhouse.model.parcels import (
    mean_freight,
    mean_fulfillment_days,
    on_time_share,
    aggregate_orders,
    parcels_from_items,
)
from sellerhouse.model.star import with_review_score
from sellerhouse.operators.joins import spread_join
from sellerhouse.operators.ordered import median, quantile, value_positions
from sellerhouse.operators.rows import build_date_spine

# Start and end timestamp columns for each fulfillment stage.
STAGES = {
    "approval": (PURCHASED, APPROVED),
    "handling": (APPROVED, HANDED_OVER),
    "transit": (HANDED_OVER, DELIVERED),
    "total": (PURCHASED, DELIVERED),
}


def compute_lane_performance(
    raw_items: DataFrame, orders: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute volume, freight, delivery time and on-time rate per seller/customer state pair."""
    orders_agg = aggregate_orders(orders, "customer_id")
    orders_with_state = with_dimension_attributes(
        orders_agg, customers, "customer_id", "customer_state"
    )
    parcels = parcels_from_items(raw_items, orders_with_state)
    lane_parcels = with_dimension_attributes(
        parcels, sellers, "seller_id", "seller_state"
    )
    return lane_parcels.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        mean_freight().alias("avg_freight"),
        mean_fulfillment_days().alias("avg_fulfillment_days"),
        on_time_share().alias("on_time_rate"),
    )


def compute_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration in hours per stage and purchase month.

    Negative durations are data errors. They are counted but excluded from the statistics.
    """
    durations = (
        orders.where(isnotnull(PURCHASED))
        .select(
            month_start(PURCHASED).alias("purchase_month"),
            *(hours_between(*bounds).alias(stage) for stage, bounds in STAGES.items()),
        )
        .unpivot("purchase_month", list(STAGES), "stage", "hours")
        .withColumn("negative", col("hours") < 0)
    )
    is_negative = col("negative")
    frequency = col("copies")
    valid_count = F.sum(when(is_negative, 0).otherwise(frequency))
    return (
        value_positions(durations, ["purchase_month", "stage", "negative"], "hours")
        .withColumn("hours", when(~is_negative, col("hours")))
        .groupBy("purchase_month", "stage")
        .agg(
            valid_count.alias("measured_count"),
            (F.sum(frequency) - valid_count).alias("negative_count"),
            try_divide(F.sum(col("hours") * frequency), valid_count).alias(
                "mean_hours"
            ),
            quantile("hours", Fraction(1, 2)).alias("median_hours"),
            quantile("hours", Fraction(9, 10)).alias("p90_hours"),
        )
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count opened, closed, still open and overdue orders for each day.

    To avoid exploding an order into one row per open day, each order emits up to four count deltas.
    The deltas are aggregated by day and then accumulated into running totals.
    """
    valid_orders = orders.where(
        isnotnull("purchase_date")
        & (
            isnull("order_status")
            | ~normalize_code("order_status").isin(*ABANDONED_STATUSES)
        )
    )
    close_date = _clamp_to_purchase_date(DELIVERED)
    due_date = _clamp_to_purchase_date(PROMISED)
    becomes_overdue = due_date.isNotNull() & (
        close_date.isNull() | (due_date < close_date)
    )
    deltas = array(
        _backlog_change(col("purchase_date"), opened=1),
        _backlog_change(close_date, closed=1),
        _backlog_change(when(becomes_overdue, due_date), overdue=1),
        _backlog_change(when(becomes_overdue, close_date), overdue=-1),
    )
    daily_deltas = (
        valid_orders.select(inline(deltas))
        .groupBy("date_key")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "closed", "overdue")))
    )
    cumulative_window = Window.orderBy("date_key")
    return (
        build_date_spine(valid_orders, "purchase_date")
        .join(daily_deltas, "date_key", "left")
        .fillna(0)
        .select(
            "date_key",
            "opened",
            "closed",
            F.sum(col("opened") - col("closed"))
            .over(cumulative_window)
            .alias("open_orders"),
            F.sum("overdue").over(cumulative_window).alias("overdue_orders"),
        )
    )


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the mean review score and low-score rate by delivery delay in days."""
    return (
        with_review_score(aggregate_orders(orders, "delivery_delay_days"), reviews)
        .groupBy("delivery_delay_days")
        .agg(
            F.sum("copies").alias("order_count"),
            sum_where(isnotnull("review_score"), "copies").alias("scored_count"),
            weighted_mean("review_score", "copies").alias("avg_review_score"),
            weighted_mean(is_low_score().cast("int"), "copies").alias("low_score_rate"),
        )
    )


def compute_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute the ``position`` of each zip ``prefix``, using medians for robustness to outliers."""
    points = geolocation.select(
        col("geolocation_zip_code_prefix").alias("prefix"),
        col("geolocation_lat").alias("lat"),
        col("geolocation_lng").alias("lng"),
    ).where(col("lat").between(-90, 90) & col("lng").between(-180, 180))
    coordinates = points.unpivot("prefix", ["lat", "lng"], "axis", "degrees")
    medians = (
        value_positions(coordinates, ["prefix", "axis"], "degrees")
        .groupBy("prefix", "axis")
        .agg(median("degrees").alias("degrees"))
    )
    axis_cols = [
        F.max(when(col("axis") == axis, col("degrees"))).alias(axis)
        for axis in ("lat", "lng")
    ]
    return medians.groupBy("prefix").agg(struct(*axis_cols).alias("position"))


def delivery_by_distance(
    raw_items: DataFrame,
    orders: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    zip_coordinates: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Compute freight and delivery time per seller-to-customer distance band (null if unknown)."""

    def with_coordinates(df: DataFrame, dimension: DataFrame, role: str) -> DataFrame:
        join_key = f"{role}_id"
        zip_col = f"{role}_zip_code_prefix"
        coordinate_lookup = spread_join(
            attributes(dimension, join_key, zip_col),
            zip_coordinates.toDF(zip_col, role),
            zip_col,
        )
        return spread_join(df, coordinate_lookup, join_key, "left")

    geocoded_orders = with_coordinates(
        aggregate_orders(orders, "customer_id"), customers, "customer"
    )
    return (
        with_coordinates(
            parcels_from_items(raw_items, geocoded_orders), sellers, "seller"
        )
        .withColumn("km", great_circle_km(col("seller"), col("customer")))
        .groupBy((floor(col("km") / band_km) * band_km).cast("int").alias("band_km"))
        .agg(
            F.sum("lines").alias("line_count"),
            weighted_mean("km", "lines").alias("avg_km"),
            mean_freight().alias("avg_freight"),
            mean_fulfillment_days().alias("avg_fulfillment_days"),
        )
    )


def _clamp_to_purchase_date(timestamp_col: str) -> Column:
    return when(
        isnotnull(timestamp_col), greatest(to_date(timestamp_col), "purchase_date")
    )


def _backlog_change(
    day: Column, opened: int = 0, closed: int = 0, overdue: int = 0
) -> Column:
    return struct(
        day.alias("date_key"),
        lit(opened).alias("opened"),
        lit(closed).alias("closed"),
        lit(overdue).alias("overdue"),
    )
