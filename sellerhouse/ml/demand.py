"""Forecast daily order counts per customer state for the coming weeks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from sellerhouse.functions.measures import coalesce_zero, sum_where
from sellerhouse.model.entities import with_dimension_attributes
from sellerhouse.sources.parquet import pin

DAYS_PER_WEEK = 7


def count_daily_state_orders(
    merged_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count ``orders`` per customer state and purchase date, and materialize the result."""
    return pin(
        with_dimension_attributes(
            merged_orders, customers, "customer_id", "customer_state"
        )
        .where(isnotnull("customer_state") & isnotnull("purchase_date"))
        .groupBy("customer_state", "purchase_date")
        .agg(count("*").alias("orders"))
    )


def forecast_demand(
    daily_orders: DataFrame,
    start: date,
    horizon_weeks: int = 4,
    half_life_weeks: float = 6.0,
) -> DataFrame:
    """Forecast each state's daily orders from ``start``, with actuals and a last-week baseline.

    A state's weekly volume is exponentially smoothed, counting weeks without orders as 0. Most
    states have too few orders to estimate their own day-of-week seasonality, so the volume is
    allocated to days using marketplace-wide weekday shares.
    """
    day, orders = col("day"), col("orders")
    orders_by_offset = daily_orders.select(
        "customer_state", datediff("purchase_date", lit(start)).alias("day"), orders
    )
    history = orders_by_offset.where(day < 0)
    weekday_shares, history_weeks = _compute_weekday_seasonality(history)

    decay = 0.5 ** (1 / half_life_weeks)
    weight = (
        F.pow(decay, _weeks_before_forecast(day))
        * (1 - decay)
        / (1 - decay**history_weeks)
    )
    last_week = [
        sum_where(day == offset, "orders") for offset in range(-DAYS_PER_WEEK, 0)
    ]
    state_volumes = history.groupBy("customer_state").agg(
        F.sum(orders * weight).alias("weekly_orders"),
        array(*last_week).alias("last_week"),
    )
    horizon = state_volumes.withColumn(
        "day", explode(sequence(lit(0), lit(horizon_weeks * DAYS_PER_WEEK - 1)))
    )
    forecast = col("weekly_orders") * lit(weekday_shares)[day % DAYS_PER_WEEK]
    return horizon.join(orders_by_offset, ["customer_state", "day"], "left").select(
        "customer_state",
        date_add(lit(start), day).alias("forecast_date"),
        coalesce_zero(orders).alias("actual_orders"),
        col("last_week")[day % DAYS_PER_WEEK].alias("naive_orders"),
        F.round(forecast, 6).alias("forecast_orders"),
    )


def _compute_weekday_seasonality(history: DataFrame) -> tuple[list[float], int]:
    """Return each weekday's smoothed share of orders and the number of weeks of history.

    The shares are ordered starting from the weekday of the first forecast date.
    """
    day, orders = col("day"), col("orders")
    shares = [
        (sum_where(pmod(day, DAYS_PER_WEEK) == weekday, "orders") + 1)
        / (coalesce_zero(F.sum(orders)) + DAYS_PER_WEEK)
        for weekday in range(DAYS_PER_WEEK)
    ]
    return tuple(
        history.agg(
            array(*shares), coalesce_zero(F.max(_weeks_before_forecast(day))) + 1
        ).first()
    )


def _weeks_before_forecast(day_offset: Column) -> Column:
    """Return the lag in weeks: 0 for the 7 days before the forecast, 1 for the previous 7, etc."""
    return floor((-1 - day_offset) / DAYS_PER_WEEK)
