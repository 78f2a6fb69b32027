"""Marketplace measures shared by batch, incremental and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    to_date,
    try_divide,
    when,
)

from sellerhouse.functions.dates import days_between

MONEY_TYPE = "decimal(20,2)"
LOW_SCORE = 2
ABANDONED_STATUSES = ("canceled", "unavailable")

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
HANDED_OVER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_date"


def delivery_measures() -> dict[str, Column]:
    """Return the columns derived from an order's timestamps.

    Durations use calendar days while the on-time flag compares full timestamps, so a delivery at
    14:00 on the estimated date has zero delay but is not on time. The flag is null for undelivered
    orders and false for deliveries with no estimated date.
    """
    is_on_time = coalesce(col(DELIVERED) <= col(PROMISED), lit(False))
    return {
        "purchase_date": to_date(PURCHASED),
        "delivery_delay_days": days_between(PROMISED, DELIVERED),
        "delivered_on_time": when(col(DELIVERED).isNotNull(), is_on_time),
        "fulfillment_days": days_between(PURCHASED, DELIVERED),
    }


def is_late() -> Column:
    """Check whether delivery was later than estimated; null if either timestamp is null."""
    return col(DELIVERED) > col(PROMISED)


def is_low_score(score_col: str = "review_score") -> Column:
    """Check whether a review score is at most ``LOW_SCORE``, indicating an unhappy customer."""
    return col(score_col) <= LOW_SCORE


def item_total() -> Column:
    """Return a line's price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning null for empty input."""
    return F.sum(amount).cast(MONEY_TYPE)


def coalesce_zero(value: Column | str, sql_type: str = "bigint") -> Column:
    """Replace null with zero and cast to ``sql_type``."""
    return coalesce(value, lit(0)).cast(sql_type)


def sum_where(condition: Column, count_col: str) -> Column:
    """Sum a count column over the rows matching a condition, returning 0 if none match."""
    return coalesce_zero(F.sum(when(condition, col(count_col))))


def share_where(condition: Column | str) -> Column:
    """Return the fraction of rows matching a condition. A null condition counts as false."""
    return try_divide(count_if(condition), F.count("*"))


def weighted_mean(value: Column | str, weight_col: str) -> Column:
    """Return the mean of the non-null values, weighted by ``weight_col``."""
    value = col(value) if isinstance(value, str) else value
    return try_divide(
        F.sum(value * col(weight_col)), sum_where(value.isNotNull(), weight_col)
    )


def on_time_rate() -> Column:
    """Return the fraction of rows delivered on time. The denominator includes undelivered rows."""
    return share_where("delivered_on_time")


def money_mean(total: Column, count: Column) -> Column:
    """Divide an exact total by a count and return the nearest double, or null for a zero count.

    ``avg`` on a decimal keeps only six places, and double division can fall just below a half
    cent, which then rounds incorrectly in the warehouse. Decimal division avoids both problems.
    """
    return try_divide(total.cast(MONEY_TYPE), count).cast("double")
