"""Seller performance trends over time.

The input is parcels with a ``purchase_date`` column. They are first aggregated per seller and day
or month, so window partitions are bounded by the date range regardless of seller volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    first,
    isnotnull,
    lead,
    sequence,
    unix_date,
    when,
)

from sellerhouse.functions.dates import month_index, month_start
from sellerhouse.functions.measures import (
    MONEY_TYPE,
    money_sum,
    coalesce_zero,
    weighted_mean,
)
from sellerhouse.model.parcels import on_time_share
from sellerhouse.model.star import with_review_score


def compute_monthly_scorecard(parcels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each seller's KPIs by purchase month, with the month-over-month revenue change."""
    monthly_kpis = (
        with_review_score(_drop_null_seller_or_date(parcels), reviews)
        .groupBy("seller_id", month_start("purchase_date").alias("purchase_month"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            money_sum("revenue").alias("revenue"),
            on_time_share().alias("on_time_rate"),
            weighted_mean("review_score", "lines").alias("avg_review_score"),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy(
        month_index("purchase_month")
    )
    prev_month_revenue = F.max("revenue").over(seller_window.rangeBetween(-1, -1))
    return monthly_kpis.withColumn(
        "revenue_change", (col("revenue") - prev_month_revenue).cast(MONEY_TYPE)
    )


def compute_rolling_kpis(parcels: DataFrame, days: int = 30) -> DataFrame:
    """Compute rolling line count, revenue and on-time rate for each day a seller had sales."""
    daily_totals = (
        _drop_null_seller_or_date(parcels)
        .groupBy("seller_id", "purchase_date")
        .agg(
            F.sum("lines").alias("day_lines"),
            F.sum("revenue").alias("revenue"),
            F.sum("on_time_lines").alias("on_time"),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy(unix_date("purchase_date"))
    rolling_window = seller_window.rangeBetween(1 - days, 0)
    line_count = F.sum("day_lines").over(rolling_window)
    return daily_totals.select(
        "seller_id",
        "purchase_date",
        "day_lines",
        line_count.alias(f"lines_{days}d"),
        F.sum("revenue")
        .over(rolling_window)
        .cast(MONEY_TYPE)
        .alias(f"revenue_{days}d"),
        (F.sum("on_time").over(rolling_window) / line_count).alias(
            f"on_time_rate_{days}d"
        ),
    )


def compute_cohort_retention(parcels: DataFrame) -> DataFrame:
    """Compute monthly seller retention and revenue, with cohorts defined by month of first sale."""
    seller_months = (
        _drop_null_seller_or_date(parcels)
        .groupBy("seller_id", month_start("purchase_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("seller_id"))
        )
    )
    month_idx = month_index("month")
    cohort_idx = month_index("cohort_month")
    cohort_activity = seller_months.groupBy("cohort_month", "month").agg(
        count("*").alias("sellers"), F.sum("revenue").alias("revenue")
    )
    # The grain is now one row per cohort and active month. To fill gaps, each row is exploded over
    # the inactive months that follow it, up to the cohort's next sale or the end of the data.
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    span_end = coalesce(
        lead(month_idx).over(cohort_window) - 1,
        F.max(month_idx).over(Window.partitionBy()),
    )
    spans = cohort_activity.withColumns(
        {"until": span_end, "cohort_size": first("sellers").over(cohort_window)}
    )
    had_sales = col("month_offset") == month_idx - cohort_idx
    active_sellers = coalesce_zero(when(had_sales, col("sellers")))
    offsets = explode(sequence(month_idx - cohort_idx, col("until") - cohort_idx))
    return spans.withColumn("month_offset", offsets).select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        active_sellers.alias("active_sellers"),
        (active_sellers / col("cohort_size")).alias("retention"),
        coalesce_zero(when(had_sales, col("revenue")), MONEY_TYPE).alias("revenue"),
    )


def _drop_null_seller_or_date(parcels: DataFrame) -> DataFrame:
    return parcels.where(isnotnull("seller_id") & isnotnull("purchase_date"))
