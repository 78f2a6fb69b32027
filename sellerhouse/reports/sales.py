"""Headline KPIs, revenue by date range and the order-level summary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from sellerhouse.functions.measures import money_sum, on_time_rate, coalesce_zero
from sellerhouse.model.mart import count_seller_addresses
from sellerhouse.operators.joins import spread_join

# Default purchase date bounds for range queries, both inclusive.
FIRST_DAY = date(2018, 1, 1)
LAST_DAY = date(2018, 2, 1)


def seller_count(mart: DataFrame) -> DataFrame:
    """Count the sellers with KPIs."""
    return mart.agg(count("*").alias("seller_count"))


def overall_on_time_rate(lines: DataFrame) -> DataFrame:
    """Return the fraction of all order lines delivered on time."""
    return lines.agg(on_time_rate().alias("on_time_rate"))


def overall_review_score(reviews: DataFrame) -> DataFrame:
    """Average the review score over equally weighted orders, including those without lines."""
    return reviews.agg(avg("review_score").alias("avg_review_score"))


def headline_kpis(
    lines: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the seller count, on-time rate and average review score in one row.

    Scans the order lines once and does not require the mart.
    """
    line_counts = lines.groupBy("seller_id").agg(
        count("*").alias("lines"), count_if("delivered_on_time").alias("on_time")
    )
    mart_row_counts = (
        count_seller_addresses(sellers)
        .groupBy("seller_id")
        .agg(count("*").alias("mart_rows"))
    )
    totals = line_counts.join(mart_row_counts, "seller_id", "left").agg(
        coalesce_zero(F.sum("mart_rows")).alias("seller_count"),
        (F.sum("on_time") / F.sum("lines")).alias("on_time_rate"),
    )
    return totals.withColumn("avg_review_score", overall_review_score(reviews).scalar())


def filter_lines_by_date(lines: DataFrame, first: date, last: date) -> DataFrame:
    """Return the order lines purchased between ``first`` and ``last``, inclusive."""
    return lines.where(col("purchase_date").between(first, last))


def revenue_in_range(lines: DataFrame, first: date, last: date) -> DataFrame:
    """Return revenue and line count per seller for a date range, including unknown sellers."""
    per_seller = filter_lines_by_date(lines, first, last).groupBy("seller_id")
    return per_seller.agg(
        money_sum("item_total").alias("revenue"), count("*").alias("n")
    )


def order_summary(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame, colocated: bool = False
) -> DataFrame:
    """Return every order row with its delivery delay, payment totals and review score.

    Set ``colocated`` to join identically bucketed fact tables without a shuffle. Leave it off
    when a bucket is heavily skewed, because only a shuffle join can split that bucket.
    """
    join = DataFrame.join if colocated else spread_join
    return join(
        join(orders, payments, "order_id", "left"), reviews, "order_id", "left"
    ).select(
        "order_id",
        "order_status",
        "purchase_date",
        "delivery_delay_days",
        "total_payment_value",
        coalesce_zero("payment_row_count").alias("payment_row_count"),
        "review_score",
    )
