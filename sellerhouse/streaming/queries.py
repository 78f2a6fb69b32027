"""Run the streaming jobs over historical data in a folder of input tables.

Each job replays its feed in several micro-batches and returns its table once it has caught up.
Tables and checkpoints are stored under ``target``, or a scratch folder by default. Calling a job
again with the same ``target`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from sellerhouse.model.tables import open_tables
from sellerhouse.session import new_scratch_path
from sellerhouse.streaming import landing, lines, orders, sellers
from sellerhouse.streaming.feeds import replay_feed


def stream_landing_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest order facts from CSV files as they land, processing each file exactly once."""
    target = target or new_scratch_path(spark, "landing_stream")
    live_table = landing.start_order_ingest(
        replay_feed(spark, source, "landing_files", target), target
    )
    return live_table.caught_up().select(
        "file_id",
        "record_no",
        "order_id",
        "customer_id",
        "order_status",
        "purchase_date",
        "delivery_delay_days",
        "delivered_on_time",
        "fulfillment_days",
    )


def stream_order_state(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each order's current state from a change feed with late and duplicate updates."""
    target = target or new_scratch_path(spark, "order_state")
    updates_df = replay_feed(spark, source, "order_updates", target)
    return orders.start_order_state(updates_df, target).caught_up()


def stream_delivery_windows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return update counts and the on-time delivery rate per sliding 24-hour window."""
    target = target or new_scratch_path(spark, "delivery_windows")
    updates_df = replay_feed(spark, source, "order_updates", target)
    return orders.start_delivery_windows(updates_df, target).caught_up()


def stream_overdue_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return an open or resolved alert for each order not delivered by its promised date."""
    target = target or new_scratch_path(spark, "overdue_orders")
    updates_df = replay_feed(spark, source, "order_updates", target)
    return orders.start_overdue_alerts(updates_df, target).caught_up()


def stream_order_line_join(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join the order and item streams into line facts, regardless of which side arrives first."""
    target = target or new_scratch_path(spark, "line_join")
    streams = (
        replay_feed(spark, source, feed, target)
        for feed in ("raw_order_items", "raw_orders")
    )
    return lines.start_line_join(*streams, target).caught_up()


def stream_seller_daily_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return revenue per seller and purchase date, updated incrementally from the item stream."""
    target = target or new_scratch_path(spark, "daily_revenue")
    items_df = replay_feed(spark, source, "raw_order_items", target)
    orders_df = open_tables(spark, source)["fact_orders"]
    return sellers.start_daily_revenue(items_df, orders_df, target).caught_up()


def stream_seller_review_score(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each seller's review score, updated as newer reviews supersede earlier ones."""
    target = target or new_scratch_path(spark, "review_scores")
    reviews_df = replay_feed(spark, source, "raw_reviews", target)
    items_df = open_tables(spark, source)["raw_order_items"]
    return sellers.start_review_scores(reviews_df, items_df, target).caught_up()
