"""Streaming aggregations of revenue and review scores per seller."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull
from pyspark.sql.types import StructType

from sellerhouse.functions.measures import (
    is_low_score,
    item_total,
    money_sum,
    coalesce_zero,
)
from sellerhouse.incremental.reviews import get_review_changes, get_review_table
from sellerhouse.model.entities import count_lines_by_order_seller
from sellerhouse.model.star import fact_reviews
from sellerhouse.sources.layout import save_lookup
from sellerhouse.sources.versioned import VersionedTable
from sellerhouse.streaming.runner import (
    LiveTable,
    increment_totals,
    cached,
    is_new_batch,
    start,
)

_SCORE_TOTALS_SCHEMA = (
    "seller_id string, scored_lines bigint, score_sum bigint, low_score_lines bigint"
)


def start_daily_revenue(
    raw_items: DataFrame, orders: DataFrame, base_path: str
) -> LiveTable:
    """Start a stream that totals lines, revenue and on-time lines per seller and purchase date.

    ``orders`` is the order fact table. It is pre-aggregated and bucketed once at startup to avoid
    shuffling it for each micro-batch. Each batch adds only its own aggregates to the table.
    """
    spark = raw_items.sparkSession
    lookup = order_lookup(orders, base_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            with cached(aggregate_daily_revenue(batch_df, lookup)) as deltas:
                table.merge(increment_totals(table, deltas), batch_id=batch_id)

    table = VersionedTable(
        spark, f"{base_path}/daily_revenue", ["seller_id", "purchase_date"]
    )
    table.create(aggregate_daily_revenue(raw_items, lookup).schema)
    projected_items = raw_items.select(
        "order_id", "seller_id", "price", "freight_value"
    )
    return LiveTable(
        start(
            spark, projected_items.writeStream.foreachBatch(process_batch), base_path
        ),
        table.read,
    )


def order_lookup(orders: DataFrame, base_path: str) -> DataFrame:
    """Save a lookup of row counts (``copies``) and ``on_time`` counts per order and purchase date."""
    grouped_orders = orders.dropna(subset="order_id").groupBy(
        "order_id", "purchase_date"
    )
    on_time_count = count_if("delivered_on_time").alias("on_time")
    counts = grouped_orders.agg(count("*").alias("copies"), on_time_count)
    return save_lookup(counts, "order_id", f"{base_path}/order_lookup")


def aggregate_daily_revenue(items: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate line count, revenue and on-time lines per seller and purchase date.

    Items are pre-aggregated by order and seller to limit join skew from large orders.
    """
    order_seller_totals = items.groupBy("order_id", "seller_id").agg(
        count("*").alias("lines"), F.sum(item_total()).alias("revenue")
    )
    line_count = col("lines")
    order_row_count = col("copies")
    by_seller_date = _look_up(order_seller_totals, lookup).groupBy(
        "seller_id", "purchase_date"
    )
    return by_seller_date.agg(
        F.sum(line_count * order_row_count).alias("line_count"),
        money_sum(col("revenue") * order_row_count).alias("revenue"),
        F.sum(line_count * col("on_time")).alias("on_time_lines"),
    )


def start_review_scores(
    raw_reviews: DataFrame, raw_items: DataFrame, base_path: str
) -> LiveTable:
    """Start a stream that maintains each seller's mean review score, weighted by line count.

    When a review supersedes an earlier one, the old score is subtracted from its sellers' totals
    and the new one is added, avoiding a full recomputation. Totals are committed before the review
    fact table, so a batch that fails between the two commits detects the same changes on retry.
    """
    spark = raw_reviews.sparkSession
    reviews = get_review_table(spark, base_path).create(
        fact_reviews(raw_reviews).schema
    )
    totals = VersionedTable(spark, f"{base_path}/seller_scores", ["seller_id"])
    totals.create(StructType.fromDDL(_SCORE_TOTALS_SCHEMA))
    seller_lookup = save_lookup(
        count_lines_by_order_seller(raw_items), "order_id", f"{base_path}/seller_lookup"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_review_changes(reviews.read(), batch_df)) as changes:
            if is_new_batch(totals, batch_id):
                with cached(
                    _compute_score_deltas(_look_up(changes, seller_lookup))
                ) as deltas:
                    is_unscored = col("scored_lines") == 0
                    totals.merge(
                        increment_totals(totals, deltas),
                        remove=is_unscored,
                        batch_id=batch_id,
                    )
            reviews.merge(changes)

    writer = raw_reviews.select(*reviews.read().columns).writeStream.foreachBatch(
        process_batch
    )
    return LiveTable(
        start(spark, writer, base_path), lambda: _with_mean_score(totals.read())
    )


def _look_up(batch_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join on ``order_id``, shuffling and hashing only the batch since the lookup is bucketed."""
    return lookup.join(batch_df.hint("shuffle_hash"), "order_id")


def _with_mean_score(totals: DataFrame) -> DataFrame:
    mean_score = (col("score_sum") / col("scored_lines")).alias("avg_review_score")
    return totals.select("seller_id", "scored_lines", mean_score, "low_score_lines")


def _compute_score_deltas(changed_lines: DataFrame) -> DataFrame:
    new = _score_contributions("review_score")
    old = _score_contributions("previous_score")
    deltas = [F.sum((new[name] - old[name]) * col("lines")).alias(name) for name in new]
    return changed_lines.groupBy("seller_id").agg(*deltas)


def _score_contributions(score_col: str) -> dict[str, Column]:
    """Return expressions for one line's contribution to each of its seller's score totals."""
    return {
        "scored_lines": isnotnull(score_col).cast("bigint"),
        "score_sum": coalesce_zero(score_col),
        "low_score_lines": coalesce_zero(is_low_score(score_col).cast("int")),
    }
