"""Incremental merge of new reviews into the review fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from sellerhouse.model.star import fact_reviews
from sellerhouse.operators.joins import semi_join
from sellerhouse.sources.versioned import VersionedTable


def get_review_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned review fact table, keyed by ``order_id``."""
    return VersionedTable(spark, f"{folder}/fact_reviews", ["order_id"])


def get_review_changes(existing: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Return the fact rows to ``insert`` or ``update``, each with its ``previous_score``."""
    review = struct("review_creation_date", "review_score")
    previous = semi_join(existing, raw_reviews, "order_id", nulls_match=True).select(
        col("order_id").alias("stored_id"), review.alias("previous")
    )
    incoming = fact_reviews(raw_reviews)
    return (
        incoming.join(previous, col("order_id").eqNullSafe(col("stored_id")), "left")
        .where(isnull("previous") | (review > col("previous")))
        .select(
            *incoming.columns,
            col("previous.review_score").alias("previous_score"),
            when(isnull("previous"), "insert").otherwise("update").alias("action"),
        )
    )


def merge_reviews(table: VersionedTable, raw_reviews: DataFrame) -> DataFrame:
    """Merge new reviews and return the full fact table with the merge action for each order."""
    changes = table.merge(get_review_changes(table.read(), raw_reviews))
    actions = changes.select(
        col("order_id").alias("changed_id"), "previous_score", "action"
    )
    merged = table.read()
    is_unchanged = isnull("action")
    return merged.join(
        actions, col("order_id").eqNullSafe(col("changed_id")), "left"
    ).select(
        *merged.columns,
        coalesce(when(is_unchanged, col("review_score")), "previous_score").alias(
            "previous_score"
        ),
        coalesce("action", lit("keep")).alias("action"),
    )
