"""Incrementally refresh the seller mart for sellers whose orders changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sellerhouse.model.mart import MART_KEY, seller_kpis
from sellerhouse.operators.joins import semi_join, spread_join
from sellerhouse.sources.parquet import pin
from sellerhouse.sources.versioned import VersionedTable


def get_mart_table(spark: SparkSession, base_path: str) -> VersionedTable:
    """Return the mart table, keyed so that all rows of a seller are replaced together."""
    return VersionedTable(spark, f"{base_path}/seller_kpis", ["seller_id"])


def find_affected_sellers(raw_items: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the IDs of sellers with an item in a changed order, materialized for reuse."""
    return pin(semi_join(raw_items, changes, "order_id").select("seller_id").distinct())


def refresh_sellers(
    table: VersionedTable, lines: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> None:
    """Recompute sellers' KPIs from all of their current ``lines`` and merge them into the mart."""
    table.merge(seller_kpis(lines, sellers, reviews))


def compare_marts(
    new_mart: DataFrame, old_mart: DataFrame, affected_sellers: DataFrame
) -> DataFrame:
    """Return every row of the new mart with a ``touched`` flag and its previous main KPIs."""
    previous_kpis = old_mart.select(
        *MART_KEY,
        col("order_count").alias("previous_order_count"),
        col("total_revenue").alias("previous_revenue"),
        col("on_time_rate").alias("previous_on_time_rate"),
    )
    flagged = spread_join(
        new_mart, affected_sellers.withColumn("touched", lit(True)), "seller_id", "left"
    )
    return spread_join(
        flagged.fillna({"touched": False}),
        previous_kpis,
        MART_KEY,
        "left",
        nulls_match=True,
    )
