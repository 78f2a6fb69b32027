"""Deduplicate orders, sellers, customers and products to one row per key to avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from sellerhouse.model.star import fact_orders
from sellerhouse.operators.joins import spread_join
from sellerhouse.schemas import ORDER_COLUMNS


def merged_orders(raw_orders: DataFrame) -> DataFrame:
    """Build the order fact table deduplicated by ``order_id``, taking each column's maximum."""
    aggregations = [
        F.max(name).alias(name) for name in ORDER_COLUMNS if name != "order_id"
    ]
    return fact_orders(
        raw_orders.where(isnotnull("order_id")).groupBy("order_id").agg(*aggregations)
    )


def count_lines_by_order_seller(raw_items: DataFrame) -> DataFrame:
    """Count ``lines`` per order and seller, excluding rows where either key is null."""
    valid_items = raw_items.where(isnotnull("order_id") & isnotnull("seller_id"))
    return valid_items.groupBy("order_id", "seller_id").agg(count("*").alias("lines"))


def seller_orders(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join deduplicated orders to their sellers, returning one row per order and seller."""
    return spread_join(count_lines_by_order_seller(raw_items), orders, "order_id")


def attributes(dimension: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate a dimension by ``key``, taking the minimum of each requested column."""
    return dimension.groupBy(key).agg(*(F.min(name).alias(name) for name in columns))


def with_dimension_attributes(
    df: DataFrame, dimension: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    """Left join columns from a deduplicated dimension, preserving the row count of ``df``."""
    return spread_join(df, attributes(dimension, join_key, *columns), join_key, "left")
