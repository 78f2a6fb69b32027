"""Build individual star schema tables from a directory of input tables.

Functions that accept a ``target`` write their table there (or to a scratch directory by default),
overwrite any previous version, and return the stored table.
"""

from pyspark.sql import DataFrame, SparkSession

from sellerhouse.model import mart, star
from sellerhouse.model.tables import MART_INPUTS, open_tables
from sellerhouse.operators.rows import get_date_bounds
from sellerhouse.session import new_scratch_path
from sellerhouse.sources.layout import save_catalog_table
from sellerhouse.sources.parquet import table_path, write_table


def dim_seller(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the seller dimension."""
    return _build_table(spark, source, target, "dim_seller")


def dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension."""
    return _build_table(spark, source, target, "dim_customer")


def dim_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the product dimension, with English category names where available."""
    return _build_table(spark, source, target, "dim_product")


def dim_date(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the date dimension, spanning the first to the last purchase date."""
    return _build_table(spark, source, target, "dim_date")


def fact_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the order fact, with delivery delay, on-time flag and fulfillment days."""
    return _build_table(spark, source, target, "fact_orders")


def fact_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the line fact, with the order's purchase date and delivery measures on each line."""
    return _build_table(spark, source, target, "fact_order_items")


def fact_reviews(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the review fact, with the latest review for each order."""
    return _build_table(spark, source, target, "fact_reviews")


def fact_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the payment fact, with the total paid for each order."""
    return _build_table(spark, source, target, "fact_payments")


def purchase_date_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Return the earliest and latest purchase dates."""
    return get_date_bounds(open_tables(spark, source)["fact_orders"], "purchase_date")


def items_with_seller(spark: SparkSession, source: str) -> DataFrame:
    """Return the order lines of known sellers, with the seller's state and city."""
    tables = open_tables(spark, source)
    return star.with_seller_location(tables["fact_order_items"], tables["dim_seller"])


def items_with_review(spark: SparkSession, source: str) -> DataFrame:
    """Return all order lines, with the order's review score where available."""
    tables = open_tables(spark, source)
    return star.with_review_score(tables["fact_order_items"], tables["fact_reviews"])


def order_lines_enriched(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "order_lines_enriched",
    replicate_sellers: bool = False,
) -> DataFrame:
    """Build the denormalized line table for self-serve reporting and register it in the catalog."""
    inputs = open_tables(spark, source).pick(MART_INPUTS).values()
    lines = mart.enrich_lines(*inputs, replicate_sellers=replicate_sellers)
    return save_catalog_table(
        lines, table, table_path(target or new_scratch_path(spark, "enriched"), table)
    )


def _build_table(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    return write_table(
        open_tables(spark, source)[name], target or new_scratch_path(spark, name), name
    )
