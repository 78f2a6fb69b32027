"""Data quality audits and cleaning jobs that read a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from sellerhouse.model.tables import STAR_TABLES, open_tables
from sellerhouse.operators.rows import row_counts
from sellerhouse.quality import (
    cities,
    cleaned_mart,
    feed,
    keys,
    orders,
    profile,
    revenue,
)
from sellerhouse.schemas import EXTRACT_SCHEMAS
from sellerhouse.session import new_scratch_path
from sellerhouse.sources.parquet import write_table


def raw_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each extract except the category translations."""
    return row_counts(open_tables(spark, source).pick(keys.COUNTED_EXTRACTS))


def star_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each dimension and fact table."""
    return row_counts(open_tables(spark, source).pick(STAR_TABLES))


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count the order and seller rows in excess of one per ID."""
    return keys.count_duplicate_rows(open_tables(spark, source))


def duplicate_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the null, duplicate and conflicting keys in each extract."""
    return keys.audit_keys(open_tables(spark, source))


def orphan_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Count the order lines with no matching seller in ``dim_seller``."""
    return _count_orphan_lines(spark, source, "dim_seller")


def orphan_products(spark: SparkSession, source: str) -> DataFrame:
    """Count the order lines with no matching product in ``dim_product``."""
    return _count_orphan_lines(spark, source, "dim_product")


def orphan_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows with no matching seller, product, customer or order, per foreign key."""
    return keys.count_orphans(open_tables(spark, source))


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the nulls, cardinality, top value count and string length of every extract column."""
    return profile.profile_columns(open_tables(spark, source).pick(EXTRACT_SCHEMAS))


def distribution_key_skew(spark: SparkSession, source: str) -> DataFrame:
    """Measure the skew of seller, order, product and date as line fact distribution keys."""
    return profile.measure_key_skew(open_tables(spark, source)["fact_order_items"])


def order_timeline_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find orders with inconsistent timestamps or status, by violated rule."""
    return orders.find_timeline_violations(open_tables(spark, source)["raw_orders"])


def orders_deduplicate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return each order's furthest-progressed version, and quarantine dropped rows."""
    target = target or new_scratch_path(spark, "deduplicated")
    raw_orders = open_tables(spark, source)["raw_orders"]
    deduplicated_df = write_table(
        orders.deduplicate(raw_orders), target, "deduplicated_orders"
    )
    write_table(
        orders.get_dropped_duplicates(raw_orders, deduplicated_df),
        f"{target}/quarantine",
        "dropped_orders",
    )
    return deduplicated_df


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the billed and paid amounts of each order."""
    tables = open_tables(spark, source)
    return revenue.reconcile_payments(tables["raw_order_items"], tables["raw_payments"])


def revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile raw revenue to mart revenue, accounting for dropped and duplicated lines."""
    tables = open_tables(spark, source)
    return revenue.revenue_bridge(
        tables["raw_order_items"], tables["raw_orders"], tables["raw_sellers"]
    )


def product_price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find order lines priced a factor of five above or below their product's median."""
    return revenue.find_price_outliers(open_tables(spark, source)["raw_order_items"])


def city_name_cleanup(spark: SparkSession, source: str) -> DataFrame:
    """Map each seller and customer city name to its standard spelling."""
    tables = open_tables(spark, source)
    return cities.build_city_name_mapping(
        tables["raw_sellers"], tables["raw_customers"]
    )


def seller_kpis_cleaned(spark: SparkSession, source: str) -> DataFrame:
    """Compute seller KPIs without duplicates, and the revenue they add to the standard mart."""
    return cleaned_mart.build_cleaned_mart(open_tables(spark, source))


def change_feed_lag(spark: SparkSession, source: str) -> DataFrame:
    """Measure the change feed's lag and count its duplicate and out-of-order entries."""
    return feed.compute_feed_lag(open_tables(spark, source)["order_updates"])


def _count_orphan_lines(spark: SparkSession, source: str, dimension: str) -> DataFrame:
    foreign_keys = {dimension: keys.STAR_FOREIGN_KEYS[dimension]}
    return keys.count_orphans(open_tables(spark, source), foreign_keys).drop("relation")
