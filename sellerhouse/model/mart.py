"""Reporting tables derived from the star schema: the seller mart and denormalized order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from sellerhouse.functions.measures import (
    MONEY_TYPE,
    money_mean,
    money_sum,
    weighted_mean,
)
from sellerhouse.model.parcels import (
    on_time_share,
    aggregate_orders,
    parcels_from_items,
    parcels_from_lines,
)
from sellerhouse.model.star import with_review_score, with_seller_location
from sellerhouse.operators.joins import replicated
from sellerhouse.sources.layout import has_even_buckets

MART_KEY = ("seller_id", "seller_state", "seller_city")
MART_MEASURES = (
    "order_count",
    "total_revenue",
    "avg_item_price",
    "on_time_rate",
    "avg_delay_days",
    "avg_review_score",
)


def seller_kpis(lines: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute one row of KPIs per known seller and address with sales.

    Revenue includes freight and all order statuses. Rates and averages are weighted by line, so an
    order with three lines counts three times.

    Lines are aggregated by order and seller before joining the reviews, and by seller before
    joining the dimension. A high-volume seller therefore cannot skew a join, and counting distinct
    orders needs no separate pass.
    """
    return _aggregate_seller_kpis(
        with_review_score(parcels_from_lines(lines), reviews), sellers
    )


def seller_kpis_from_stored(
    lines: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    part_of: DataFrame | None = None,
) -> DataFrame:
    """Compute ``seller_kpis`` from a line table that is cheap to scan twice.

    If ``lines`` is a subset of such a table, pass the full table as ``part_of``.

    The first pass checks for skew on ``order_id``. If there is none, the parcel aggregation and
    the review join share a single shuffle of the lines.
    """
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not has_even_buckets(
        lines if part_of is None else part_of, "order_id", num_partitions
    ):
        return seller_kpis(lines, sellers, reviews)
    parcels = parcels_from_lines(lines.repartition("order_id"))
    scored_parcels = parcels.join(
        reviews.select("order_id", "review_score"), "order_id", "left"
    )
    return _aggregate_seller_kpis(scored_parcels, sellers)


def seller_kpis_from_items(
    raw_items: DataFrame, orders: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute ``seller_kpis`` without a stored line fact, joining items to orders and reviews once."""
    scored_orders = aggregate_orders(orders).join(
        reviews.select("order_id", "review_score"), "order_id", "left"
    )
    return _aggregate_seller_kpis(parcels_from_items(raw_items, scored_orders), sellers)


def count_seller_addresses(sellers: DataFrame) -> DataFrame:
    """Count the dimension rows for each distinct seller and address, as ``copies``.

    A duplicate dimension row fans out the seller's lines. This multiplies sums and line counts by
    ``copies`` but does not affect averages, rates or distinct counts.
    """
    return sellers.groupBy(*MART_KEY).agg(count("*").alias("copies"))


def enrich_lines(
    lines: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    replicate_sellers: bool = False,
) -> DataFrame:
    """Add seller location and review score to order lines, dropping lines of unknown sellers."""
    if replicate_sellers:
        sellers = replicated(sellers)
    return with_seller_location(with_review_score(lines, reviews), sellers).select(
        "order_id",
        "order_item_id",
        "product_id",
        *MART_KEY,
        "price",
        "item_total",
        "purchase_date",
        "delivered_on_time",
        "review_score",
    )


def _aggregate_seller_kpis(scored_parcels: DataFrame, sellers: DataFrame) -> DataFrame:
    seller_metrics = scored_parcels.groupBy("seller_id").agg(
        count("order_id").alias("order_count"),
        money_sum("revenue").alias("revenue"),
        money_mean(F.sum("price_sum"), F.sum("priced_lines")).alias("avg_item_price"),
        on_time_share().alias("on_time_rate"),
        try_divide(F.sum("delay_sum"), F.sum("delay_lines")).alias("avg_delay_days"),
        weighted_mean("review_score", "lines").alias("avg_review_score"),
    )
    return (
        seller_metrics.join(count_seller_addresses(sellers), "seller_id")
        .withColumn("total_revenue", (col("revenue") * col("copies")).cast(MONEY_TYPE))
        .select(*MART_KEY, *MART_MEASURES)
    )
