"""Analytics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from sellerhouse.analytics import (
    delivery,
    products,
    sales,
    seller_delivery,
    seller_standing,
    seller_trends,
    sketches,
)
from sellerhouse.model.tables import open_tables
from sellerhouse.session import new_scratch_path
from sellerhouse.sources.parquet import write_table


def seller_monthly_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compute each seller's KPIs by purchase month, with the month-over-month revenue change."""
    tables = open_tables(spark, source)
    return seller_trends.compute_monthly_scorecard(
        tables["dated_parcels"], tables["fact_reviews"]
    )


def seller_rolling_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute each seller's rolling 30-day volume, revenue and on-time rate."""
    return seller_trends.compute_rolling_kpis(
        open_tables(spark, source)["dated_parcels"]
    )


def seller_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly seller retention, with cohorts defined by month of first sale."""
    return seller_trends.compute_cohort_retention(
        open_tables(spark, source)["dated_parcels"]
    )


def seller_state_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank sellers within their state by revenue and by on-time rate."""
    tables = open_tables(spark, source)
    return seller_standing.rank_sellers_by_state(
        tables["dated_parcels"], tables["dim_seller"]
    )


def seller_revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue concentration across sellers and assign ABC tiers."""
    return seller_standing.compute_revenue_concentration(
        open_tables(spark, source)["dated_parcels"]
    )


def seller_reliability_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank sellers by the Wilson lower bound of their on-time rate to account for sample size."""
    return seller_standing.rank_sellers_by_reliability(
        open_tables(spark, source)["seller_orders"]
    )


def seller_competitor_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find groups of sellers connected by shared products."""
    return seller_standing.find_competitor_groups(
        open_tables(spark, source)["raw_order_items"]
    )


def seller_dispatch_compliance(spark: SparkSession, source: str) -> DataFrame:
    """Compute shipping deadline compliance and attribute late deliveries to seller or carrier."""
    tables = open_tables(spark, source)
    return seller_delivery.compute_dispatch_compliance(
        tables["raw_order_items"], tables["fact_orders"]
    )


def seller_late_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find streaks of three or more consecutive late orders per seller."""
    return seller_delivery.find_late_streaks(
        open_tables(spark, source)["seller_orders"]
    )


def seller_track_record(spark: SparkSession, source: str) -> DataFrame:
    """Compute seller delivery statistics as of each order's purchase time."""
    return seller_delivery.compute_point_in_time_delivery_stats(
        open_tables(spark, source)["seller_orders"]
    )


def seller_adjusted_delivery_days(spark: SparkSession, source: str) -> DataFrame:
    """Compute each seller's delivery time, controlling for destination."""
    tables = open_tables(spark, source)
    return seller_delivery.compute_adjusted_delivery_days(
        tables["raw_order_items"], tables["merged_orders"], tables["dim_customer"]
    )


def seller_category_share(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three sellers in each category, with its market concentration."""
    tables = open_tables(spark, source)
    return products.rank_category_sellers(
        tables["product_parcels"], tables["raw_products"]
    )


def category_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute sales, freight, on-time rate and review score per English category name."""
    tables = open_tables(spark, source)
    return products.category_performance(
        tables["product_parcels"],
        tables["raw_products"],
        tables["raw_category_translation"],
        tables["fact_reviews"],
    )


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Find co-purchased product pairs and compute their lift."""
    return products.find_copurchased_products(
        open_tables(spark, source)["raw_order_items"]
    )


def daily_sales_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Compute orders and revenue per calendar day, with rolling 7-day and cumulative revenue."""
    tables = open_tables(spark, source)
    return sales.compute_daily_sales(
        tables["dim_date"], tables["fact_orders"], tables["dated_parcels"]
    )


def payment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the amount paid and average installments per payment method and month."""
    tables = open_tables(spark, source)
    return sales.payment_mix(tables["raw_payments"], tables["merged_orders"])


def repeat_purchase_by_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Compute repeat purchase rates by the outcome of each buyer's first delivery."""
    tables = open_tables(spark, source)
    return sales.compute_repeat_purchases(
        tables["merged_orders"], tables["dim_customer"]
    )


def shipping_lane_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute volume, freight, delivery time and on-time rate per seller/customer state pair."""
    tables = open_tables(spark, source)
    return delivery.compute_lane_performance(
        tables["raw_order_items"],
        tables["fact_orders"],
        tables["dim_seller"],
        tables["dim_customer"],
    )


def delivery_stage_durations(spark: SparkSession, source: str) -> DataFrame:
    """Compute approval, handling and transit hours per month, with exact percentiles."""
    return delivery.compute_stage_durations(open_tables(spark, source)["fact_orders"])


def open_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count open and overdue orders for each day."""
    return delivery.open_order_backlog(open_tables(spark, source)["fact_orders"])


def review_score_by_delay(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    tables = open_tables(spark, source)
    return delivery.review_score_by_delay(tables["fact_orders"], tables["fact_reviews"])


def delivery_by_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute freight and delivery time by seller-to-customer distance, in 250 km bands."""
    tables = open_tables(spark, source)
    return delivery.delivery_by_distance(
        tables["raw_order_items"],
        tables["fact_orders"],
        tables["dim_seller"],
        tables["dim_customer"],
        delivery.compute_zip_coordinates(tables["raw_geolocation"]),
    )


def approx_seller_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each seller's distinct order and buyer counts."""
    tables = open_tables(spark, source)
    return sketches.estimate_seller_reach(
        tables["raw_order_items"], tables["fact_orders"], tables["dim_customer"]
    )


def approx_active_seller_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate active seller and order counts per period from persisted daily sketches."""
    daily = sketches.daily_sketches(open_tables(spark, source)["dated_parcels"])
    persisted = write_table(
        daily, target or new_scratch_path(spark, "sketches"), "daily_sketches"
    )
    return sketches.roll_up_active_sellers(persisted)


def approx_delivery_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each seller's median and tail delivery times."""
    return sketches.estimate_delivery_quantiles(
        open_tables(spark, source)["order_lines"]
    )


def approx_frequent_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find sellers and products that account for at least 0.2% of all order items."""
    items = open_tables(spark, source)["raw_order_items"]
    return sketches.find_frequent_keys(items, ["seller_id", "product_id"])
