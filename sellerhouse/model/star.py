"""Star schema of four dimensions and four fact tables, built from the raw extracts.

Source data is not cleaned and only reviews are deduplicated, so duplicate keys cause join
fan-out. The audits in ``sellerhouse.quality`` report where that happens.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, dayofmonth, month, to_date, year

from sellerhouse.functions.dates import day_of_week
from sellerhouse.functions.measures import (
    APPROVED,
    DELIVERED,
    HANDED_OVER,
    PROMISED,
    PURCHASED,
    delivery_measures,
    item_total,
    money_sum,
)
from sellerhouse.operators.joins import spread_join
from sellerhouse.operators.rows import build_date_spine, top_row_per_key
from sellerhouse.schemas import EXTRACT_SCHEMAS

ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
)
# Order columns denormalized onto each line so that line-level reports need no join.
COPIED_MEASURES = ("purchase_date", "delivered_on_time", "delivery_delay_days")


def dim_seller(raw_sellers: DataFrame) -> DataFrame:
    """Build the seller dimension, keeping all rows and leaving addresses unchanged."""
    return raw_sellers.select(*EXTRACT_SCHEMAS["raw_sellers"])


def dim_customer(raw_customers: DataFrame) -> DataFrame:
    """Build the customer dimension. With one row per order, it is as large as a fact table."""
    return raw_customers.select(*EXTRACT_SCHEMAS["raw_customers"])


def dim_product(raw_products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the product dimension with English categories, falling back to the original name."""
    category_col = "product_category_name"
    english_names = translations.select(
        category_col, col(f"{category_col}_english").alias("_english")
    )
    return spread_join(raw_products, english_names, category_col, "left").select(
        "product_id",
        category_col,
        coalesce("_english", category_col).alias("category_english"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_date(raw_orders: DataFrame) -> DataFrame:
    """Build the date dimension from the first to the last purchase, including days without sales."""
    return build_date_spine(raw_orders, to_date(PURCHASED)).withColumns(
        {
            "year": year("date_key"),
            "month": month("date_key"),
            "day": dayofmonth("date_key"),
            "day_of_week": day_of_week("date_key"),
        }
    )


def fact_orders(raw_orders: DataFrame, *carried: str) -> DataFrame:
    """Build the order fact with delivery measures, followed by any ``carried`` input columns."""
    return raw_orders.withColumns(delivery_measures()).select(
        "order_id",
        "customer_id",
        "order_status",
        "purchase_date",
        PURCHASED,
        APPROVED,
        HANDED_OVER,
        DELIVERED,
        PROMISED,
        "delivery_delay_days",
        "delivered_on_time",
        "fulfillment_days",
        *carried,
    )


def order_lines(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join items to all columns of the order fact, dropping items with no matching order."""
    items = raw_items.select(
        *EXTRACT_SCHEMAS["raw_order_items"], item_total().alias("item_total")
    )
    return spread_join(items, orders, "order_id")


def fact_order_items(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the line fact with line totals and the order's purchase date and delivery measures."""
    return order_lines(raw_items, orders).select(
        *ITEM_COLUMNS, "item_total", *COPIED_MEASURES
    )


def fact_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return the latest review per order, breaking ties by highest score for determinism."""
    latest_reviews = top_row_per_key(
        raw_reviews, "order_id", ["review_creation_date", "review_score"]
    )
    return latest_reviews.select("order_id", "review_score", "review_creation_date")


def fact_payments(raw_payments: DataFrame) -> DataFrame:
    """Compute the total payment value and payment row count for each order."""
    return raw_payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_payment_value"),
        count("*").alias("payment_row_count"),
    )


def with_seller_location(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the seller's state and city, dropping rows with no matching seller."""
    locations = sellers.select("seller_id", "seller_state", "seller_city")
    return spread_join(df, locations, "seller_id").select(
        *df.columns, *locations.columns[1:]
    )


def with_review_score(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the order's score from the review fact, or null if the order has no review."""
    return spread_join(
        df, reviews.select("order_id", "review_score"), "order_id", "left"
    )
