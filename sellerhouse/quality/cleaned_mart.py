"""Rebuild the seller mart without duplicate rows or out-of-range review scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from sellerhouse.functions.measures import MONEY_TYPE, money_sum
from sellerhouse.model.tables import MART, Tables
from sellerhouse.operators.rows import nulls_last_sort_key
from sellerhouse.quality.orders import deduplicate

VALID_SCORE_RANGE = (1, 5)


def build_cleaned_tables(tables: Tables) -> Tables:
    """Derive all tables from deduplicated orders, items and sellers, and valid review scores.

    Each seller keeps its first address, ordered by state, city and zip prefix. Items with the same
    key but different values are all kept, because there is no way to tell which is correct.
    """
    address_columns = ("seller_state", "seller_city", "seller_zip_code_prefix")
    first_address = min_by(
        struct(*address_columns), nulls_last_sort_key(*address_columns)
    ).alias("address")
    sellers = tables["raw_sellers"].groupBy("seller_id").agg(first_address)
    cleaned = Tables(tables.__getitem__)
    cleaned.update(
        raw_orders=deduplicate(tables["raw_orders"]),
        raw_order_items=tables["raw_order_items"].distinct(),
        raw_sellers=sellers.select("seller_id", "address.*"),
        raw_reviews=tables["raw_reviews"].where(
            col("review_score").between(*VALID_SCORE_RANGE)
        ),
    )
    return cleaned


def build_cleaned_mart(tables: Tables) -> DataFrame:
    """Compute seller KPIs from cleaned inputs, plus the revenue overstated by the standard mart."""
    reported_df = (
        tables[MART]
        .groupBy("seller_id")
        .agg(money_sum("total_revenue").alias("reported"))
    )
    overstated_revenue = (col("reported") - col("total_revenue")).cast(MONEY_TYPE)
    joined_df = build_cleaned_tables(tables)[MART].join(reported_df, "seller_id")
    return joined_df.withColumn("overstated_revenue", overstated_revenue).drop(
        "reported"
    )
