"""Revenue data quality checks for the seller mart."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    inline,
    isnotnull,
    lit,
    some,
    struct,
    when,
)

from sellerhouse.functions.measures import (
    MONEY_TYPE,
    item_total,
    money_sum,
    coalesce_zero,
)
from sellerhouse.operators.joins import spread_join
from sellerhouse.operators.ordered import quantile, value_positions


def reconcile_payments(raw_items: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Reconcile the billed and paid amounts for each order.

    Charges and payments are unioned so that a single aggregation replaces a full outer join.
    """
    charges = raw_items.select(
        "order_id", lit(True).alias("is_charge"), item_total().alias("amount")
    )
    payments = raw_payments.select(
        "order_id", lit(False).alias("is_charge"), col("payment_value").alias("amount")
    )
    is_charge = col("is_charge")
    amount = col("amount")
    billed = money_sum(when(is_charge, amount))
    paid = money_sum(when(~is_charge, amount))
    outcome = (
        when(every(is_charge), "no_payment")
        .when(every(~is_charge), "no_lines")
        .when(some(amount.isNull()), "incomplete")
        .when(paid == billed, "matched")
        .when(paid > billed, "overpaid")
        .otherwise("underpaid")
    )
    transactions = charges.unionByName(payments).where(isnotnull("order_id"))
    return transactions.groupBy("order_id").agg(
        billed.alias("billed"),
        paid.alias("paid"),
        (paid - billed).cast(MONEY_TYPE).alias("difference"),
        outcome.alias("outcome"),
    )


def revenue_bridge(
    raw_items: DataFrame, raw_orders: DataFrame, raw_sellers: DataFrame
) -> DataFrame:
    """Reconcile raw line revenue to mart revenue, showing what each join drops or duplicates.

    Each item is weighted by its number of join matches, so the fan-out is never materialized.
    """
    per_seller = (
        _with_match_count(raw_items, raw_orders, "order_id", "orders")
        .groupBy("seller_id", "orders")
        .agg(count("*").alias("items"), F.sum(item_total()).alias("amount"))
    )
    weights = _reconciliation_weights(col("orders"), col("sellers"))
    steps = [
        struct(
            lit(step).alias("step"),
            coalesce_zero(F.sum(weight * col("items"))).alias("line_count"),
            coalesce_zero(F.sum(weight * col("amount")), MONEY_TYPE).alias("revenue"),
        )
        for step, weight in weights.items()
    ]
    weighted = _with_match_count(per_seller, raw_sellers, "seller_id", "sellers")
    return weighted.agg(array(*steps).alias("steps")).select(inline("steps"))


def find_price_outliers(
    raw_items: DataFrame, factor: int = 5, min_prices: int = 5
) -> DataFrame:
    """Return lines priced at least ``factor`` times above or below their product's median price.

    The median is exact and computed over positive prices. Products with fewer than ``min_prices``
    positive prices have no reliable baseline and are skipped.
    """
    price = col("price")
    median = col("median_price")
    priced_items = raw_items.where(isnotnull("product_id") & (price > 0))
    medians = (
        value_positions(priced_items, ["product_id"], "price")
        .where(col("size") >= min_prices)
        .groupBy("product_id")
        .agg(quantile("price", Fraction(1, 2)).alias("median_price"))
    )
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        spread_join(raw_items, medians, "product_id")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "median_price",
        )
        .withColumn("direction", direction)
        .where(isnotnull("direction"))
    )


def _reconciliation_weights(
    order_matches: Column, seller_matches: Column
) -> dict[str, Column]:
    return {
        "raw": lit(1),
        "no_order": when(order_matches == 0, -1),
        "repeated_order": when(order_matches > 1, order_matches - 1),
        "fact": order_matches,
        "no_seller": when(seller_matches == 0, -order_matches),
        "repeated_seller": when(
            seller_matches > 1, order_matches * (seller_matches - 1)
        ),
        "mart": order_matches * seller_matches,
    }


def _with_match_count(
    df: DataFrame, other: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    match_counts = other.groupBy(join_key).agg(count("*").alias(count_col))
    return spread_join(df, match_counts, join_key, "left").fillna({count_col: 0})
