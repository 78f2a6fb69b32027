"""Approximate aggregations using fixed-size sketches, merged before the shuffle to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from sellerhouse.functions.dates import hours_between
from sellerhouse.functions.measures import DELIVERED, PURCHASED
from sellerhouse.model.entities import count_lines_by_order_seller
from sellerhouse.operators.joins import spread_join
from sellerhouse.operators.rows import union_with_label

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
DELIVERY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def estimate_seller_reach(
    raw_items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each seller's exact line count and approximate distinct order and buyer counts.

    Buyers are unioned with the orders as zero-weight rows, so duplicate customers cannot inflate
    the line count and the items are joined only once.
    """
    order_counts = orders.groupBy("order_id", "customer_id").agg(
        count("*").alias("weight")
    )
    order_weights = order_counts.drop("customer_id")
    customer_ids = customers.select("customer_id", "customer_unique_id").distinct()
    buyers = spread_join(order_counts, customer_ids, "customer_id").select(
        "order_id", lit(0).alias("weight"), "customer_unique_id"
    )
    orders_and_buyers = order_weights.unionByName(buyers, allowMissingColumns=True)
    return (
        spread_join(
            count_lines_by_order_seller(raw_items), orders_and_buyers, "order_id"
        )
        .groupBy("seller_id")
        .agg(
            F.sum(col("lines") * col("weight")).alias("line_count"),
            hll_sketch_estimate(_hll_sketch("order_id")).alias("approx_orders"),
            hll_sketch_estimate(_hll_sketch("customer_unique_id")).alias(
                "approx_buyers"
            ),
        )
    )


def daily_sketches(dated_parcels: DataFrame) -> DataFrame:
    """Return the line count and HLL sketches of sellers and orders for each purchase date."""
    return (
        dated_parcels.where(isnotnull("purchase_date"))
        .groupBy("purchase_date")
        .agg(
            F.sum("lines").alias("line_count"),
            _hll_sketch("seller_id").alias("sellers"),
            _hll_sketch("order_id").alias("orders"),
        )
    )


def roll_up_active_sellers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sellers and orders by day, week, month, year and overall from daily sketches."""
    day = col("purchase_date")
    period_starts = {
        "day": day,
        **{grain: trunc(day, grain) for grain in ("week", "month", "year")},
        "all": lit(None).cast("date"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["line_count", "sellers", "orders"],
        list(period_starts),
        "grain",
        "period_start",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sellers")).alias("approx_sellers"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
    )


def estimate_delivery_quantiles(order_lines: DataFrame) -> DataFrame:
    """Estimate each seller's median, 90th and 99th percentile delivery time in hours."""
    delivered = order_lines.where(
        isnotnull("seller_id") & (col(DELIVERED) >= col(PURCHASED))
    )
    quantiles = percentile_approx(
        hours_between(PURCHASED, DELIVERED),
        list(DELIVERY_QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return delivered.groupBy("seller_id").agg(
        count("*").alias("line_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(DELIVERY_QUANTILES)
        ),
    )


def find_frequent_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return the values found in at least ``min_share`` of a column's non-null rows, with counts.

    The first pass keeps ``2 / min_share`` counters per task and has no false negatives. The
    second counts only those candidates, so the long tail of rare values is never shuffled.
    """
    frequent_by_column = {
        name: _find_frequent_values(df.select(name), min_share) for name in columns
    }
    return union_with_label(frequent_by_column, "key_column")


def _find_frequent_values(column_df: DataFrame, min_share: float) -> DataFrame:
    value = col("key_value")
    values = column_df.toDF("key_value").where(value.isNotNull())
    candidates = values.stat.freqItems(["key_value"], min_share / 2).select(
        explode("key_value_freqItems").alias("candidate")
    )
    # The number of counters bounds the size of both the broadcast and the unpartitioned window.
    # All other values are grouped under a null candidate, so the counts add up to the total.
    counts = (
        values.join(broadcast(candidates), value == col("candidate"), "left")
        .groupBy("candidate")
        .agg(count("*").alias("approx_lines"))
        .withColumn("total_lines", F.sum("approx_lines").over(Window.partitionBy()))
    )
    is_frequent = col("approx_lines") / col("total_lines") >= min_share
    return counts.withColumnRenamed("candidate", "key_value").where(
        value.isNotNull() & is_frequent
    )


def _hll_sketch(column: str) -> Column:
    # The sketch ignores empty strings, so hash the values first to count empty IDs too.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K)
