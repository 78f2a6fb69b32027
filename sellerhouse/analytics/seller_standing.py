"""Seller rankings, revenue concentration and competitor groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, sqrt, when

from sellerhouse.functions.measures import MONEY_TYPE, is_late, money_sum, share_where
from sellerhouse.model.mart import MART_KEY, count_seller_addresses
from sellerhouse.operators.components import connected_components
from sellerhouse.operators.joins import spread_join
from sellerhouse.operators.ordered import (
    group_sum,
    sum_before,
    with_ranks,
    with_running_aggregates,
)
from sellerhouse.sources.parquet import pin

# A seller qualifies for a tier if higher-ranked sellers' combined revenue share is below its cutoff.
TIER_A_PERCENT = 80
TIER_B_PERCENT = 95


def rank_sellers_by_state(parcels: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rank sellers within their state by revenue and by on-time rate, adding the statewide rate."""
    sales = parcels.groupBy("seller_id").agg(
        money_sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.sum("on_time_lines").alias("on_time"),
    )
    row_count = col("copies")
    seller_stats = pin(
        spread_join(sales, count_seller_addresses(sellers), "seller_id").select(
            *MART_KEY,
            (col("revenue") * row_count).cast(MONEY_TYPE).alias("total_revenue"),
            (col("on_time") / col("lines")).alias("on_time_rate"),
            (col("lines") * row_count).alias("lines"),
            (col("on_time") * row_count).alias("on_time"),
        )
    )
    state_stats = seller_stats.groupBy("seller_state").agg(
        count("*").alias("peer_count"),
        (F.sum("on_time") / F.sum("lines")).alias("state_on_time_rate"),
    )
    ranked = with_ranks(
        seller_stats,
        ["seller_state"],
        revenue_rank="total_revenue",
        on_time_rank="on_time_rate",
    )
    return spread_join(ranked, state_stats, "seller_state", nulls_match=True).select(
        *MART_KEY,
        "total_revenue",
        "on_time_rate",
        "peer_count",
        "revenue_rank",
        "on_time_rank",
        "state_on_time_rate",
    )


def compute_revenue_concentration(parcels: DataFrame) -> DataFrame:
    """Rank sellers by revenue, with their revenue share, cumulative share and ABC tier."""
    revenue = col("revenue")
    preceding_revenue = col("ahead")
    total = col("total")
    seller_revenue = (
        parcels.where(isnotnull("seller_id"))
        .groupBy("seller_id")
        .agg(money_sum("revenue").alias("revenue"))
        .where(revenue > 0)
    )
    ranked = with_running_aggregates(
        seller_revenue,
        keys=[],
        order=[revenue.desc(), "seller_id"],
        larger=sum_before(lit(1)),
        ahead=sum_before(revenue),
        total=group_sum(revenue),
    )
    return ranked.select(
        "seller_id",
        (col("larger") + 1).alias("position"),
        "revenue",
        (revenue / total.cast("double")).alias("revenue_share"),
        ((preceding_revenue + revenue) / total.cast("double")).alias(
            "cumulative_share"
        ),
        when(preceding_revenue * 100 < total * TIER_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total * TIER_B_PERCENT, "B")
        .otherwise("C")
        .alias("tier"),
    )


def rank_sellers_by_reliability(
    orders_by_seller: DataFrame, z_score: float = 1.96
) -> DataFrame:
    """Rank sellers by ``assured_rate``, the Wilson score lower bound of their on-time rate.

    The raw rate would rank 1 out of 1 above 990 out of 1,000, whereas the lower bound penalizes
    small samples. Orders missing an actual or promised delivery date are excluded.
    """
    order_count = col("judged_orders")
    rate = col("on_time_rate")
    z2_over_n = z_score**2 / order_count
    margin = sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)
    seller_stats = (
        orders_by_seller.where(is_late().isNotNull())
        .groupBy("seller_id")
        .agg(
            count("*").alias("judged_orders"),
            share_where(~is_late()).alias("on_time_rate"),
        )
        .withColumn(
            "assured_rate",
            F.round((rate + z2_over_n / 2 - margin) / (1 + z2_over_n), 9),
        )
    )
    return with_ranks(pin(seller_stats), keys=[], reliability_rank="assured_rate")


def find_competitor_groups(raw_items: DataFrame) -> DataFrame:
    """Group sellers connected by shared products, directly or transitively.

    Each seller of a product is linked only to the product's lowest seller id. This yields the same
    connected components as linking all pairs, with one edge per seller and product.
    """
    offers = (
        raw_items.where(isnotnull("seller_id"))
        .select("seller_id", "product_id")
        .distinct()
    )
    multi_seller_products = (
        offers.groupBy("product_id")
        .agg(F.min("seller_id").alias("first_seller"), count("*").alias("sellers"))
        .where(col("sellers") > 1)
    )
    edges = pin(
        spread_join(offers, multi_seller_products, "product_id", "left")
        .groupBy("seller_id", "first_seller")
        .agg(count("first_seller").alias("products"))
    )
    components = connected_components(edges.drop("products").toDF("a", "b"))
    members = spread_join(
        edges.groupBy("seller_id").agg(F.sum("products").alias("shared_products")),
        components.withColumnRenamed("node", "seller_id"),
        "seller_id",
        "left",
    )
    members = pin(members.withColumn("component", coalesce("component", "seller_id")))
    groups = members.groupBy("component").agg(
        F.min("seller_id").alias("group_id"), count("*").alias("group_size")
    )
    return spread_join(members, groups, "component").select(
        "seller_id", "group_id", "group_size", "shared_products"
    )
