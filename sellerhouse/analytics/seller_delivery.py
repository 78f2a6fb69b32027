"""Seller shipping reliability metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from sellerhouse.functions.dates import hours_between
from sellerhouse.functions.measures import (
    DELIVERED,
    HANDED_OVER,
    PURCHASED,
    is_late,
    sum_where,
    weighted_mean,
)
from sellerhouse.model.entities import attributes, seller_orders
from sellerhouse.model.parcels import aggregate_orders, parcels_from_items
from sellerhouse.operators.effects import estimate_factor_effects
from sellerhouse.operators.joins import spread_join
from sellerhouse.operators.ordered import (
    max_before,
    sum_before,
    with_running_aggregates,
)
from sellerhouse.session import new_scratch_path
from sellerhouse.sources.parquet import write_measured


def compute_dispatch_compliance(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each seller's shipping deadline compliance and late deliveries by cause."""
    handovers = aggregate_orders(orders, HANDED_OVER, is_late().alias("late"))
    parcels = parcels_from_items(raw_items, handovers, "shipping_limit_date")
    shipped_late = col(HANDED_OVER) > col("shipping_limit_date")
    delivered_late = col("late")
    eligible_parcels = parcels.where(isnotnull("seller_id") & shipped_late.isNotNull())
    delay_hours = when(shipped_late, hours_between("shipping_limit_date", HANDED_OVER))
    return eligible_parcels.groupBy("seller_id").agg(
        F.sum("lines").alias("judged_lines"),
        sum_where(shipped_late, "lines").alias("missed_lines"),
        (sum_where(~shipped_late, "lines") / F.sum("lines")).alias("compliance_rate"),
        weighted_mean(delay_hours, "lines").alias("avg_hours_over"),
        sum_where(delivered_late & shipped_late, "lines").alias("late_after_miss"),
        sum_where(delivered_late & ~shipped_late, "lines").alias("late_in_transit"),
    )


def find_late_streaks(orders_by_seller: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find streaks of at least ``min_orders`` consecutive late orders per seller.

    Uses gaps and islands: late orders with the same count of prior on-time orders form one streak.
    """
    eligible_orders = orders_by_seller.where(
        isnotnull(PURCHASED) & is_late().isNotNull()
    ).select(
        "seller_id",
        PURCHASED,
        "order_id",
        "delivery_delay_days",
        is_late().alias("late"),
    )
    prior_on_time_count = sum_before((~col("late")).cast("int"))
    return (
        with_running_aggregates(
            eligible_orders,
            ["seller_id"],
            [PURCHASED, "order_id"],
            run=prior_on_time_count,
        )
        .where("late")
        .groupBy("seller_id", "run")
        .agg(
            min_by("order_id", struct(PURCHASED, "order_id")).alias("first_order_id"),
            F.min(PURCHASED).alias("started_at"),
            F.max(PURCHASED).alias("ended_at"),
            count("*").alias("order_count"),
            F.max("delivery_delay_days").alias("max_delay_days"),
        )
        .where(col("order_count") >= min_orders)
        .drop("run")
    )


def compute_point_in_time_delivery_stats(orders_by_seller: DataFrame) -> DataFrame:
    """For each order and seller, compute the seller's delivery statistics as of the purchase time.

    Purchases and deliveries are merged into one timeline, so running totals replace an as-of join.
    On tied timestamps the purchase sorts first, which excludes that delivery from its history.
    """
    events = orders_by_seller.select(
        "seller_id",
        "order_id",
        "delivered_on_time",
        posexplode(array(PURCHASED, DELIVERED)).alias("kind", "at"),
    ).where(isnotnull("at"))
    is_delivery = col("kind") == 1
    timeline = with_running_aggregates(
        events,
        ["seller_id"],
        ["at", "kind", "order_id"],
        prior_deliveries=sum_before(is_delivery.cast("int")),
        prior_on_time=sum_before((is_delivery & col("delivered_on_time")).cast("int")),
        last_delivery_at=max_before(when(is_delivery, col("at"))),
    )
    return timeline.where(~is_delivery).select(
        "order_id",
        "seller_id",
        col("at").alias("purchased_at"),
        "prior_deliveries",
        try_divide("prior_on_time", "prior_deliveries").alias("prior_on_time_rate"),
        "last_delivery_at",
    )


def compute_adjusted_delivery_days(
    raw_items: DataFrame,
    merged_orders: DataFrame,
    customers: DataFrame,
    penalty: float = 10.0,
) -> DataFrame:
    """Compute each seller's mean delivery time, both observed and adjusted for destination.

    Delivery days are modelled as a global mean plus a seller effect plus a destination effect. The
    penalty shrinks estimates for sellers and destinations with few orders towards the mean.
    """
    zip_col = "customer_zip_code_prefix"
    destinations = attributes(customers, "customer_id", zip_col).where(
        isnotnull(zip_col)
    )
    deliveries = spread_join(
        merged_orders.where(col("fulfillment_days") >= 0), destinations, "customer_id"
    )
    seller_zip_totals, metrics = write_measured(
        seller_orders(raw_items, deliveries)
        .groupBy(col("seller_id").alias("level"), col(zip_col).alias("control"))
        .agg(count("*").alias("n"), F.sum("fulfillment_days").alias("days")),
        new_scratch_path(raw_items.sparkSession, "delivery_days"),
        "cells",
        mean=F.sum("days") / F.sum("n"),
    )
    mean = metrics["mean"] or 0.0
    effects = estimate_factor_effects(
        seller_zip_totals.withColumn("total", col("days") - mean * col("n")), penalty
    )
    observed = seller_zip_totals.groupBy("level").agg(
        F.sum("n").alias("n"), F.sum("days").alias("days")
    )
    return observed.join(effects, "level").select(
        col("level").alias("seller_id"),
        col("n").alias("order_count"),
        (col("days") / col("n")).alias("avg_days"),
        (mean + col("effect")).alias("adjusted_days"),
    )
