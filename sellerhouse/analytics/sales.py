"""Daily sales, payment mix and repeat purchase metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lead,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from sellerhouse.functions.dates import days_between, month_start
from sellerhouse.functions.measures import (
    MONEY_TYPE,
    PURCHASED,
    is_late,
    coalesce_zero,
    share_where,
)
from sellerhouse.functions.text import normalize_code
from sellerhouse.model.entities import with_dimension_attributes
from sellerhouse.operators.joins import spread_join


def compute_daily_sales(
    dim_date: DataFrame, orders: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Compute orders and daily, rolling 7-day and cumulative revenue per day in ``dim_date``."""
    daily_orders = orders.groupBy(col("purchase_date").alias("date_key")).agg(
        count_distinct("order_id").alias("orders")
    )
    daily_revenue = parcels.groupBy(col("purchase_date").alias("date_key")).agg(
        F.sum("revenue").alias("sold")
    )
    # An unpartitioned window is safe here because its input has only one row per day.
    date_window = Window.orderBy("date_key")
    return (
        dim_date.join(daily_orders, "date_key", "left")
        .join(daily_revenue, "date_key", "left")
        .select(
            "date_key",
            "day_of_week",
            coalesce_zero("orders").alias("order_count"),
            coalesce_zero("sold", MONEY_TYPE).alias("revenue"),
            coalesce_zero(
                F.sum("sold").over(date_window.rowsBetween(-6, 0)), MONEY_TYPE
            ).alias("revenue_7d"),
            coalesce_zero(F.sum("sold").over(date_window), MONEY_TYPE).alias(
                "revenue_to_date"
            ),
        )
    )


def payment_mix(raw_payments: DataFrame, merged_orders: DataFrame) -> DataFrame:
    """Compute the amount paid and average installments per payment method and purchase month."""
    order_months = merged_orders.where(isnotnull(PURCHASED)).select(
        "order_id", month_start(PURCHASED).alias("purchase_month")
    )
    installments = when(col("payment_installments") >= 1, col("payment_installments"))
    order_payments = raw_payments.groupBy(
        "order_id", normalize_code("payment_type").alias("payment_method")
    ).agg(
        count("*").alias("rows"),
        F.sum("payment_value").alias("value"),
        F.sum(installments).alias("installments"),
        count(installments).alias("plans"),
    )
    amount_paid = coalesce_zero(F.sum("value"), MONEY_TYPE)
    month_total = F.sum(amount_paid).over(Window.partitionBy("purchase_month"))
    return (
        spread_join(order_payments, order_months, "order_id")
        .groupBy("purchase_month", "payment_method")
        .agg(
            F.sum("rows").alias("payment_rows"),
            count("*").alias("order_count"),
            amount_paid.alias("paid"),
            try_divide(amount_paid, month_total.cast("double")).alias("paid_share"),
            try_divide(F.sum("installments"), F.sum("plans")).alias("avg_installments"),
        )
    )


def compute_repeat_purchases(
    merged_orders: DataFrame, customers: DataFrame, within_days: int = 180
) -> DataFrame:
    """Compute repeat purchase rates by the month and delivery outcome of each buyer's first order.

    Only orders on a later day count as repeats. Orders are first aggregated to one row per buyer
    and day, so window partitions are bounded by the number of days even for high-volume buyers.
    """
    buyer_key = "customer_unique_id"
    outcome = when(is_late(), "late").when(~is_late(), "on_time").otherwise("unknown")
    buyer_days = (
        with_dimension_attributes(merged_orders, customers, "customer_id", buyer_key)
        .where(isnotnull(buyer_key) & isnotnull(PURCHASED))
        .groupBy(buyer_key, "purchase_date")
        .agg(min_by(outcome, struct(PURCHASED, "order_id")).alias("first_delivery"))
    )
    buyer_window = Window.partitionBy(buyer_key).orderBy("purchase_date")
    has_repurchased = (
        days_between("purchase_date", lead("purchase_date").over(buyer_window))
        <= within_days
    )
    return (
        buyer_days.withColumns(
            {"visit": row_number().over(buyer_window), "came_back": has_repurchased}
        )
        .where(col("visit") == 1)
        .groupBy(month_start("purchase_date").alias("first_month"), "first_delivery")
        .agg(
            count("*").alias("buyer_count"),
            count_if("came_back").alias("returning_buyers"),
            share_where("came_back").alias("return_rate"),
        )
    )
