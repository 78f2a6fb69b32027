"""Parcels: order lines pre-aggregated by order and seller ahead of any join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from sellerhouse.functions.measures import item_total, money_mean
from sellerhouse.operators.joins import spread_join

_ORDER_SUM_COLUMNS = (
    "on_time_lines",
    "delay_sum",
    "delay_lines",
    "days_sum",
    "days_lines",
)


def parcels_from_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a line fact by order, seller and any additional ``keys``."""
    return lines.groupBy("order_id", "seller_id", *keys).agg(
        *_item_sums(col("item_total")), *_delivery_sums()
    )


def aggregate_orders(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the order fact by order ID and ``keys``, with the row count as ``copies``."""
    return orders.groupBy("order_id", *keys).agg(
        count("*").alias("copies"),
        *_delivery_sums(),
        F.sum("fulfillment_days").alias("days_sum"),
        count("fulfillment_days").alias("days_lines"),
    )


def parcels_from_items(
    raw_items: DataFrame, orders: DataFrame, *keys: str
) -> DataFrame:
    """Build parcels directly from raw items and ``aggregate_orders`` output, keeping its columns.

    A line-level join would match each item with every duplicate of its order, so each side's sums
    are multiplied by the other side's row count. This avoids fan-out when a key is hot on both sides.
    ``keys`` are additional item columns to group by.
    """
    keys = ("order_id", "seller_id", *keys)
    item_totals = raw_items.groupBy(*keys).agg(*_item_sums(item_total()))
    scaled_item_sums = {
        name: col(name) * col("copies") for name in item_totals.columns[len(keys) :]
    }
    scaled_order_sums = {name: col(name) * col("lines") for name in _ORDER_SUM_COLUMNS}
    return (
        spread_join(item_totals, orders, "order_id")
        .withColumns(scaled_item_sums | scaled_order_sums)
        .drop("copies")
    )


def dated_parcels(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build parcels with their ``purchase_date`` from raw items and the order fact."""
    return parcels_from_items(raw_items, aggregate_orders(orders, "purchase_date"))


def product_parcels(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build parcels split by ``product_id`` from raw items and the order fact."""
    return parcels_from_items(raw_items, aggregate_orders(orders), "product_id")


def on_time_share() -> Column:
    """Return an aggregate over parcels for the fraction of lines delivered on time."""
    return try_divide(F.sum("on_time_lines"), F.sum("lines"))


def mean_freight() -> Column:
    """Return an aggregate over parcels for the mean freight per line."""
    return money_mean(F.sum("freight_sum"), F.sum("freight_lines"))


def mean_fulfillment_days() -> Column:
    """Return an aggregate over ``parcels_from_items`` for the mean fulfillment days per line."""
    return try_divide(F.sum("days_sum"), F.sum("days_lines"))


def _item_sums(line_total: Column) -> list[Column]:
    return [
        count("*").alias("lines"),
        F.sum(line_total).alias("revenue"),
        F.sum("price").alias("price_sum"),
        count("price").alias("priced_lines"),
        F.sum("freight_value").alias("freight_sum"),
        count("freight_value").alias("freight_lines"),
    ]


def _delivery_sums() -> list[Column]:
    return [
        count_if("delivered_on_time").alias("on_time_lines"),
        F.sum("delivery_delay_days").alias("delay_sum"),
        count("delivery_delay_days").alias("delay_lines"),
    ]
