"""Propagate order changes to the stored line fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from sellerhouse.model.star import COPIED_MEASURES, ITEM_COLUMNS, order_lines
from sellerhouse.operators.joins import semi_join
from sellerhouse.sources.parquet import pin
from sellerhouse.sources.versioned import VersionedTable


def get_line_table(spark: SparkSession, base_path: str) -> VersionedTable:
    """Return the line fact table, keyed so that all lines of an order are replaced together."""
    return VersionedTable(spark, f"{base_path}/fact_order_items", ["order_id"])


def restate_lines(
    table: VersionedTable,
    raw_items: DataFrame,
    old_orders: DataFrame,
    new_orders: DataFrame,
) -> DataFrame:
    """Upsert the lines of changed orders and return them with their ``action``.

    ``old_orders`` is the order fact that the stored lines reflect, and ``new_orders`` has one fact
    row per changed order. Lines of a new order are marked ``insert``. Lines of an existing order
    are marked ``update`` if its denormalized measures changed or it previously had duplicate rows.
    All other lines are skipped.
    """
    measures = struct(*COPIED_MEASURES)
    previous = (
        semi_join(old_orders, new_orders, "order_id")
        .groupBy("order_id")
        .agg(count("*").alias("old_rows"), F.max(measures).alias("old_measures"))
    )
    action = when(isnull("old_rows"), "insert").when(
        (col("old_rows") > 1) | (col("old_measures") != measures), "update"
    )
    changed_orders = new_orders.join(previous, "order_id", "left").withColumn(
        "action", action
    )
    # Materialize the changed orders so their size is known and small batches avoid shuffling items.
    lines = order_lines(raw_items, pin(changed_orders.where(isnotnull("action"))))
    return table.merge(
        lines.select("action", *ITEM_COLUMNS, "item_total", *COPIED_MEASURES)
    )
