"""Process the order change feed, where each event holds the full order row after a change."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from sellerhouse.model.star import fact_orders
from sellerhouse.operators.joins import semi_join, anti_join
from sellerhouse.operators.ordered import (
    group_sum,
    max_before,
    next_value,
    sum_before,
    with_running_aggregates,
)
from sellerhouse.operators.rows import top_row_per_key
from sellerhouse.schemas import INPUT_SCHEMAS, ORDER_COLUMNS
from sellerhouse.sources.versioned import VersionedTable

# Events can be late or duplicated, so order them by these columns rather than by arrival.
CHANGE_ORDERING_COLUMNS = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest update per order, with any extra aggregates. Supports streaming input."""
    value_cols = [name for name in ORDER_COLUMNS if name != "order_id"]
    return top_row_per_key(
        updates, "order_id", [*CHANGE_ORDERING_COLUMNS, *value_cols], *extra_aggs
    )


def apply_order_updates(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace each updated order with a single row for its latest version, and add new orders."""
    unchanged = anti_join(raw_orders, updates, "order_id")
    return unchanged.select(*ORDER_COLUMNS).union(
        get_latest_updates(updates).select(*ORDER_COLUMNS)
    )


def get_order_table(spark: SparkSession, base_path: str) -> VersionedTable:
    """Return the order fact table that changes are merged into."""
    return VersionedTable(spark, f"{base_path}/fact_orders", ["order_id"])


def init_order_table(orders: DataFrame, base_path: str) -> VersionedTable:
    """Initialize the order fact table from a full build, marking rows as older than any change."""
    null_version_cols = {
        name: lit(None).cast(INPUT_SCHEMAS["order_updates"][name])
        for name in CHANGE_ORDERING_COLUMNS
    }
    return get_order_table(orders.sparkSession, base_path).overwrite(
        orders.withColumns(null_version_cols)
    )


def get_pending_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return a fact row for each order's latest update, unless the stored row is up to date."""
    version = struct(*CHANGE_ORDERING_COLUMNS)
    previously_changed = semi_join(
        stored.where(isnotnull("update_id")), updates, "order_id"
    )
    applied_versions = previously_changed.select("order_id", version.alias("applied"))
    pending_updates = (
        get_latest_updates(updates)
        .join(applied_versions, "order_id", "left")
        .where(isnull("applied") | (version > col("applied")))
    )
    return fact_orders(pending_updates, *CHANGE_ORDERING_COLUMNS)


def upsert_orders(table: VersionedTable, updates: DataFrame) -> None:
    """Merge a batch of updates into the order fact table, ignoring stale and duplicate events."""
    table.merge(get_pending_changes(table.read(), updates))


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an order's updates with the same status."""
    one, status = lit(1), col("order_status")
    events = with_running_aggregates(
        updates.select("order_id", *CHANGE_ORDERING_COLUMNS, status).distinct(),
        ["order_id"],
        CHANGE_ORDERING_COLUMNS,
        place=sum_before(one),
        entries=group_sum(one),
        previous=max_before(struct(*CHANGE_ORDERING_COLUMNS, status)),
    )
    is_new_status = (col("place") == 0) | ~status.eqNullSafe(
        col("previous.order_status")
    )
    status_changes = with_running_aggregates(
        events.where(is_new_status).drop("previous", "update_id"),
        ["order_id"],
        ["place"],
        earlier=sum_before(one),
        following=next_value(struct("place", "changed_at")),
    )
    return status_changes.select(
        "order_id",
        (col("earlier") + 1).cast("int").alias("version"),
        "order_status",
        col("changed_at").alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
        isnull("following").alias("is_current"),
        (coalesce("following.place", "entries") - col("place")).alias("update_count"),
    )
