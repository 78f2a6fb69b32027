"""A change data capture (CDC) feed combining order updates, order deletes and item changes.

Each event applies to a whole order or order item, and the latest event per key takes precedence.
Events can be late or duplicated, so they are ordered by ``as_of``: change timestamp, then
operation (order deletes sort after updates), then event ID.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from sellerhouse.model.tables import Tables
from sellerhouse.operators.joins import semi_join, prefiltered_join
from sellerhouse.schemas import EXTRACT_SCHEMAS
from sellerhouse.sources.parquet import pin

_AS_OF_TYPE = "struct<changed_at: timestamp_ntz, rank: int, entry: bigint>"


class ChangeTarget(NamedTuple):
    """An extract that receives changes, and the key columns used to match events to its rows."""

    extract: str
    keys: Sequence[str]

    def newest(self, feed: DataFrame) -> DataFrame:
        """Return the latest event for each key."""
        target_events = feed.where(
            isnotnull("order_item_id") == ("order_item_id" in self.keys)
        )
        value_cols = [
            name for name in EXTRACT_SCHEMAS[self.extract] if name not in self.keys
        ]
        latest_event = F.max(struct("as_of", "is_deleted", *value_cols)).alias("entry")
        return (
            target_events.groupBy(*self.keys)
            .agg(latest_event)
            .select(*self.keys, "entry.*")
        )

    def current(self, df: DataFrame, feed: DataFrame) -> DataFrame:
        """Apply the feed to ``df``. Each changed key ends up with one row, or none if deleted."""
        latest_events = pin(self.newest(feed))
        unchanged = prefiltered_join(
            df, latest_events.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(
            latest_events.where("NOT is_deleted").select(*df.columns)
        )

    def pending(self, stored: DataFrame, feed: DataFrame) -> DataFrame:
        """Return the latest event for each key, unless the stored row is already up to date."""
        previously_changed = semi_join(
            stored.where(isnotnull("as_of")), feed, "order_id"
        )
        applied_versions = previously_changed.select(
            *self.keys, col("as_of").alias("applied")
        )
        joined = self.newest(feed).join(applied_versions, list(self.keys), "left")
        is_newer = isnull("applied") | (col("as_of") > col("applied"))
        return joined.where(is_newer).drop("applied")


ORDERS = ChangeTarget("raw_orders", ("order_id",))
ITEMS = ChangeTarget("raw_order_items", ("order_id", "order_item_id"))


def build_change_feed(tables: Tables) -> DataFrame:
    """Union the three logs with ``as_of`` and ``is_deleted``. Only item events have an item ID."""

    def read_change_log(
        table_name: str, id_col: str, rank: int, is_deleted: Column
    ) -> DataFrame:
        as_of = struct("changed_at", lit(rank), id_col).cast(_AS_OF_TYPE)
        events = tables[table_name].withColumns(
            {"as_of": as_of, "is_deleted": is_deleted}
        )
        return events.drop(id_col, "changed_at")

    return (
        read_change_log("order_updates", "update_id", 0, lit(False))
        .unionByName(
            read_change_log("order_deletes", "delete_id", 1, lit(True)),
            allowMissingColumns=True,
        )
        .unionByName(
            read_change_log(
                "order_item_updates", "item_update_id", 0, col("is_deleted")
            ),
            allowMissingColumns=True,
        )
    )


def mark_as_baseline(df: DataFrame) -> DataFrame:
    """Mark the rows of a full build as older than any change event."""
    return df.withColumns(
        {"as_of": lit(None).cast(_AS_OF_TYPE), "is_deleted": lit(False)}
    )


def build_current_tables(tables: Tables) -> Tables:
    """Return all tables rebuilt with every logged change applied."""
    feed = build_change_feed(tables)
    current_tables = Tables(tables.__getitem__)
    for target in (ORDERS, ITEMS):
        current_tables[target.extract] = target.current(tables[target.extract], feed)
    return current_tables
