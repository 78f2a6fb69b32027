"""Live views of the order change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    window,
)

from sellerhouse.functions.dates import days_between
from sellerhouse.functions.measures import (
    ABANDONED_STATUSES,
    DELIVERED,
    PROMISED,
    delivery_measures,
    is_late,
)
from sellerhouse.incremental.orders import get_latest_updates
from sellerhouse.operators.joins import anti_join
from sellerhouse.sources.versioned import VersionedTable
from sellerhouse.streaming.runner import (
    LiveTable,
    increment_totals,
    cached,
    start_upsert_stream,
    is_new_batch,
    start,
)


def start_order_state(updates_df: DataFrame, folder: str) -> LiveTable:
    """Maintain each order's latest status and delivery measures, handling out-of-order updates."""
    latest_df = get_latest_updates(
        updates_df, F.min("changed_at").alias("first_changed_at")
    )
    state_df = latest_df.withColumns(delivery_measures()).select(
        "order_id",
        "update_id",
        "changed_at",
        "first_changed_at",
        "order_status",
        "delivered_on_time",
        "delivery_delay_days",
    )
    return start_upsert_stream(state_df, folder, "order_state", "order_id")


def start_delivery_windows(
    updates_df: DataFrame, folder: str, length: str = "24 hours", slide: str = "6 hours"
) -> LiveTable:
    """Maintain the update count, reported delivery count and on-time rate per sliding window.

    Updates are deduplicated with an aggregation, which combines duplicates map-side before the
    shuffle. An update is new if all its occurrences are from the same micro-batch, identified by
    the batch timestamp that Spark logs.
    """
    is_delivery = (col("order_status") == "delivered") & isnotnull(DELIVERED)
    events_df = updates_df.select(
        "update_id",
        "changed_at",
        is_delivery.alias("delivery"),
        (is_delivery & ~is_late()).alias("on_time"),
    )
    deduplicated_df = (
        events_df.withColumn("batch_time", current_timestamp())
        .groupBy(*events_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def aggregate_by_window(batch_df: DataFrame) -> DataFrame:
        windows = batch_df.where("is_new").groupBy(window("changed_at", length, slide))
        return windows.agg(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            count("*").alias("update_count"),
            count_if("delivery").alias("delivery_count"),
            count_if("on_time").alias("on_time"),
        ).drop("window")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it was already merged, or Spark would not commit its state.
        with cached(aggregate_by_window(batch_df)) as increments_df:
            if is_new_batch(table, batch_id):
                table.merge(increment_totals(table, increments_df), batch_id=batch_id)

    def read_window_metrics() -> DataFrame:
        rate = try_divide("on_time", "delivery_count")
        return table.read().withColumn("on_time_rate", rate).drop("on_time")

    spark = updates_df.sparkSession
    table = VersionedTable(
        spark, f"{folder}/delivery_windows", ["window_start", "window_end"]
    )
    table.create(aggregate_by_window(deduplicated_df).schema)
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        process_batch
    )
    return LiveTable(start(spark, writer, folder), read_window_metrics)


def start_overdue_alerts(updates_df: DataFrame, folder: str) -> LiveTable:
    """Maintain an alert for each overdue order: ``open``, or ``resolved`` once it is delivered.

    The event-time clock is the latest ``changed_at`` seen in the feed. Each batch evaluates the
    orders it updated, which may also retract an alert, and the pending orders that have just become
    overdue. Other alerts are not rewritten, since days overdue are computed at read time.
    """
    spark = updates_df.sparkSession
    latest_df = get_latest_updates(updates_df).select(
        "order_id", "changed_at", "order_status", DELIVERED, PROMISED
    )
    pending_table = VersionedTable(spark, f"{folder}/waiting", ["order_id"]).create(
        latest_df.schema
    )
    alerts_table = VersionedTable(spark, f"{folder}/alerts", ["order_id"])
    alerts_table.create(_evaluate_alerts(latest_df, _timestamp_literal(None)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = pending_table.merge(
            batch_df, remove=isnotnull(DELIVERED) | ~_has_promise()
        )
        if not is_new_batch(alerts_table, batch_id):
            return
        prev_event_time = _timestamp_literal(alerts_table.notes().get("clock"))
        event_time = changed_df.agg(
            greatest(F.max("changed_at"), prev_event_time).cast("string")
        ).first()[0]
        newly_overdue_df = pending_table.read().where(
            (col(PROMISED) >= prev_event_time)
            & (col(PROMISED) < _timestamp_literal(event_time))
        )
        candidates_df = changed_df.unionByName(
            anti_join(newly_overdue_df, changed_df, "order_id")
        )
        alerts_table.merge(
            _evaluate_alerts(candidates_df, _timestamp_literal(event_time)),
            remove=isnull("alert_state"),
            batch_id=batch_id,
            clock=event_time,
        )

    writer = latest_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return LiveTable(
        start(spark, writer, folder), lambda: _with_days_overdue(alerts_table)
    )


def _with_days_overdue(alerts_table: VersionedTable) -> DataFrame:
    """Return current alerts with days overdue as of delivery, or the latest event time if open."""
    end_time = coalesce(
        "delivered_at", _timestamp_literal(alerts_table.notes().get("clock"))
    )
    return alerts_table.read().select(
        "order_id",
        "alert_state",
        "promised_at",
        days_between("promised_at", end_time).alias("days_overdue"),
    )


def _evaluate_alerts(orders_df: DataFrame, event_time: Column) -> DataFrame:
    """Return each order's alert as of ``event_time``, with a null state if no alert applies."""
    alert_state = when(is_late(), "resolved").when(
        isnull(DELIVERED) & (col(PROMISED) < event_time), "open"
    )
    return orders_df.select(
        "order_id",
        when(_has_promise(), alert_state).alias("alert_state"),
        col(PROMISED).alias("promised_at"),
        col(DELIVERED).alias("delivered_at"),
    )


def _has_promise() -> Column:
    is_abandoned = col("order_status").isin(*ABANDONED_STATUSES).eqNullSafe(True)
    return isnotnull(PROMISED) & ~is_abandoned


def _timestamp_literal(timestamp: str | None) -> Column:
    return lit(timestamp).cast("timestamp_ntz")
