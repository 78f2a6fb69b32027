"""Lag and out-of-order metrics for the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, to_date

from sellerhouse.functions.dates import hours_between
from sellerhouse.operators.ordered import max_before, with_running_aggregates


def compute_feed_lag(updates: DataFrame) -> DataFrame:
    """Compute lag and counts of distinct, resent and outdated entries per export date.

    An entry is outdated if an earlier export contained a newer change to the same order. A consumer
    that applied entries in arrival order would overwrite those orders with stale data, and one with
    a watermark delay shorter than the maximum lag would lose data.
    """
    arrival_order = ["exported_at", "changed_at", "update_id"]
    entries = updates.groupBy("order_id", *arrival_order).agg(
        count("*").alias("copies")
    )
    version = struct("changed_at", "update_id")
    lag = hours_between("changed_at", "exported_at")
    return (
        with_running_aggregates(
            entries, ["order_id"], arrival_order, newest_so_far=max_before(version)
        )
        .groupBy(to_date("exported_at").alias("export_date"))
        .agg(
            count("*").alias("entry_count"),
            F.sum(col("copies") - 1).alias("resent_copies"),
            count_if(version < col("newest_so_far")).alias("outdated_entries"),
            avg(lag).alias("avg_lag_hours"),
            F.max(lag).alias("max_lag_hours"),
        )
    )
