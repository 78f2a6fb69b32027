"""Order timeline validation and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from sellerhouse.functions.measures import (
    APPROVED,
    DELIVERED,
    HANDED_OVER,
    PROMISED,
    PURCHASED,
)
from sellerhouse.functions.text import normalize_code
from sellerhouse.operators.joins import spread_join
from sellerhouse.operators.rows import top_row_per_key
from sellerhouse.schemas import ORDER_COLUMNS
from sellerhouse.sources.parquet import pin

# Order versions are ranked by these columns in turn; a greater value means further progress.
DEDUP_PRIORITY_COLUMNS = (
    DELIVERED,
    HANDED_OVER,
    APPROVED,
    PURCHASED,
    PROMISED,
    "order_status",
    "customer_id",
)


def timeline_rules() -> dict[str, Column]:
    """Return the violation condition of each order timestamp and status rule, by rule name."""
    marked_delivered = normalize_code("order_status").eqNullSafe("delivered")
    return {
        "approved_before_purchase": col(APPROVED) < col(PURCHASED),
        "handover_before_approval": col(HANDED_OVER) < col(APPROVED),
        "delivered_before_handover": col(DELIVERED) < col(HANDED_OVER),
        "delivered_before_purchase": col(DELIVERED) < col(PURCHASED),
        "no_purchase_time": isnull(PURCHASED),
        "no_estimate": isnull(PROMISED),
        "delivered_without_time": marked_delivered & isnull(DELIVERED),
        "time_without_delivered": ~marked_delivered & isnotnull(DELIVERED),
    }


def find_timeline_violations(raw_orders: DataFrame) -> DataFrame:
    """Count the violating rows per order and timeline rule."""
    violations = array(
        *(when(condition, rule) for rule, condition in timeline_rules().items())
    )
    return (
        raw_orders.select("order_id", explode(violations).alias("rule"))
        .where(isnotnull("rule"))
        .groupBy("order_id", "rule")
        .agg(count("*").alias("row_count"))
    )


def deduplicate(raw_orders: DataFrame) -> DataFrame:
    """Keep each order's furthest-progressed row, with its source row and version counts."""
    deduplicated_df = top_row_per_key(
        _count_order_versions(raw_orders.where(isnotnull("order_id"))),
        "order_id",
        DEDUP_PRIORITY_COLUMNS,
        F.sum("copies").alias("source_rows"),
        count("*").alias("versions"),
    )
    return deduplicated_df.select(*ORDER_COLUMNS, "source_rows", "versions")


def get_dropped_duplicates(
    raw_orders: DataFrame, deduplicated_df: DataFrame
) -> DataFrame:
    """Return each distinct row dropped by ``deduplicate``, with its ``reason`` and ``copies``.

    Only orders that had multiple rows are joined back. There are usually few, and materializing
    them gives Spark their size up front so it can avoid shuffling all orders for the join.
    """
    duplicate_orders = deduplicated_df.where(col("source_rows") > 1)
    retained_versions = pin(
        duplicate_orders.select(
            "order_id", struct(*DEDUP_PRIORITY_COLUMNS).alias("kept")
        )
    )
    is_retained = struct(*DEDUP_PRIORITY_COLUMNS) == col("kept")
    flagged_df = spread_join(raw_orders, retained_versions, "order_id").withColumn(
        "is_kept", is_retained
    )
    dropped_df = _count_order_versions(flagged_df, "is_kept").select(
        *ORDER_COLUMNS,
        (col("copies") - col("is_kept").cast("int")).alias("copies"),
        when(col("is_kept"), "repeated_row").otherwise("older_version").alias("reason"),
    )
    null_id_df = _count_order_versions(raw_orders.where(isnull("order_id")))
    null_id_df = null_id_df.withColumn("reason", lit("no_id"))
    return dropped_df.where(col("copies") > 0).unionByName(null_id_df)


def _count_order_versions(orders: DataFrame, *extra_columns: str) -> DataFrame:
    return orders.groupBy(*ORDER_COLUMNS, *extra_columns).agg(
        count("*").alias("copies")
    )
