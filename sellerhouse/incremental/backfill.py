"""The order fact table, partitioned by purchase month so individual months can be backfilled."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if

from sellerhouse.functions.dates import month_start
from sellerhouse.functions.measures import sum_where
from sellerhouse.operators.rows import union_with_label
from sellerhouse.sources.journal import Journal

MONTH = "purchase_month"


class MonthlyOrders:
    """A Parquet table partitioned by purchase month."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self.path = f"{base_path}/months"
        # Store the schema separately: an empty partitioned table has no files to infer it from.
        self._schemas = Journal(spark, f"{base_path}/_schema")

    def read(self) -> DataFrame:
        """Read the stored orders, including the ``purchase_month`` partition column."""
        schema = f"{self._schemas.latest()['ddl']}, {MONTH} date"
        return self._spark.read.schema(schema).parquet(self.path)

    def overwrite(self, orders: DataFrame) -> "MonthlyOrders":
        """Overwrite all partitions."""
        self._write(_partition_by_month(orders), "static")
        self._schemas.append({"ddl": orders.schema.toDDL()})
        return self

    def backfill(self, corrected_orders: DataFrame, start: date, end: date) -> None:
        """Overwrite only the monthly partitions covering ``start`` through ``end``, inclusive."""
        stored_months = (
            self.read()
            .where(_in_backfill_range(start, end))
            .agg(collect_set(MONTH))
            .first()[0]
        )
        write_metrics = Observation()
        replacement = _partition_by_month(corrected_orders).where(
            _in_backfill_range(start, end)
        )
        self._write(
            replacement.observe(write_metrics, collect_set(MONTH).alias("months")),
            "dynamic",
        )
        # Dynamic overwrite only replaces months that still have orders, so clear the rest explicitly.
        for month in set(stored_months) - set(write_metrics.get["months"]):
            corrected_orders.limit(0).write.mode("overwrite").parquet(
                f"{self.path}/{MONTH}={month}"
            )

    def _write(self, orders: DataFrame, overwrite_mode: str) -> None:
        writer = orders.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(MONTH).parquet(self.path)


def count_orders_by_month(orders: DataFrame) -> DataFrame:
    """Count total and on-time rows for each month."""
    return orders.groupBy(MONTH).agg(
        count("*").alias("rows"), count_if("delivered_on_time").alias("on_time")
    )


def compare_months(
    before: DataFrame, after: DataFrame, start: date, end: date
) -> DataFrame:
    """Compare two ``count_orders_by_month`` results and flag the months in the backfill range."""
    snapshots = {"before": before, "after": after}
    is_rebuilt = _in_backfill_range(start, end).eqNullSafe(True)
    count_aggs = [
        sum_where(col("moment") == label, count_col).alias(f"{count_col}_{label}")
        for count_col in ("rows", "on_time")
        for label in snapshots
    ]
    return (
        union_with_label(snapshots, "moment")
        .groupBy(MONTH)
        .agg(is_rebuilt.alias("rebuilt"), *count_aggs)
    )


def _partition_by_month(orders: DataFrame) -> DataFrame:
    """Add the month column and rebalance so small months get one file and large months several."""
    return orders.withColumn(MONTH, month_start("purchase_date")).hint(
        "rebalance", MONTH
    )


def _in_backfill_range(start: date, end: date) -> Column:
    return col(MONTH).between(start.replace(day=1), end)
