"""Build order line facts by joining the item and order streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from sellerhouse.functions.measures import item_total
from sellerhouse.model.star import fact_orders
from sellerhouse.operators.joins import replicated, spread_join
from sellerhouse.sources.files import ensure_folder
from sellerhouse.sources.journal import Journal
from sellerhouse.sources.parquet import table_path
from sellerhouse.streaming.runner import LiveTable, start

ITEM_KEYS = ("order_id", "order_item_id", "product_id", "seller_id")
# Fits the hashed IDs of about 20 million orders, more than a typical batch contains.
BATCH_KEY_BYTES = 1024**3


def start_line_join(
    raw_items_df: DataFrame, raw_orders_df: DataFrame, folder: str
) -> LiveTable:
    """Append an order line for each matching item and order, however far apart they arrive.

    A stateful stream-stream join would permanently assign each order to one task. Instead, both
    feeds are persisted to tables and each batch runs a regular join, so Spark can split whichever
    keys are skewed in that batch. This costs one scan of the historical rows per batch, but they
    are filtered without a shuffle.
    """
    spark = raw_items_df.sparkSession
    items_df = raw_items_df.select(*ITEM_KEYS, item_total().alias("item_total"))
    orders_df = fact_orders(raw_orders_df).select(
        "order_id", "order_status", "purchase_date", "delivered_on_time"
    )
    items_table = _BatchPartitionedTable(
        spark, table_path(folder, "items"), items_df.schema
    )
    orders_table = _BatchPartitionedTable(
        spark, table_path(folder, "orders"), orders_df.schema
    )
    lines_table = _BatchPartitionedTable(
        spark, table_path(folder, "order_lines"), _lines(items_df, orders_df).schema
    )
    journal = Journal(spark, f"{folder}/_batches")

    def get_committed_batch_count() -> int:
        return (journal.latest() or {"batches": 0})["batches"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < get_committed_batch_count():
            return
        new_items_df = items_table.write(batch_df.where("is_item"), batch_id)
        new_orders_df = orders_table.write(batch_df.where(isnull("is_item")), batch_id)
        old_items_df = _find_join_candidates(
            items_table.before(batch_id), new_orders_df
        )
        old_orders_df = _find_join_candidates(
            orders_table.before(batch_id), new_items_df
        )
        lines_df = _lines(new_items_df, new_orders_df.union(old_orders_df)).union(
            _lines(old_items_df, new_orders_df)
        )
        lines_table.write(lines_df, batch_id)
        journal.append({"batches": batch_id + 1})

    combined_df = items_df.withColumn("is_item", lit(True)).unionByName(
        orders_df, allowMissingColumns=True
    )
    query = start(
        spark,
        combined_df.dropna(subset="order_id").writeStream.foreachBatch(process_batch),
        folder,
    )
    return LiveTable(query, lambda: lines_table.before(get_committed_batch_count()))


class _BatchPartitionedTable:
    """A table partitioned by batch ID, so that rewriting a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = ensure_folder(spark, path)
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self._path}/batch={batch_id}"
        df.select(*self._schema.names).write.mode("overwrite").parquet(path)
        return self._spark.read.schema(self._schema).parquet(path)

    def before(self, batch_id: int) -> DataFrame:
        df = self._spark.read.schema(f"{self._schema.toDDL()}, batch bigint").parquet(
            self._path
        )
        return df.where(col("batch") < batch_id).drop("batch")


def _find_join_candidates(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the historical rows whose ``order_id`` hash matches that of a row in ``new_df``."""
    key_hash = xxhash64("order_id").alias("key")
    keys_df = replicated(new_df.select(key_hash).distinct(), BATCH_KEY_BYTES)
    return (
        history_df.select("*", key_hash).join(keys_df, "key", "left_semi").drop("key")
    )


def _lines(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    return spread_join(items_df, orders_df, "order_id").select(
        *ITEM_KEYS, "order_status", "item_total", "purchase_date", "delivered_on_time"
    )
