"""Read input tables as streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from sellerhouse.schemas import INPUT_SCHEMAS, ddl
from sellerhouse.session import unique_name
from sellerhouse.sources.files import input_bytes
from sellerhouse.sources.journal import Journal
from sellerhouse.sources.parquet import read_input, table_path

# Maximum input size per micro-batch. At least one file is read; any excess goes to later batches.
BATCH_BYTES = 1024**3

# The column that best approximates arrival time for each feed.
ARRIVAL_TIME_COLUMNS = {
    "landing_files": "landed_at",
    "order_updates": "exported_at",
    "raw_orders": "order_purchase_timestamp",
    "raw_order_items": "shipping_limit_date",
    "raw_reviews": "review_answer_timestamp",
}


def read_feed_stream(
    spark: SparkSession, folder: str, feed: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a feed's existing and new Parquet files using its declared schema."""
    reader = spark.readStream.schema(ddl(INPUT_SCHEMAS[feed]))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        table_path(folder, feed)
    )


def replay_feed(
    spark: SparkSession, source: str, feed: str, folder: str, min_batches: int = 3
) -> DataFrame:
    """Replay an input table in at least ``min_batches`` micro-batches to backfill a live table.

    A table with enough files is streamed in place. A file cannot be split across batches, so a
    table with too few is first copied once into smaller files under ``folder``, in arrival order.
    """
    if len(read_input(spark, source, feed).inputFiles()) < max(min_batches, 2):
        source = _write_replay_files(spark, source, feed, folder, min_batches)
    batch_bytes = input_bytes(read_input(spark, source, feed)) // min_batches + 1
    return read_feed_stream(spark, source, feed, min(batch_bytes, BATCH_BYTES))


def _write_replay_files(
    spark: SparkSession, source: str, feed: str, folder: str, min_batches: int
) -> str:
    journal = Journal(spark, f"{folder}/_replay/{feed}")
    if journal.latest() is None:
        df = read_input(spark, source, feed)
        staging_dir = unique_name("inbox")
        writer = df.sortWithinPartitions(
            asc_nulls_last(ARRIVAL_TIME_COLUMNS[feed])
        ).write
        writer = writer.option("maxRecordsPerFile", math.ceil(df.count() / min_batches))
        writer.parquet(table_path(f"{folder}/{staging_dir}", feed))
        journal.append({"inbox": staging_dir})
    return f"{folder}/{journal.latest()['inbox']}"
