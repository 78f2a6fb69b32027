"""Helpers for starting and draining streaming queries and writing exactly-once sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sellerhouse.operators.joins import spread_join
from sellerhouse.sources.versioned import VersionedTable

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Unbounded state outgrows the heap. RocksDB keeps it on disk and checkpoints only the changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable(NamedTuple):
    """A running streaming query and a function that reads the current rows of its sink table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def caught_up(self) -> DataFrame:
        """Process all available input, stop the query and read the table."""
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, base_path: str
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under ``base_path``."""
    with _default_settings(
        spark,
        _STATE_STORE_SETTINGS
        | {_SHUFFLE_PARTITIONS_CONF: str(get_num_state_partitions(spark))},
    ):
        return writer.option("checkpointLocation", f"{base_path}/_progress").start()


def get_num_state_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset.

    Every micro-batch opens and commits each state partition regardless of size, and they are never
    coalesced at run time, so Spark's default of 200 suits neither a laptop nor a large cluster.
    """
    return int(
        spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )


def is_new_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return True if the micro-batch has not yet been committed to the table.

    Spark replays the last batch after a crash. The batch ID is committed with its rows, so a
    handler that checks this first applies every batch exactly once.
    """
    return table.notes().get("batch_id", -1) < batch_id


def increment_totals(table: VersionedTable, deltas_df: DataFrame) -> DataFrame:
    """Return the stored totals plus the deltas, for only the keys in ``deltas_df``."""
    existing_df = spread_join(
        table.read(), deltas_df, table.keys, "left_semi", nulls_match=True
    )
    sum_exprs = [
        F.sum(name).cast(sql_type).alias(name)
        for name, sql_type in deltas_df.dtypes
        if name not in table.keys
    ]
    return existing_df.unionByName(deltas_df).groupBy(*table.keys).agg(*sum_exprs)


def start_upsert_stream(
    agg_df: DataFrame, base_path: str, name: str, key: str
) -> LiveTable:
    """Upsert a streaming aggregate into a table. Each micro-batch writes only its updated keys.

    The merge is idempotent, so no batch is skipped and the streaming state always advances.
    """
    spark = agg_df.sparkSession
    table = VersionedTable(spark, f"{base_path}/{name}", [key]).create(agg_df.schema)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return LiveTable(start(spark, writer, base_path), table.read)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed.

    The cache is materialized eagerly so that Spark knows its size and can avoid shuffling a large
    stored table to join it with a small batch.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
