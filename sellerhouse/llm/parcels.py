"""Shuffle and store large numbers of small records as binary record blocks.

A Spark row costs microseconds, which is too much for every n-gram of a corpus. Each row here is
therefore a block: the ``records`` of one ``table`` that one task emits for one ``shard``, as the
bytes of a NumPy array. Spark groups blocks by shard, and a step processes each shard as one batch.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sellerhouse.llm.tasks import Columns, to_binary_array, map_groups, map_partitions

RECORD_BLOCK_SCHEMA = "shard int, table string, records binary"

_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "table": pa.string(), "records": pa.binary()}
)


class Shard:
    """The record blocks routed to one shard."""

    def __init__(self, blocks: pa.Table | pa.RecordBatch):
        self.number = blocks["shard"][0].as_py()
        self.unopened = blocks

    def open(self, table: str, dtype: np.dtype) -> np.ndarray:
        """Deserialize all records of ``table`` and remove their blocks from ``unopened``."""
        mask = pc.equal(self.unopened["table"], table)
        buffers = self.unopened["records"].filter(mask).to_pylist()
        self.unopened = self.unopened.filter(pc.invert(mask))
        return np.frombuffer(b"".join(buffers), dtype)

    def keep(self, table: str, data: np.ndarray) -> Columns:
        """Serialize records into a block assigned to this shard."""
        return route_to_shards(table, data, np.full(len(data), self.number))


ShardStep = Callable[[Shard], Iterable[Columns]]


def route_to_shards(table: str, data: np.ndarray, shards: np.ndarray) -> Columns:
    """Serialize records into one block per destination shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order].astype(np.int32)
    block_starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return {
        "shard": shards[block_starts],
        "table": pa.repeat(table, len(block_starts)),
        "records": to_binary_array(
            data.take(order), np.append(block_starts, len(data))
        ),
    }


def filter_by_table(blocks: DataFrame, table: str) -> DataFrame:
    """Return the record blocks that belong to ``table``."""
    return blocks.where(col("table") == table)


def map_shards(blocks: DataFrame, step: ShardStep) -> DataFrame:
    """Shuffle blocks by shard and apply ``step``. Unread blocks pass through unchanged."""

    def apply(group: pa.Table) -> Columns:
        shard = Shard(group)
        outputs = [
            pa.Table.from_pydict(columns, _ARROW_SCHEMA) for columns in step(shard)
        ]
        result = pa.concat_tables([*outputs, shard.unopened.cast(_ARROW_SCHEMA)])
        return {name: result[name] for name in _ARROW_SCHEMA.names}

    return map_groups(blocks, ["shard"], apply, RECORD_BLOCK_SCHEMA)


def map_record_blocks(
    blocks: DataFrame, step: ShardStep, schema: str = RECORD_BLOCK_SCHEMA
) -> DataFrame:
    """Apply ``step`` to each stored block individually, without a shuffle."""

    def apply(batches):
        for batch in batches:
            for row in range(len(batch)):
                yield from step(Shard(batch.slice(row, 1)))

    return map_partitions(blocks, apply, schema, None)


def total(
    blocks: DataFrame, compute_stats: Callable[[Shard], np.ndarray], *shape: int
) -> np.ndarray:
    """Sum ``compute_stats`` over all blocks. It must return an array of a small, fixed ``shape``."""
    indices = np.arange(np.prod(shape))
    block_stats = map_record_blocks(
        blocks,
        lambda shard: [{"cell": indices, "value": compute_stats(shard).ravel()}],
        "cell bigint, value double",
    )
    sums = dict(block_stats.groupBy("cell").sum("value").collect())
    return np.array([sums.get(index, 0.0) for index in indices]).reshape(shape)


def records(dtype: np.dtype, **fields: Any) -> np.ndarray:
    """Build a structured array with the length of the first field. Omitted fields default to 0."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def sum_by_key(data: np.ndarray, keys: np.ndarray, fields: Sequence[str]) -> np.ndarray:
    """Return one record per key, with the given ``fields`` summed."""
    group_ids = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.intp)
    representatives = np.empty(group_ids.max(initial=-1) + 1, np.intp)
    representatives[group_ids] = np.arange(len(group_ids))
    sums = data.take(representatives)
    for name in fields:
        for out, values in zip(*np.atleast_2d(sums[name].T, data[name].T), strict=True):
            out[:] = np.bincount(group_ids, values)
    return sums


def find_key_indices(keys: np.ndarray, table_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``table_keys``, or -1 if it is missing."""
    return pc.index_in(pa.array(keys), pa.array(table_keys)).fill_null(-1).to_numpy()
