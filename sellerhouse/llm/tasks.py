"""Helpers for running vectorised Python on size-bounded Arrow batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

# Small enough that the arrays derived from a chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Sending a batch to Python keeps several copies of it in memory, all outside the executor's heap.
BATCH_BYTES = 6 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str | None = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to each chunk of rows to produce the columns of ``schema``.

    A chunk contains whole rows totalling about ``chunk_bytes`` in the ``sized_by`` column. For
    fixed-size rows, pass ``sized_by=None`` to use Spark's batches unchanged.
    """
    return map_partitions(
        rows, lambda chunks: map(function, chunks), schema, sized_by, chunk_bytes
    )


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    sized_by: str | None = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, for a function that keeps state across a partition's chunks."""
    arrow_schema = _prepare_arrow_job(rows, schema)

    def iter_chunks(batches):
        for batch in batches:
            sizes = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
            for start, end in split_by_size(sizes, chunk_bytes):
                yield batch.slice(start, end - start)

    def process_partition(batches):
        for columns in function(iter_chunks(batches) if sized_by else batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to the columns of ``schema``. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_job(rows, schema)

    def process_group(group):
        result = pa.Table.from_pydict(function(group), arrow_schema)
        if group.get_total_buffer_size() >= CHUNK_BYTES:
            _release_memory()
        return result

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split consecutive items into index ranges that exceed ``target_size`` by at most one item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _release_memory() -> None:
    """Release unused memory to the OS, so a reused worker does not stay at its peak usage.

    Arrow has its own allocator, while NumPy and the tokenizer use the system allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_arrow_job(rows: DataFrame, schema: str) -> pa.Schema:
    """Add the source root to the workers' ``PYTHONPATH`` and convert the DDL schema to Arrow.

    This lets workers import the library when it runs from source. The Arrow batch size limit is
    set to ``BATCH_BYTES`` unless the session already configures one.
    """
    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    environment = rows.sparkSession.sparkContext.environment
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths = dict.fromkeys(
        [*filter(None, existing_paths), str(Path(__file__).resolve().parents[2])]
    )
    environment["PYTHONPATH"] = os.pathsep.join(paths)
    return to_arrow_schema(StructType.fromDDL(schema))
