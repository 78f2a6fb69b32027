"""Pack documents into full training sequences with balanced compute cost.

Attention is limited to each piece of a document, so a sequence of one long piece costs more than
one of many short pieces, and a training step waits for its most expensive sequence. Segments are
hash-partitioned into pools of bounded size with the same length distribution. Each pool is packed
independently: longest piece first, into the lowest-cost sequence that still has room.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from sellerhouse.llm.corpus import sum_text_bytes, salt_duplicate_rows
from sellerhouse.llm.encoding import ENCODING_CHUNK_BYTES, encoder
from sellerhouse.llm.tasks import (
    Columns,
    to_binary_array,
    sizes_to_offsets,
    map_chunks,
    map_groups,
    positions_within_groups,
)

POOL_BYTES = 4 << 20

_SEGMENTS_SCHEMA = "doc_id bigint, copy bigint, start bigint, doc_tokens bigint, id_bytes int, ids binary"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity, cost model and minimum length of a piece produced by a split.

    A transformer of width d spends about 24 d^2 operations per token on its linear layers and
    2 d n on causal attention over n tokens. The default ratio corresponds to d = 1024.
    """

    capacity: int = 4096
    quadratic_cost: float = 1 / (12 * 1024)
    shortest_cut: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.shortest_cut < 1:
            raise ValueError("capacity and shortest_cut must be positive")

    def cost(self, length):
        """Return the cost of a piece, in units of one token's linear cost."""
        return length + self.quadratic_cost * length * length

    def assign(self, lengths: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
        """Bin-pack items of at most ``capacity``, returning (sequence, offset, item, start, length).

        Starts with the fewest sequences that could hold all items. An item that fits in none is
        split to fill the largest gap. A new sequence is added only if that split would leave a
        piece shorter than ``shortest_cut``.
        """
        pending = sorted((-length, item, 0) for item, length in enumerate(lengths))
        used = [0] * -(-sum(lengths) // self.capacity)
        # Lengths never increase, so sequences are queued by fill until an item fits, then by cost.
        by_fill = [(0, 0.0, sequence) for sequence in range(len(used))]
        by_cost = []
        assignments = []
        while pending:
            neg_length, item, start = heapq.heappop(pending)
            length = -neg_length
            while by_fill and by_fill[0][0] + length <= self.capacity:
                heapq.heappush(by_cost, heapq.heappop(by_fill)[1:])
            if by_cost:
                cost, sequence = heapq.heappop(by_cost)
            elif (
                head_length := self._head(length, self.capacity - by_fill[0][0])
            ) >= self.shortest_cut:
                _, cost, sequence = heapq.heappop(by_fill)
                heapq.heappush(
                    pending, (head_length - length, item, start + head_length)
                )
                length = head_length
            else:
                cost, sequence = 0.0, len(used)
                used.append(0)
            assignments.append((sequence, used[sequence], item, start, length))
            used[sequence] += length
            heapq.heappush(
                by_fill, (used[sequence], cost + self.cost(length), sequence)
            )
        return sorted(assignments)

    def _head(self, length: int, gap: int) -> int:
        return min(gap, length - self.shortest_cut)


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize every ``text``, append ``end_id`` and assign each token to exactly one piece.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, its ``cost``, and its ``ids`` as little-endian
    unsigned 32-bit integers. Sequence ids are unique but not consecutive. A pool holds the tokens of
    about ``pool_bytes`` of text; long documents and heavily duplicated rows span many pools. The
    result does not depend on input partitioning: ties in length are broken by ``doc_id``.

    A null or empty text encodes to just the end id. Duplicate rows and null ids are packed like any
    others, an empty table produces no pieces, and other columns are ignored.
    """
    texts = salt_duplicate_rows(documents, pool_bytes)
    pools = sum_text_bytes(documents) // pool_bytes + 1
    split_chunk = partial(
        _split_into_segments,
        tokenizer=tokenizer,
        end_id=end_id,
        capacity=packing.capacity,
    )
    segments = map_chunks(
        texts, split_chunk, _SEGMENTS_SCHEMA, chunk_bytes=ENCODING_CHUNK_BYTES
    )
    pool_id = pmod(xxhash64("doc_id", "copy", "start", "ids"), pools)
    pooled = segments.withColumn("pool", pool_id).drop("copy")
    return map_groups(
        pooled,
        ["pool"],
        partial(_pack_pool, packing=packing, pools=pools),
        _PIECES_SCHEMA,
    )


def build_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Return one row per sequence with its ``ids``, piece ``lengths``, ``padding`` and ``cost``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("used"),
        F.sum("cost").alias("cost"),
    )
    padding = when(bit_count("used") == 1, 0).otherwise(capacity - col("used"))
    pad_bytes = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), padding.cast("int"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda left, right: concat(left, right))
    return grouped.select(
        "sequence_id",
        concat(ids, pad_bytes).alias("ids"),
        col("pieces.length").alias("lengths"),
        padding.alias("padding"),
        "cost",
    )


def _split_into_segments(
    chunk: pa.RecordBatch, tokenizer: str, end_id: int, capacity: int
) -> Columns:
    """Tokenize documents and split them at every multiple of ``capacity``."""
    ids, offsets = encoder(tokenizer).documents(chunk["text"], end_id)
    doc_lengths = np.diff(offsets)
    segment_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), segment_counts)
    start = positions_within_groups(segment_counts) * capacity
    return {
        "doc_id": chunk["doc_id"].take(doc_index),
        "copy": chunk["copy"].take(doc_index),
        "start": start,
        "doc_tokens": doc_lengths[doc_index],
        "id_bytes": np.full(len(start), ids.itemsize),
        "ids": to_binary_array(ids, np.append(offsets[doc_index] + start, len(ids))),
    }


def _pack_pool(pool: pa.Table, packing: PackingConfig, pools: int) -> Columns:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    dtype = f"<u{pool['id_bytes'][0].as_py()}"
    segments = [np.frombuffer(ids, dtype) for ids in pool["ids"].to_pylist()]
    assignments = packing.assign([len(ids) for ids in segments])
    ids = [
        segments[item][start : start + length]
        for _, _, item, start, length in assignments
    ]
    sequence, offset, item, start, length = np.array(assignments).T
    return {
        "doc_id": pool["doc_id"].take(item),
        "start": pool["start"].to_numpy()[item] + start,
        "length": length,
        "doc_tokens": pool["doc_tokens"].take(item),
        "sequence_id": sequence * pools + pool["pool"][0].as_py(),
        "offset": offset,
        "cost": packing.cost(length),
        "ids": to_binary_array(
            np.concatenate(ids, dtype="<u4"), sizes_to_offsets(length)
        ),
    }
