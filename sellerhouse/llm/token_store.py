"""Storage for a corpus as one array of token ids, with Elias-Fano encoded document boundaries.

A store is a directory with two tables. ``blocks`` holds the array in order, in blocks of whole
documents. Token ids are raw little-endian integers and boundaries are Elias-Fano encoded, which
takes about 13 bits per document instead of 64 for plain offsets. ``parts`` holds the start offset
of each write partition in the array. It is written last and marks the store as complete.
Parquet is only a container format, so that Spark can commit the files on any file system.
"""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, spark_partition_id

from sellerhouse.llm import elias_fano
from sellerhouse.llm.corpus import salt_duplicate_rows
from sellerhouse.llm.encoding import ENCODING_CHUNK_BYTES, encoder
from sellerhouse.llm.scratch import LARGE_ROW_WRITE_OPTIONS
from sellerhouse.llm.tasks import (
    Columns,
    to_binary_array,
    map_partitions,
    split_by_size,
)
from sellerhouse.sources.parquet import table_path

BLOCK_TOKENS = 1 << 18

_BYTES_PER_TOKEN = 4
_BLOCKS_SCHEMA = (
    "part int, block_start bigint, block_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, boundaries binary, id_bytes int, ids binary"
)
_PARTS_SCHEMA = "part int, part_start bigint"
_DOCUMENTS_SCHEMA = "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize every ``text``, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort first. Rows with a
    duplicate ``doc_id`` are all kept and ordered by the CRC-32 of their text, so a skewed id can
    span multiple tasks. A block grows to fit a long document rather than splitting it. Empty input
    produces an empty store, other columns are ignored, and an existing store is never overwritten.
    """
    spark = documents.sparkSession
    sorted_df = (
        salt_duplicate_rows(documents, block_tokens * _BYTES_PER_TOKEN)
        .withColumn("checksum", crc32("text"))
        .repartitionByRange("doc_id", "checksum", "copy")
        .sortWithinPartitions("doc_id", "checksum", "copy", "text")
        .select("doc_id", "text", spark_partition_id().alias("part"))
    )
    to_blocks = partial(
        _encode_blocks, tokenizer=tokenizer, end_id=end_id, block_tokens=block_tokens
    )
    blocks = map_partitions(
        sorted_df, to_blocks, _BLOCKS_SCHEMA, chunk_bytes=ENCODING_CHUNK_BYTES
    )
    blocks.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(table_path(path, "blocks"))

    # The unpartitioned window is safe because there is only one row per write task.
    partition_sizes = (
        _read_blocks(spark, path)
        .groupBy("part")
        .agg(F.sum("block_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("part")) - col("size")
    partition_sizes.select("part", start.alias("part_start")).write.parquet(
        table_path(path, "parts")
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` of stored documents.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``doc_ids`` is given, only blocks that
    may contain those documents are read, and only those documents' boundaries are decoded.
    """
    blocks = _read_blocks(spark, path)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        first_doc_id = col("first_doc_id")
        blocks = blocks.where(
            col("last_doc_id") >= min(requested_ids, default=0)
        ).where(first_doc_id.isNull() | (first_doc_id <= max(requested_ids, default=0)))
    documents = map_partitions(
        blocks,
        partial(_unpack_documents, wanted=requested_ids),
        _DOCUMENTS_SCHEMA,
        "ids",
    )
    # Small enough to broadcast: one row per write task, at most the number of shuffle partitions.
    parts = broadcast(
        spark.read.schema(_PARTS_SCHEMA).parquet(table_path(path, "parts"))
    )
    start = (col("part_start") + col("start")).alias("start")
    return documents.join(parts, "part").select("doc_id", start, "n_tokens", "ids")


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(table_path(path, "blocks"))


def _encode_blocks(
    chunks: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, block_tokens: int
) -> Iterator[Columns]:
    tokens_written = 0
    for chunk in chunks:
        token_ids, offsets = encoder(tokenizer).documents(chunk["text"], end_id)
        for start, end in split_by_size(np.diff(offsets), block_tokens):
            doc_ids = chunk["doc_id"][start:end].to_pylist()
            yield {
                "part": chunk["part"][:1],
                "block_start": [tokens_written + offsets[start]],
                "block_tokens": [offsets[end] - offsets[start]],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "doc_ids": [doc_ids],
                "boundaries": [
                    elias_fano.encode(offsets[start : end + 1] - offsets[start])
                ],
                "id_bytes": [token_ids.itemsize],
                "ids": [token_ids[offsets[start] : offsets[end]].tobytes()],
            }
        tokens_written += len(token_ids)


def _unpack_documents(
    chunks: Iterator[pa.RecordBatch], wanted: frozenset | None
) -> Iterator[Columns]:
    for block in (block for chunk in chunks for block in chunk.to_pylist()):
        doc_ids = block["doc_ids"]
        token_ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")
        if wanted is None:
            ranges = [(0, len(doc_ids))]
        else:
            ranges = [
                (i, i + 1) for i, doc_id in enumerate(doc_ids) if doc_id in wanted
            ]
        for start, end in ranges:
            offsets = elias_fano.select(block["boundaries"], start, end)
            yield {
                "part": [block["part"]] * (end - start),
                "doc_id": doc_ids[start:end],
                "start": block["block_start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    token_ids[offsets[0] : offsets[-1]].astype("<u4"),
                    offsets - offsets[0],
                ),
            }
