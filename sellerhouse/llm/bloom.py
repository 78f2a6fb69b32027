"""A size-bounded blocked Bloom filter for pruning non-matching keys before a join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

from sellerhouse.llm.scratch import releasing_shuffles

MAX_BLOCKS = 1 << 22
_KEYS_PER_BLOCK = 3
# Each key sets three bits in one 64-bit block. Its high bits select the bit positions and its
# low bits select the block.
_HASH_BIT_OFFSETS = (46, 52, 58)


def broadcast_bloom_filter(
    df: DataFrame, key_col: str, expected_keys: int
) -> Broadcast:
    """Build and broadcast a Bloom filter from a column of about ``expected_keys`` hashes.

    The filter is capped at ``MAX_BLOCKS`` blocks (32 MB). An overloaded filter has a higher false
    positive rate, which affects performance but not correctness.
    """
    num_blocks = min(
        1 << (expected_keys // _KEYS_PER_BLOCK + 4096).bit_length(), MAX_BLOCKS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({key_col}, {offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )
    block_index = col(key_col).bitwiseAND(num_blocks - 1).alias("cell")
    with releasing_shuffles(df.sparkSession):
        block_masks = (
            df.groupBy(block_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
        )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(blocks)


def may_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each signed 64-bit key for membership, allowing false positives but no false negatives."""
    key_blocks = blocks[keys & (len(blocks) - 1)]
    all_bits_set = np.ones(len(keys), np.int64)
    for offset in _HASH_BIT_OFFSETS:
        all_bits_set &= key_blocks >> ((keys >> offset) & 63)
    return all_bits_set.astype(bool)
