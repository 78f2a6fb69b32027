"""Skew-tolerant joins, Bloom filter joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    shiftright,
    struct,
    to_csv,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32

# Number of 64-bit Bloom filter words; must be a power of two. Each key sets three bits in one word.
SIEVE_CELLS = 1 << 19


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an equi-join that stays eligible for adaptive query execution's skew handling.

    Spark splits a skewed join partition only if both sides come directly from their own shuffle
    and no downstream operator relies on the join's partitioning. Joining to an aggregate, joining
    twice on a key or aggregating by that key afterwards silently disables the optimization.
    This join adds a temporary hash column to the join keys. No other operator is partitioned by
    that column, so the join always gets its own shuffle. Small inputs are still subject to Spark's
    automatic broadcast.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only an inner join can split
    its right side, so for the others reduce that side to one row per key first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if nulls_match:
        # Struct equality treats null fields as equal, which makes the join null-safe.
        shuffle_key = struct(*keys)
        lookup = right.withColumn("_route", shuffle_key).drop(*keys)
        return (
            left.withColumn("_route", shuffle_key)
            .join(lookup, "_route", how)
            .drop("_route")
        )
    shuffle_key = F.hash(*keys)
    lookup = right.withColumn("_route", shuffle_key)
    return (
        left.withColumn("_route", shuffle_key)
        .join(lookup, ["_route", *keys], how)
        .drop("_route")
    )


def prefiltered_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` ``spread_join``, shuffling only Bloom filter matches.

    Use this for a large materialized table in which few rows match. The result is exact. ``right``
    is scanned twice, as is ``left`` in an anti join.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be sieved")
    joined = spread_join(sieved(left, right, on), right, on, how, nulls_match)
    if how == "left_semi":
        return joined.select(*left.columns)
    return sieved(left, right, on, "left_anti").unionByName(joined)


def sieved(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return rows that pass a Bloom filter of the keys in ``other``, or the rest for ``left_anti``.

    The filter is broadcast as at most ``SIEVE_CELLS`` rows, so ``rows`` is not shuffled. There are
    no false negatives, but the false positive rate rises as the filter fills. Null is treated as
    a regular key, and the key types must match on both sides.
    """
    key_hash = xxhash64(*([on] if isinstance(on, str) else on))
    word_index = key_hash.bitwiseAND(SIEVE_CELLS - 1)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (46, 52, 58)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = other.groupBy(word_index.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (col("_cell") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def semi_join(
    rows: DataFrame, other: DataFrame, key: str, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return spread_join(
        rows, other.select(key).distinct(), key, "left_semi", nulls_match
    )


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``other``."""
    return spread_join(rows, other.select(key).distinct(), key, "left_anti")


def replicated(table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is within ``limit_bytes``.

    The size is estimated from the rows because compressed file sizes understate memory usage.
    A larger table is returned without the hint and uses a shuffle join, with the same result.
    """
    # Without the constant, a single null column would produce an empty line, on which to_csv fails.
    row_bytes = octet_length(to_csv(struct(lit(0), "*"))) + _ROW_OVERHEAD_BYTES
    size_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(table) if size_bytes <= limit_bytes else table
