"""Distributed n-gram counting for Kneser-Ney models.

The highest order uses occurrence counts. Lower orders use continuation counts: the number of
distinct words that precede the n-gram. Each order is sharded by the hash of the whole n-gram and
aggregated from the order above. Tasks pre-aggregate before the shuffle, so even a very frequent
word produces only one record per sender.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from sellerhouse.llm.corpus import sum_text_bytes
from sellerhouse.llm.parcels import (
    RECORD_BLOCK_SCHEMA,
    Shard,
    map_shards,
    filter_by_table,
    records,
    route_to_shards,
    sum_by_key,
    total,
)
from sellerhouse.llm.scratch import MaterializeFn, resolve_num_waves
from sellerhouse.llm.tasks import Columns, sizes_to_offsets, map_partitions
from sellerhouse.llm.words import WordBatch, hash_columns
from sellerhouse.operators.rows import union_all

# Maximum bytes of text whose n-grams a shard handles at a time (about 300,000 n-grams).
SHARD_BYTES = 2 << 20

_START, _END = 0, 1
_SHUFFLE_AMPLIFICATION = 7
_AGGREGATION_BATCH_SIZE = 1 << 18
_MEASURES = ("count", "occurrences", "marked")

# Number of pruned and kept n-grams per context.
CONTEXT_DTYPE = np.dtype([("key", "<i8"), ("pruned", "<f8"), ("kept", "<f8")])
# Per-order statistics before pruning: distinct n-grams, total counts, and counts-of-counts for 1-4.
COUNT_STATS_DTYPE = np.dtype(
    [("grams", "<f8"), ("count", "<f8"), ("marked", "<f8"), ("low", "<f8", (4,))]
)


@dataclass(frozen=True)
class TokenConfig:
    """Tokenization settings for a model: the n-gram order and the word alphabet."""

    order: int
    alphabet: bytes

    def __post_init__(self):
        if self.order < 2:
            raise ValueError("order must be at least 2")

    def windows(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-grams ending at each word or end token, and the offsets of the texts.

        There is one array per n-gram position, padded with start tokens before a text's first word.
        Words are 40-bit hashes.
        """
        words = WordBatch(texts, self.alphabet)
        ids = (words.hashes >> np.uint64(24)) + np.uint64(_END + 1)
        columns = [np.insert(ids, words.bounds[1:], _END)]
        offsets = sizes_to_offsets(words.counts + 1)
        while len(columns) < self.order:
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][offsets[:-1]] = _START
        return columns, offsets


@dataclass(frozen=True)
class NgramCounts:
    """Record blocks of the n-grams that occur at least twice, with pruning counts per context.

    The ``grams_<n>`` table holds ``ngram_dtype(n)`` records, and ``pruned_<n>`` holds their
    ``CONTEXT_DTYPE`` records. ``words`` holds the unigrams, and each entry in ``waves`` holds a
    self-contained subset of the higher orders. ``spectra`` has one ``COUNT_STATS_DTYPE`` record per
    order, starting at 1.
    """

    tokens: TokenConfig
    shards: int
    words: DataFrame
    waves: list[DataFrame]
    spectra: np.ndarray


def ngram_dtype(length: int) -> np.dtype:
    """Return the dtype for an n-gram's words, count, occurrences and count from marked texts."""
    return np.dtype(
        [("words", "<u8", (length,)), *((name, "<f8") for name in _MEASURES)]
    )


def hash_ngram_keys(words: np.ndarray) -> np.ndarray:
    """Hash each row of words to a signed 64-bit key."""
    return hash_columns(list(words.T)).view(np.int64)


def count_ngrams(
    texts: DataFrame,
    tokens: TokenConfig,
    store: MaterializeFn,
    marked: Column | None = None,
    waves: int | None = None,
) -> NgramCounts:
    """Count n-grams in ``text``, treating nulls as empty and counting every duplicate row.

    All n-grams of order 2 or higher that end at the same position share their second-to-last word.
    Waves are partitioned by that word, so only unigram counts need merging across waves.
    """
    is_marked = lit(False) if marked is None else marked
    rows = texts.select(
        "text", is_marked.eqNullSafe(True).cast("double").alias("marked")
    )
    text_bytes = sum_text_bytes(rows)
    waves = resolve_num_waves(_SHUFFLE_AMPLIFICATION * text_bytes, waves)
    shards = 1 << (text_bytes // waves // SHARD_BYTES).bit_length()

    def count_wave(wave: int) -> DataFrame:
        count_partition = partial(
            _count_occurrences, tokens=tokens, wave=wave, waves=waves, shards=shards
        )
        counts = map_partitions(rows, count_partition, RECORD_BLOCK_SCHEMA)
        for length in range(tokens.order, 1, -1):
            counts = map_shards(
                counts, partial(_finalize_order, length=length, shards=shards)
            )
        return store(map_shards(counts, _finalize_wave))

    wave_counts = [count_wave(wave) for wave in range(waves)]
    finalize_unigrams = partial(_finalize_order, length=1, shards=shards)
    unigrams = store(
        map_shards(filter_by_table(union_all(wave_counts), "open"), finalize_unigrams)
    )

    def sum_count_stats(shard: Shard) -> np.ndarray:
        stats_by_order = (
            shard.open(f"spectrum_{n + 1}", COUNT_STATS_DTYPE).view(float)
            for n in range(tokens.order)
        )
        return np.array(
            [values.reshape(-1, stats_width).sum(axis=0) for values in stats_by_order]
        )

    stats_width = COUNT_STATS_DTYPE.itemsize // 8
    stats_blocks = union_all([unigrams, *wave_counts]).where(
        col("table").startswith("spectrum")
    )
    count_stats = total(stats_blocks, sum_count_stats, tokens.order * stats_width).view(
        COUNT_STATS_DTYPE
    )
    return NgramCounts(
        tokens, shards, filter_by_table(unigrams, "grams_1"), wave_counts, count_stats
    )


def _count_occurrences(
    chunks: Iterator[pa.RecordBatch],
    tokens: TokenConfig,
    wave: int,
    waves: int,
    shards: int,
) -> Iterator[Columns]:
    """Count a wave's highest-order n-grams, pre-aggregating several chunks at a time."""
    buffer = []
    for chunk in chunks:
        columns, offsets = tokens.windows(chunk["text"])
        wave_indices = np.flatnonzero(columns[-2] % np.uint64(waves) == wave)
        words = np.column_stack([column[wave_indices] for column in columns])
        marked = np.repeat(chunk["marked"].to_numpy(), np.diff(offsets))[wave_indices]
        dtype = ngram_dtype(tokens.order)
        buffer.append(
            records(dtype, words=words, count=1, occurrences=1, marked=marked)
        )
        if sum(map(len, buffer)) >= _AGGREGATION_BATCH_SIZE:
            yield _emit_partial_counts(np.concatenate(buffer), shards)
            buffer = []
    if buffer:
        yield _emit_partial_counts(np.concatenate(buffer), shards)


def _finalize_order(shard: Shard, length: int, shards: int) -> Iterator[Columns]:
    """Aggregate and prune one order's n-grams, then emit partial context and suffix counts."""
    yield _filter_pruned_contexts(shard, length + 1)
    grams = _merge_ngram_counts(shard.open("open", ngram_dtype(length)))
    counts = grams["count"]
    is_kept = grams["occurrences"] > 1
    count_freqs = [np.count_nonzero(counts == value) for value in (1, 2, 3, 4)]
    count_stats = np.array(
        [(len(grams), counts.sum(), grams["marked"].sum(), count_freqs)],
        COUNT_STATS_DTYPE,
    )
    yield shard.keep(f"spectrum_{length}", count_stats)
    yield shard.keep(f"grams_{length}", grams.compress(is_kept))
    if length == 1:
        return

    context_keys = hash_ngram_keys(grams["words"][:, :-1])
    contexts = records(CONTEXT_DTYPE, key=context_keys, pruned=~is_kept, kept=is_kept)
    contexts = sum_by_key(contexts, context_keys, ["pruned", "kept"])
    yield route_to_shards("contexts", contexts, contexts["key"] & (shards - 1))
    suffixes = records(
        ngram_dtype(length - 1),
        words=grams["words"][:, 1:],
        count=1,
        occurrences=grams["occurrences"],
        marked=grams["marked"] / counts,
    )
    yield _emit_partial_counts(suffixes, shards)


def _finalize_wave(shard: Shard) -> Iterator[Columns]:
    """Finalize bigram contexts. Unigram counts stay partial because other waves add to them."""
    yield _filter_pruned_contexts(shard, 2)
    yield shard.keep("open", _merge_ngram_counts(shard.open("open", ngram_dtype(1))))


def _filter_pruned_contexts(shard: Shard, length: int) -> Columns:
    """Keep contexts with both pruned and kept n-grams. Fully pruned contexts are never used."""
    partial_counts = shard.open("contexts", CONTEXT_DTYPE)
    contexts = sum_by_key(partial_counts, partial_counts["key"], ["pruned", "kept"])
    is_partly_pruned = (contexts["kept"] > 0) & (contexts["pruned"] > 0)
    return shard.keep(f"pruned_{length}", contexts.compress(is_partly_pruned))


def _emit_partial_counts(grams: np.ndarray, shards: int) -> Columns:
    merged = _merge_ngram_counts(grams)
    return route_to_shards(
        "open", merged, hash_ngram_keys(merged["words"]) & (shards - 1)
    )


def _merge_ngram_counts(grams: np.ndarray) -> np.ndarray:
    return sum_by_key(grams, hash_ngram_keys(grams["words"]), _MEASURES)
