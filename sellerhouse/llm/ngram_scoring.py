"""Score texts against a table of n-gram weights that is too large for a single machine.

The table is sharded by n-gram and joined with the n-grams of the texts. Two bounded broadcasts
reduce the size and skew of that join. The most frequent n-grams, which would be its hot keys, are
looked up map-side. A Bloom filter prunes the remaining n-grams that are not in the table.

An n-gram that is rare in the table can still be a hot key in the texts, for example in a heavily
duplicated page. Lookups per shard are therefore estimated up front, and hot shards are replicated
to spread their load. This only affects the execution plan: every n-gram is still looked up.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    rand,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from sellerhouse.llm.bloom import broadcast_bloom_filter, may_contain
from sellerhouse.llm.corpus import row_bytes, salt_duplicate_rows
from sellerhouse.llm.expressions import coalesce_empty
from sellerhouse.llm.ngram_counts import TokenConfig
from sellerhouse.llm.parcels import (
    RECORD_BLOCK_SCHEMA,
    Shard,
    map_record_blocks,
    map_shards,
    find_key_indices,
    records,
    route_to_shards,
    sum_by_key,
)
from sellerhouse.llm.scratch import (
    LARGE_ROW_WRITE_OPTIONS,
    materialize,
    resolve_num_waves,
)
from sellerhouse.llm.tasks import Columns, map_chunks, map_groups, map_partitions
from sellerhouse.llm.words import hash_columns
from sellerhouse.operators.rows import union_all

# 4 MB at 16 bytes per slot.
FREQUENT_SLOTS = 1 << 18
# Target number of lookups per wave for each cell, where a cell is one replica of a shard.
CELL_QUESTIONS = 1 << 20
# Fraction of rows sampled to estimate lookup counts.
PROBED_SHARE = 1 / 64
# Buckets for counting lookups, shared only if shards outnumber them. 4 MB at 4 bytes per lane.
LANES = 1 << 20

# Weights are integer millionths of a nat, so scores do not depend on summation order.
_UNITS_PER_NAT = 1_000_000
_SHUFFLE_AMPLIFICATION = 1.5
# A cell also aggregates the map-side subtotals for about this much text.
_HOME_BYTES = 8 << 20
# Cell ids wrap around at this value. A collision only makes two cells share a task.
_CELLS = 1 << 31

_WEIGHT_DTYPE = np.dtype([("key", "<i8"), ("occurrences", "<f4"), ("weight", "<i4")])
_DOC_ID_FIELDS = [("doc_id", "<i8"), ("lacks_id", "?")]
_LOOKUP_DTYPE = np.dtype([("key", "<i8"), *_DOC_ID_FIELDS])
_SUBTOTAL_DTYPE = np.dtype([("n_tokens", "<i8"), ("weight", "<i8"), *_DOC_ID_FIELDS])


def weights(grams: np.ndarray, nats: np.ndarray) -> np.ndarray:
    """Build weight records from n-grams that have a ``key`` and ``occurrences`` for ranking."""
    quantized = np.rint(nats * _UNITS_PER_NAT)
    return records(
        _WEIGHT_DTYPE,
        key=grams["key"],
        occurrences=grams["occurrences"],
        weight=quantized,
    )


@dataclass(frozen=True)
class NgramModel:
    """Scores a text as ``floor`` per token, plus the weight of each n-gram found in ``parcels``."""

    tokens: TokenConfig
    parcels: DataFrame
    shards: int
    floor: float
    _frequent_by_slots: dict[int, Broadcast] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def from_terms(
        cls, tokens: TokenConfig, terms: DataFrame, shards: int, floor: float
    ) -> "NgramModel":
        """Build a model by summing the ``weights`` of each n-gram and materializing the result."""
        return cls(
            tokens,
            materialize(map_shards(terms, _merge_terms), **LARGE_ROW_WRITE_OPTIONS),
            shards,
            floor,
        )

    def score(
        self,
        documents: DataFrame,
        waves: int | None = None,
        slots: int = FREQUENT_SLOTS,
    ) -> DataFrame:
        """Return ``n_tokens`` (words plus the end marker) and the score in ``nats`` per ``doc_id``.

        Null text is treated as empty. Rows with the same id, or a null id, are summed as one
        document.
        """
        if slots not in self._frequent_by_slots:
            self._frequent_by_slots[slots] = self._frequent(slots)
        router = _Asker(
            self.tokens, self.shards, self._frequent_by_slots[slots], self._sieve
        )
        total_bytes, lookups_per_lane = _estimate_size_and_lookups(documents, router)
        waves = resolve_num_waves(_SHUFFLE_AMPLIFICATION * total_bytes, waves)
        copies = (lookups_per_lane // (waves * CELL_QUESTIONS) + 1).astype(np.int32)
        replicated_weights = self._copied(copies, router)
        salted_texts = _add_salt(documents, tell_repeats_apart=copies.max() > 1)
        route_lookups = partial(
            router.ask,
            copies=documents.sparkSession.sparkContext.broadcast(copies),
            homes=total_bytes // (waves * _HOME_BYTES) + 1,
        )

        def score_wave(wave: int) -> DataFrame:
            wave_texts = salted_texts.where(pmod(F.hash("doc_id"), waves) == wave)
            requests = map_partitions(wave_texts, route_lookups, RECORD_BLOCK_SCHEMA)
            schema = "doc_id bigint, n_tokens bigint, weight bigint"
            partial_scores = map_groups(
                requests.union(replicated_weights), ["shard"], _answer, schema
            )
            sums = (F.sum(name).alias(name) for name in ("n_tokens", "weight"))
            return materialize(partial_scores.groupBy("doc_id").agg(*sums))

        nats = col("weight") / _UNITS_PER_NAT + self.floor * col("n_tokens")
        return union_all(map(score_wave, range(waves))).select(
            "doc_id", "n_tokens", nats.alias("nats")
        )

    def _copied(self, copies: np.ndarray, router: "_Asker") -> DataFrame:
        """Replicate the weight blocks to each cell, given the replica count for each lane."""
        hot_lanes = np.flatnonzero(copies > 1)
        if not len(hot_lanes):
            return self.parcels
        spark = self.parcels.sparkSession
        shard = col("shard")
        replica_counts = spark.createDataFrame(
            pa.table({"lane": hot_lanes, "copies": copies[hot_lanes]})
        )
        replica_ids = sequence(lit(0), coalesce("copies", lit(1)).cast("bigint") - 1)
        return (
            self.parcels.join(
                broadcast(replica_counts), shard % LANES == col("lane"), "left"
            )
            .withColumn("copy", explode(replica_ids))
            .withColumn("shard", router.cell(shard, col("copy")).cast("int"))
            .select(*self.parcels.columns)
        )

    @cached_property
    def _sieve(self) -> Broadcast:
        total_bytes = self.parcels.agg(F.sum(length("records"))).first()[0] or 0
        keys = map_record_blocks(self.parcels, _list_keys, "key bigint")
        return broadcast_bloom_filter(
            keys, "key", total_bytes // _WEIGHT_DTYPE.itemsize
        )

    def _frequent(self, slots: int) -> Broadcast:
        """Broadcast a hash table with the key and weight of each slot's most frequent n-gram."""
        schema = "slot bigint, occurrences float, key bigint, weight int"
        candidates = map_record_blocks(
            self.parcels, partial(_select_top_per_slot, slots=slots), schema
        )
        best = F.max(struct("occurrences", "key", "weight")).alias("best")
        entries = (
            candidates.groupBy("slot").agg(best).select("slot", "best.*").toArrow()
        )
        table = np.zeros((2, slots), np.int64)
        table[:, entries["slot"].to_numpy()] = (
            entries["key"].to_numpy(),
            entries["weight"].to_numpy(),
        )
        return self.parcels.sparkSession.sparkContext.broadcast(table)


@dataclass(frozen=True)
class _Asker:
    """Sums the broadcast weights map-side and routes the remaining lookups to their shards."""

    tokens: TokenConfig
    shards: int
    frequent: Broadcast
    sieve: Broadcast

    @property
    def lanes(self) -> int:
        """The number of lanes in use."""
        return min(self.shards, LANES)

    def cell(self, shard, copy):
        """Return the cell id of a shard replica. Accepts Spark columns or NumPy arrays."""
        return (shard + copy * (self.shards + 1)) % _CELLS

    def count(self, chunk: pa.RecordBatch) -> Columns:
        """Count a chunk's shard lookups per lane. The first row holds the chunk's total bytes."""
        texts = chunk["text"].drop_null()
        keys = self._look_up(texts)[-1] if len(texts) else np.empty(0, np.int64)
        lanes, lookup_counts = np.unique(keys & (self.lanes - 1), return_counts=True)
        return {
            "lane": np.append(0, lanes),
            "questions": np.append(0, lookup_counts),
            "bytes": np.append(chunk["bytes"].to_numpy().sum(), np.zeros_like(lanes)),
        }

    def ask(
        self, chunks: Iterator[pa.RecordBatch], copies: Broadcast, homes: int
    ) -> Iterator[Columns]:
        """Yield map-side subtotals and lookup requests, routed to their cells.

        A text's salt selects the replica of each shard, and one of ``homes`` cells for its subtotal.
        """
        for chunk in chunks:
            token_counts, local_weights, rows, keys = self._look_up(chunk["text"])
            ids = chunk["doc_id"].fill_null(0).to_numpy()
            is_null_id = chunk["doc_id"].is_null()
            is_null_id = np.asarray(is_null_id)
            salts = chunk["salt"].to_numpy()
            subtotals = records(
                _SUBTOTAL_DTYPE,
                n_tokens=token_counts,
                weight=local_weights,
                doc_id=ids,
                lacks_id=is_null_id,
            )
            yield route_to_shards("subtotals", subtotals, salts % homes)
            lookups = records(
                _LOOKUP_DTYPE, key=keys, doc_id=ids[rows], lacks_id=is_null_id[rows]
            )
            shard_ids = keys & (self.shards - 1)
            replica_ids = salts[rows] % copies.value[shard_ids & (LANES - 1)]
            yield route_to_shards(
                "questions", lookups, self.cell(shard_ids, replica_ids)
            )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Look up the n-grams of the texts in the broadcast table.

        Returns each text's token count and map-side weight, then the row index and key of each
        n-gram that still needs a shard lookup.
        """
        columns, offsets = self.tokens.windows(texts)
        rows = np.arange(len(texts))
        token_counts = np.diff(offsets)
        # The leading start markers are the only context that is not also an n-gram of the text.
        start_contexts = [column[offsets[:-1]] for column in columns[:-1]]
        slot_keys, slot_weights = self.frequent.value

        local_weights = np.zeros(len(texts), np.int64)
        lookup_rows = []
        lookup_keys = []
        for token_columns, window_rows in (
            (columns, np.repeat(rows, token_counts)),
            (start_contexts, rows),
        ):
            row_starts = np.searchsorted(window_rows, rows)
            for start in range(len(token_columns)):
                keys = hash_columns(token_columns[start:]).view(np.int64)
                slots = keys & (len(slot_keys) - 1)
                is_hit = slot_keys.take(slots) == keys
                local_weights += np.add.reduceat(
                    slot_weights.take(slots) * is_hit, row_starts
                )
                misses = np.flatnonzero(~is_hit)
                misses = misses[may_contain(self.sieve.value, keys[misses])]
                lookup_rows.append(window_rows[misses])
                lookup_keys.append(keys[misses])
        return (
            token_counts,
            local_weights,
            np.concatenate(lookup_rows),
            np.concatenate(lookup_keys),
        )


def _estimate_size_and_lookups(
    documents: DataFrame, router: _Asker
) -> tuple[int, np.ndarray]:
    """Return the total text bytes and the estimated lookups per lane, using a single scan."""
    sampled_text = when(rand(0) < PROBED_SHARE, coalesce_empty("text")).alias("text")
    rows = documents.select(sampled_text, row_bytes().alias("bytes"))
    chunk_counts = map_chunks(
        rows, router.count, "lane bigint, questions bigint, bytes bigint"
    )
    totals = chunk_counts.groupBy("lane").sum("questions", "bytes").toArrow()
    lanes, lookup_counts, byte_counts = (column.to_numpy() for column in totals.columns)
    return (
        int(byte_counts.sum()),
        np.bincount(lanes, lookup_counts, router.lanes) / PROBED_SHARE,
    )


def _add_salt(documents: DataFrame, tell_repeats_apart: bool) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``salt`` that is deterministic across task retries."""
    rows = documents.select(col("doc_id").cast("bigint"), "text")
    if tell_repeats_apart:
        rows = salt_duplicate_rows(rows, limit_bytes=CELL_QUESTIONS)
    salt = shiftrightunsigned(xxhash64(*rows.columns), 1)
    return rows.select("doc_id", "text", salt.alias("salt"))


def _answer(parcels: pa.Table) -> Columns:
    """Resolve one cell's lookups and return its partial token count and weight per document."""
    shard = Shard(parcels)
    table = shard.open("weights", _WEIGHT_DTYPE)
    lookups = shard.open("questions", _LOOKUP_DTYPE)
    matched_weights = np.append(table["weight"], 0)[
        find_key_indices(lookups["key"].copy(), table["key"])
    ]
    results = records(
        _SUBTOTAL_DTYPE,
        weight=matched_weights,
        doc_id=lookups["doc_id"],
        lacks_id=lookups["lacks_id"],
    )
    subtotals = np.concatenate([shard.open("subtotals", _SUBTOTAL_DTYPE), results])
    subsets = (
        subtotals.compress(subtotals["lacks_id"] == is_null_id)
        for is_null_id in (False, True)
    )
    sums = np.concatenate(
        [sum_by_key(s, s["doc_id"].copy(), ["n_tokens", "weight"]) for s in subsets]
    )
    return {
        "doc_id": pa.array(sums["doc_id"].copy(), mask=sums["lacks_id"].copy()),
        "n_tokens": sums["n_tokens"].copy(),
        "weight": sums["weight"].copy(),
    }


def _merge_terms(shard: Shard) -> Iterator[Columns]:
    terms = shard.open("weights", _WEIGHT_DTYPE)
    merged = sum_by_key(terms, terms["key"], ["occurrences", "weight"])
    yield shard.keep("weights", merged.compress(merged["weight"] != 0))


def _list_keys(shard: Shard) -> Iterator[Columns]:
    yield {"key": shard.open("weights", _WEIGHT_DTYPE)["key"]}


def _select_top_per_slot(shard: Shard, slots: int) -> Iterator[Columns]:
    """Yield the shard's most frequent n-gram for each slot.

    Slots and shards both use a key's low bits, so few candidates per slot remain afterwards.
    """
    table = shard.open("weights", _WEIGHT_DTYPE)
    ranked = table.take(np.argsort(-table["occurrences"]))
    slot_ids, top_indices = np.unique(ranked["key"] & (slots - 1), return_index=True)
    yield {"slot": slot_ids} | {
        name: ranked[name][top_indices] for name in _WEIGHT_DTYPE.names
    }
