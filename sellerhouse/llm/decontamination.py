"""Benchmark contamination detection in training documents using winnowing.

A window of w words contains w - k + 1 k-grams, and the one with the minimum hash is its fingerprint
(Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows select the same k-gram, so joining
on fingerprints finds every shared window. Each fingerprint includes w - k context words on either
side. A candidate match is expanded to every window in that context, and is confirmed only if a
benchmark item contains the exact window.

Documents are never joined to individual items, since a boilerplate phrase may occur in a third of
both sides. Candidates are expanded and verified once against all items, and item ids are collected
once per group of documents that matched the same item sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
    zip_with,
)

from sellerhouse.llm.bloom import broadcast_bloom_filter, may_contain
from sellerhouse.llm.corpus import identity, exclude_documents
from sellerhouse.llm.expressions import let
from sellerhouse.llm.tasks import (
    Columns,
    to_list_array,
    sizes_to_offsets,
    map_chunks,
    positions_within_groups,
)
from sellerhouse.llm.words import WordBatch, hash_ngrams
from sellerhouse.operators.joins import semi_join, spread_join
from sellerhouse.sources.parquet import pin

WINDOW_WORDS = 10
KGRAM_WORDS = 7

_FINGERPRINTS_SCHEMA = (
    "n_words bigint, "
    "fingerprints array<struct<hash: bigint, needed: int, first: int, words: array<binary>>>"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = KGRAM_WORDS,
) -> DataFrame:
    """Flag document words in any run of ``window`` consecutive words shared with a benchmark item.

    Shorter non-empty items must match in full. Words are runs of letters, digits and non-ASCII
    characters, with ASCII case folding. Returns one row per row of ``documents``, with its
    ``doc_id``, ``identity``, ``n_words``, ``n_hit``, the ``spans`` of matched words (word
    positions, end exclusive) and the matching ``item_ids`` as sorted strings.

    Null and empty texts have no words. Duplicate items count once, and an item with a null id flags
    words but is not listed. An empty benchmark produces no matches. Other columns are ignored.
    The benchmark can be any size, since only a size-bounded Bloom filter of it is broadcast.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    items = benchmark.select(col("item_id").cast("string").alias("key"), "text")
    fingerprint_items = partial(_fingerprint_items, window=window, gram=gram)
    scanned_items = map_chunks(
        items, fingerprint_items, f"key string, {_FINGERPRINTS_SCHEMA}"
    )
    item_fingerprints = pin(scanned_items.select("key", inline("fingerprints")))
    num_fingerprints, window_lengths = item_fingerprints.agg(
        count("*"), collect_set("needed")
    ).first()

    fingerprint_docs = partial(
        _fingerprint_documents,
        grams={length: length for length in window_lengths} | {window: gram},
        sieve=broadcast_bloom_filter(item_fingerprints, "hash", num_fingerprints),
    )
    texts = documents.select(identity().alias("key"), "text")
    scanned_docs = pin(
        map_chunks(
            texts, fingerprint_docs, f"key {texts.dtypes[0][1]}, {_FINGERPRINTS_SCHEMA}"
        )
    )
    candidates = semi_join(
        scanned_docs.select("key", inline("fingerprints")), item_fingerprints, "hash"
    )
    matches = _match_windows(
        _expand_to_windows(candidates), _expand_to_windows(item_fingerprints)
    )
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    n_hit = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return spread_join(
        scanned_docs.select("key", "n_words"), matches, "key", "left"
    ).select(
        "key.doc_id",
        col("key").alias("identity"),
        "n_words",
        n_hit.cast("bigint").alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = KGRAM_WORDS,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contamination = find_contamination(documents, benchmark, window, gram)
    return exclude_documents(documents, contamination.where(col("n_hit") > 0))


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Return every ``window`` around each fingerprint, with its ``start`` and ``end``."""
    shift = col("shift")
    window_length = col("needed")
    shifts = explode(sequence(lit(0), size("words") - window_length))
    words = F.slice("words", shift + 1, window_length).cast("array<string>")
    return fingerprints.withColumn("shift", shifts).select(
        "key",
        array_join(words, " ").alias("window"),
        (col("first") + shift).alias("start"),
        (col("first") + shift + window_length).alias("end"),
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for each document ``key`` sharing a window with an item.

    The ``holders`` column is a 128-bit digest of the set of items that contain a window.
    """
    window_item_pairs = pin(
        item_windows.select("window", col("key").alias("item_id")).distinct()
    )
    digest = array(*(bit_xor(xxhash64(lit(seed), "item_id")) for seed in range(2)))
    window_digests = pin(
        window_item_pairs.groupBy("window").agg(digest.alias("holders"))
    )
    matches = pin(
        spread_join(doc_windows, window_digests, "window")
        .groupBy("key")
        .agg(
            _merge_spans(collect_set(struct("start", "end"))).alias("spans"),
            sort_array(collect_set("holders")).alias("holders"),
        )
        .withColumn("met", md5(to_json("holders")))
    )
    digest_items = (
        spread_join(window_item_pairs, window_digests, "window")
        .select("holders", "item_id")
        .distinct()
    )
    group_digests = matches.select(
        "met", explode("holders").alias("holders")
    ).distinct()
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    group_items = (
        spread_join(group_digests, digest_items, "holders").groupBy("met").agg(item_ids)
    )
    return spread_join(matches, group_items, "met").select("key", "spans", "item_ids")


def _merge_spans(spans: Column) -> Column:
    """Merge short overlapping or adjacent spans into sorted, maximal spans."""

    def to_spans(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(starts, ends, lambda first, last: struct(first, last + 1)).cast(
            _SPANS_TYPE
        )

    word_positions = transform(
        spans, lambda span: sequence(span["start"], span["end"] - 1)
    )
    return let(sort_array(array_distinct(flatten(word_positions))), to_spans)


def _fingerprint_items(chunk: pa.RecordBatch, window: int, gram: int) -> Columns:
    """Fingerprint items by winnowing. Items shorter than ``window`` are hashed whole."""
    words = WordBatch(chunk["text"])
    selected = [_winnow(words, words.gram_starts(window), window, gram)]
    for length in set(words.counts.tolist()) & set(range(1, window)):
        selected.append(
            _winnow(words, words.bounds[:-1][words.counts == length], length, length)
        )
    return _attach_context_words(chunk, words, np.hstack(selected))


def _fingerprint_documents(
    chunk: pa.RecordBatch, grams: dict, sieve: Broadcast
) -> Columns:
    """Winnow once per window length and keep fingerprints that pass the ``sieve`` Bloom filter."""
    words = WordBatch(chunk["text"])
    selected = np.hstack(
        [
            _winnow(words, words.gram_starts(window), window, gram)
            for window, gram in grams.items()
        ]
    )
    return _attach_context_words(
        chunk, words, selected[:, may_contain(sieve.value, selected[0])]
    )


def _winnow(words: WordBatch, starts: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Return rows of hash, position, window length and k-gram length for the windows at ``starts``.

    Ties go to the leftmost k-gram, so a window's fingerprint depends only on its own content.
    """
    hashes = hash_ngrams(
        np.append(words.hashes, np.zeros(window, np.uint64)), gram
    ).view(np.int64)
    positions = (
        starts + sliding_window_view(hashes, window - gram + 1).argmin(axis=1)[starts]
    )
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return np.stack(np.broadcast_arrays(hashes[positions], positions, window, gram))


def _attach_context_words(
    chunk: pa.RecordBatch, words: WordBatch, selected: np.ndarray
) -> Columns:
    hashes, positions, window_lengths, gram_lengths = selected[
        :, np.argsort(selected[1], kind="stable")
    ]
    text_indices = words.text_of(positions)
    context_starts = np.maximum(
        positions + gram_lengths - window_lengths, words.bounds[text_indices]
    )
    context_lengths = (
        np.minimum(positions + window_lengths, words.bounds[text_indices + 1])
        - context_starts
    )
    context_positions = np.repeat(
        context_starts, context_lengths
    ) + positions_within_groups(context_lengths)
    fields = {
        "hash": hashes,
        "needed": window_lengths.astype(np.int32),
        "first": (context_starts - words.bounds[text_indices]).astype(np.int32),
        "words": to_list_array(
            words.spell(context_positions), sizes_to_offsets(context_lengths)
        ),
    }
    fingerprints = pa.RecordBatch.from_pydict(fields).to_struct_array()
    return {
        "key": chunk["key"],
        "n_words": words.counts,
        "fingerprints": to_list_array(
            fingerprints, np.searchsorted(positions, words.bounds)
        ),
    }
