"""Tests for MinHash sketches, alignment and duplicate clusters against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sellerhouse.llm import alignment, linkage, near_duplicates, queries
from sellerhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
)
from sellerhouse.llm.order_minhash import OrderMinHash, label_occurrences
from sellerhouse.llm.words import mix
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_stored_rows
from tests.llm.test_decontamination import tokenize_words
from tests.support import assert_rows, get_final_plan, frame

SEQUENCES = st.lists(st.integers(1, 4), min_size=1, max_size=14)


def hash_symbols(symbols):
    return mix(np.array(symbols, np.uint64))


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_symbol in left:
        prev_row, row = row, [0]
        for i, right_symbol in enumerate(right):
            row.append(
                max(
                    row[-1],
                    prev_row[i + 1],
                    prev_row[i] + (left_symbol == right_symbol),
                )
            )
    return row[-1]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def cluster_brute_force(rows):
    """Map each document to the minimum ID in its cluster by aligning all candidate pairs."""
    tokens = {doc_id: tokenize_words(text) for doc_id, text in rows}
    shingles = {
        n: [w[i : i + 5] for i in range(max(len(w) - 4, 1))] for n, w in tokens.items()
    }
    shingle_sets, labels = {n: set(sequence) for n, sequence in shingles.items()}, {
        n: n for n in tokens
    }
    hashes = {
        n: np.array(list(map(hash, sequence))).view(np.uint64)
        for n, sequence in shingles.items()
    }
    for a, b in combinations(tokens, 2):
        if labels[a] == labels[b] or shingle_sets[a].isdisjoint(shingle_sets[b]):
            continue
        if alignment.is_similar(hashes[a], hashes[b], Fraction(4, 5)):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                n: min_label if label == max_label else label
                for n, label in labels.items()
            }
    return labels


@given(SEQUENCES, SEQUENCES, st.fractions(Fraction(1, 10), 1, max_denominator=10))
def test_bounds_and_banded_alignment_match_full_alignment(left, right, threshold):
    common_length = lcs_length(left, right)
    is_similar = (
        Fraction(common_length, len(left) + len(right) - common_length) >= threshold
    )
    sequences = [hash_symbols(left), hash_symbols(right)]
    assert alignment.is_similar(*sequences, threshold) == is_similar
    assert (
        list(alignment.find_spanning_edges(sequences, np.arange(2), threshold))
        == [(1, 0)] * is_similar
    )


def test_large_cluster_needs_one_alignment_per_near_duplicate(monkeypatch):
    calls = []
    original_is_similar = alignment.is_similar
    monkeypatch.setattr(
        alignment,
        "is_similar",
        lambda *args: calls.append(1) or original_is_similar(*args),
    )
    sequences = [hash_symbols([*range(100), 1000 + n]) for n in range(300)]
    edges = list(
        alignment.find_spanning_edges(sequences, np.arange(300), Fraction(4, 5))
    )
    assert len(edges) == len(calls) == 299


def test_order_minhash_is_sensitive_to_order_and_repetition():
    minhash = OrderMinHash()
    sequence = hash_symbols(range(200))
    keys = minhash.band_keys(sequence)
    assert len(set(keys)) == minhash.bands
    assert not (keys == minhash.band_keys(sequence[::-1])).any()
    assert not (keys == minhash.band_keys(np.tile(sequence, 6))).any()
    assert len(set(label_occurrences(np.tile(sequence, 6)))) == 1200


def test_band_keys_collide_at_threshold_and_rarely_for_dissimilar_pairs():
    def count_collisions(overlap):
        minhash, collisions = OrderMinHash(), 0
        for start in range(0, 1_000_000, 1000):
            left, right = (
                hash_symbols(range(start + s, start + s + 180))
                for s in (0, 180 - overlap)
            )
            collisions += (minhash.band_keys(left) == minhash.band_keys(right)).any()
        return collisions

    assert count_collisions(overlap=160) >= 998
    assert count_collisions(overlap=60) <= 10


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "block_words, broadcasts", [(1 << 20, True), (3000, True), (3000, False)]
)
def test_splitting_large_buckets_into_blocks_preserves_clusters(
    spark, monkeypatch, block_words, broadcasts
):
    if not broadcasts:
        for module in (near_duplicates, linkage):
            monkeypatch.setattr(module, "replicated", lambda df: df)
    base = generate_text(200, 1)
    template = generate_text(150, 2)
    texts = [apply_random_edits(base, 1 + n % 5, n) for n in range(60)]
    # Add near-duplicate pairs outside the main cluster, and unrelated texts sharing only a template.
    texts += [
        apply_random_edits(apply_random_edits(base, 5, 100 + n // 2), n % 2, n)
        for n in range(40)
    ]
    texts += [f"{template} {generate_text(45, n)}" for n in range(200, 240)]
    rows = list(
        enumerate(
            [*texts, *[base] * 40, *(generate_text(200, n) for n in range(300, 320))]
        )
    )
    clusters_df = find_duplicate_clusters(
        documents(spark, rows), block_words=block_words
    )
    expected = cluster_brute_force(rows)
    labels = list(expected.values())
    assert_rows(
        clusters_df, [(n, label, labels.count(label)) for n, label in expected.items()]
    )


def test_clustering_is_order_sensitive_and_case_insensitive(spark):
    first = generate_text(200, 1)
    second = generate_text(200, 2)
    texts = [f"{first} {second}", f"{second} {first}", f"{first.title()}, {second}."]
    clusters_df = find_duplicate_clusters(documents(spark, enumerate(texts)))
    assert_rows(clusters_df, [(0, 0, 2), (1, 1, 1), (2, 0, 2)])


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    near_duplicate_rows = [
        (100, apply_random_edits(EDGE_CASE_ROWS[13][1], 300, 1)),
        (101, "again " * 280),
    ]
    input_df = documents(spark, [*EDGE_CASE_ROWS, *near_duplicate_rows, (None, "one")])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected_ids = [0, 3, 4, 6, 7, 8, 9, 10, 11, 13, -(2**63), 2**63 - 1, None, None]
    assert_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_identical_rows_are_deduplicated_within_block(spark, monkeypatch):
    group_sizes = []
    original_map_groups = near_duplicates.map_groups

    def spy_map_groups(df, keys, *args):
        group_sizes.extend(
            group["count"] for group in df.groupBy(*keys).count().collect()
        )
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    text = generate_text(200, 1)
    rows = [*[(1, text)] * 500, (2, apply_random_edits(text, 1, 1))]
    assert_rows(find_duplicate_clusters(documents(spark, rows)), [(1, 1, 2), (2, 1, 2)])
    assert group_sizes == [2]


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    input_df = frame(
        spark,
        "doc_id bigint, text string",
        [(n, generate_text(40, n % 4)) for n in range(6)],
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert "Exchange hashpartitioning" not in get_final_plan(deduplicated_df)
    assert_rows(deduplicated_df, input_df.where("doc_id < 4"))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_clusters_match_brute_force_on_sample(spark, sample):
    expected = cluster_brute_force(
        read_stored_rows(sample, "documents", "doc_id", "text")
    )
    clusters_df = queries.near_duplicate_classes(spark, sample).drop("class_size")
    assert_rows(clusters_df, [(n, label, n == label) for n, label in expected.items()])
