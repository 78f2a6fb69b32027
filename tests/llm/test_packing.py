"""Tests that every token ID is packed exactly once, into full sequences with balanced costs."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sellerhouse.llm import queries
from sellerhouse.llm.corpus import sum_text_bytes
from sellerhouse.llm.encoding import get_tokenizer_path
from sellerhouse.llm.packing import PackingConfig, pack, build_sequences
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows

SMALL_PACKING = PackingConfig(capacity=256, quadratic_cost=1 / 256, shortest_cut=4)


def assert_contiguous(extents, limit):
    """Assert that (start, length) pairs are contiguous from 0, and return the end offset."""
    end = 0
    for start, length in sorted(extents):
        assert start == end and length > 0
        end += length
    assert end <= limit
    return end


@given(st.lists(st.integers(1, SMALL_PACKING.capacity), max_size=60))
def test_items_and_sequences_have_no_gaps_or_overlaps(lengths):
    by_item = defaultdict(list)
    by_sequence = defaultdict(list)
    for sequence, offset, item, start, length in SMALL_PACKING.assign(lengths):
        by_item[item].append((start, length))
        by_sequence[sequence].append((offset, length))
        assert length >= min(SMALL_PACKING.shortest_cut, lengths[item])
    assert [
        assert_contiguous(by_item[item], size) for item, size in enumerate(lengths)
    ] == lengths
    assert all(
        assert_contiguous(pieces, SMALL_PACKING.capacity)
        for pieces in by_sequence.values()
    )


def test_assigns_item_to_lowest_cost_sequence_not_shortest():
    # Sequence [6] costs 42. Sequence [4, 4] is longer but costs 40, so it gets the length-2 item.
    assignments = PackingConfig(capacity=10, quadratic_cost=1, shortest_cut=1).assign(
        [4, 6, 2, 4]
    )
    assert assignments == [
        (0, 0, 1, 0, 6),
        (1, 0, 0, 0, 4),
        (1, 4, 3, 0, 4),
        (1, 8, 2, 0, 2),
    ]


def test_balances_costs_better_than_naive_concatenation():
    rng = random.Random(1)
    config = PackingConfig(quadratic_cost=1 / 2048)
    lengths = [min(int(rng.lognormvariate(5.5, 0.7)) + 1, 4096) for _ in range(3000)]
    sequence_ids, *_, piece_lengths = np.array(config.assign(lengths)).T
    split_points = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 4096))
    baseline_costs = np.bincount(
        split_points[:-1] // 4096, config.cost(np.diff(split_points))
    )

    def iqr(costs):
        """Return the interquartile range, as the highest costs each come from one long item."""
        return np.percentile(costs, 75) - np.percentile(costs, 25)

    assert iqr(np.bincount(sequence_ids, config.cost(piece_lengths))) < 0.5 * iqr(
        baseline_costs
    )


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(spark):
    rows = (
        EDGE_CASE_ROWS
        + [(n, generate_text(n, n)) for n in range(20, 90)]
        + [(None, generate_text(50, 1))] * 300
    )
    path = get_tokenizer_path(queries.VOCABULARY)
    pieces = pack(
        documents(spark, rows), path, 2, SMALL_PACKING, pool_bytes=40_000
    ).collect()
    assert_rows(
        pack(
            documents(spark, rows[::-1], 5), path, 2, SMALL_PACKING, pool_bytes=40_000
        ),
        pieces,
    )

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    by_sequence = defaultdict(list)
    for piece in pieces:
        tokens = enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        actual.update((piece.doc_id, piece.doc_tokens, *token) for token in tokens)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert actual == expected
    assert (
        sum(assert_contiguous(extents, 256) for extents in by_sequence.values())
        == actual.total()
    )


def test_duplicate_rows_do_not_skew_pools(spark):
    docs_df = documents(spark, [(7, generate_text(50, 1))] * 2000)
    pieces = pack(
        docs_df, get_tokenizer_path(queries.VOCABULARY), 2, SMALL_PACKING, 40_000
    ).toPandas()
    pool_sizes = np.bincount(
        pieces.sequence_id % (sum_text_bytes(docs_df) // 40_000 + 1), pieces.length
    )
    assert pool_sizes.sum() == 2000 * pieces.doc_tokens[0]
    assert pool_sizes.max() < 0.1 * pool_sizes.sum()


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def build_single_sequence(doc_count):
        docs_df = documents(spark, [(n, None) for n in range(doc_count)])
        [sequence] = build_sequences(
            pack(docs_df, get_tokenizer_path(queries.VOCABULARY), 2), 300
        ).collect()
        return np.frombuffer(sequence.ids, "<u4").tolist(), sequence.lengths

    assert build_single_sequence(3) == ([2] * 3 + [300] * 4093, [1] * 3)
    assert build_single_sequence(4) == ([2] * 4, [1] * 4)


def test_empty_input_returns_no_pieces(spark):
    assert pack(
        documents(spark, []), get_tokenizer_path(queries.VOCABULARY), 2
    ).isEmpty()


def test_sample_data_needs_little_padding_and_few_splits(spark, sample):
    pieces = queries.packed_pieces(spark, sample).toPandas()
    token_counts = pieces.groupby("doc_id").doc_tokens.first()
    assert (pieces.groupby("doc_id").length.sum() == token_counts).all()
    assert pieces.length.sum() / (4096 * pieces.sequence_id.nunique()) > 0.99
    assert len(pieces) < 1.1 * np.ceil(token_counts / 4096).sum()
