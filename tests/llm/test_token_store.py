"""Tests for tokenization, Elias-Fano encoding and token store round trips."""

import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from sellerhouse.llm import elias_fano, encoding, queries
from sellerhouse.llm.encoding import Encoder, get_tokenizer_path
from sellerhouse.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows


def place(row):
    text = (row[1] or "").encode()
    return row[0] is not None, row[0], zlib.crc32(text), text


def expected_store(rows, vocabulary, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    start = 0
    for doc_id, text in sorted(rows, key=place):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@pytest.mark.parametrize("vocabulary", [queries.VOCABULARY, "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 300)
    path = get_tokenizer_path(vocabulary)
    rng = np.random.default_rng(1)
    fragments = [
        *" \t\n'sA.,)éÉß1Σe\N{COMBINING ACUTE ACCENT}\xa0\x1f ",
        "<|endoftext|>",
    ]
    fragments += ["<|ENDOFTEXT|>", "Word", " "]
    random_texts = ["".join(rng.choice(fragments, 30)) for _ in range(500)]
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for texts in (EDGE_CASE_TEXTS, random_texts, EDGE_CASE_TEXTS):
        ids, offsets = encoder.documents(pa.array(["skipped", *texts])[1:], 7)
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=20),
    st.data(),
)
def test_elias_fano_selects_any_offset_range(gaps, data):
    offsets = list(accumulate(gaps * data.draw(st.integers(1, 30))))
    first = data.draw(st.integers(0, len(offsets) - 1))
    last = data.draw(st.integers(first, len(offsets) - 1))
    selected = elias_fano.select(elias_fano.encode(offsets), first, last)
    assert selected.tolist() == offsets[first : last + 1]


def test_elias_fano_size_is_within_one_bit_per_offset_of_lower_bound():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2400, 10_000))
    min_bits_per_offset = math.log2(math.e * offsets[-1] / len(offsets))
    assert 8 * len(elias_fano.encode(offsets)) / len(offsets) < min_bits_per_offset + 1


def test_elias_fano_rejects_decreasing_offsets_and_out_of_range_ranks():
    with pytest.raises(ValueError):
        elias_fano.encode([3, 2])
    with pytest.raises(IndexError):
        elias_fano.select(elias_fano.encode([2, 3]), 1, 2)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_in_sorted_order(spark, tmp_path, end_id):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n % 90, n)) for n in range(100, 500))]
    tokenizer_path = get_tokenizer_path(queries.VOCABULARY)
    store_dir = str(tmp_path)
    write_token_store(
        documents(spark, rows), store_dir, tokenizer_path, end_id, block_tokens=2000
    )
    expected = list(expected_store(rows, queries.VOCABULARY, end_id))
    assert_rows(read_token_store(spark, store_dir), expected)
    doc_ids = {0, 4, 333, 99}
    assert_rows(
        read_token_store(spark, store_dir, doc_ids),
        [r for r in expected if r[0] in doc_ids],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("texts", [1, 600])
def test_skewed_doc_id_is_split_across_partitions(spark, tmp_path, texts):
    rows = [(7, generate_text(40, n % texts)) for n in range(600)] + [
        (n, generate_text(40, n)) for n in range(200)
    ]
    tokenizer_path = get_tokenizer_path(queries.VOCABULARY)
    store_dir = str(tmp_path)
    write_token_store(
        documents(spark, rows), store_dir, tokenizer_path, 1, block_tokens=2000
    )
    assert_rows(
        read_token_store(spark, store_dir), expected_store(rows, queries.VOCABULARY, 1)
    )
    partition_sizes = np.bincount(
        *zip(
            *read_stored_rows(store_dir, "blocks", "part", "block_tokens"), strict=True
        )
    )
    assert partition_sizes.max() < 0.2 * partition_sizes.sum()


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(queries.VOCABULARY),
        1,
    )
    write_token_store(*args)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)


def test_sample_data_matches_reference_tokenizer(spark, sample):
    expected = expected_store(
        read_stored_rows(sample, "documents", "doc_id", "text"), queries.VOCABULARY, 1
    )
    digests = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert_rows(queries.stored_token_ids(spark, sample), digests)
