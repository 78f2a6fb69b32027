"""Tests for word hashing, the Bloom filter, array expressions and model-fitting helpers."""

import os
import re
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, rpad, transform, xxhash64

from sellerhouse.llm.bloom import broadcast_bloom_filter, may_contain
from sellerhouse.llm.corpus import salt_duplicate_rows
from sellerhouse.llm.expressions import prefix_scan
from sellerhouse.llm.fitting import (
    estimate_labeler_accuracies,
    fit_logistic_regression,
    sigmoid,
)
from sellerhouse.llm.tasks import map_chunks, split_by_size
from sellerhouse.llm.words import CASEFOLD_BYTE_TABLE, VERBATIM_BYTE_TABLE, WordBatch
from tests.llm.corpus import documents
from tests.support import assert_rows

TEXTS = st.lists(
    st.none() | st.text("aAbé1 .\n\N{GRINNING FACE}", max_size=40), max_size=6
)


@given(TEXTS, st.booleans())
def test_word_batch_tokenizes_and_hashes_whole_words(texts, casefold):
    encoded = [(text or "").encode() for text in texts]
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", t.lower()) if casefold else t.split()
        for t in encoded
    ]
    all_words = [word for text in expected for word in text]
    batch = WordBatch(
        pa.array(["skipped", *texts], pa.string())[1:],
        CASEFOLD_BYTE_TABLE if casefold else VERBATIM_BYTE_TABLE,
    )
    assert batch.counts.tolist() == [len(text) for text in expected]
    assert batch.spell(np.arange(len(all_words))).to_pylist() == all_words
    hashes = batch.hashes.tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_split_by_size_covers_all_items_and_exceeds_limit_by_at_most_one_item():
    assert list(split_by_size(np.array([4, 4, 4, 30, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(split_by_size(np.array([], int), 10)) == []


@pytest.mark.parametrize("stated_count", [0, 50_000])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(spark, stated_count):
    keys_df = spark.range(100_000).select("id", xxhash64("id").alias("key"))
    bloom_filter = broadcast_bloom_filter(
        keys_df.where("id < 50000"), "key", stated_count
    ).value
    matches = may_contain(
        bloom_filter, keys_df.orderBy("id").toArrow()["key"].to_numpy()
    )
    assert matches[:50_000].all()
    assert matches[50_000:].mean() < (0.005 if stated_count else 0.1)


def test_prefix_scan_handles_varying_array_lengths(spark):
    array_col = transform(
        array_repeat(lit(0), col("id").cast("int")), lambda _, i: i * 7 % 5
    )
    result_df = spark.range(20).select(
        array_col, prefix_scan(array_col, lambda a, b: a + b)
    )
    assert all(list(accumulate(values)) == sums for values, sums in result_df.collect())


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.5, 1, -1)
    votes = true_labels * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_labeler_accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_logistic_regression_fits_data_and_falls_back_to_prior():
    features = np.column_stack([np.ones(9), np.linspace(-2, 2, 9)])
    prior = np.array([9.0, -9.0])
    targets = sigmoid(features @ [0.5, 2.0])
    coefficients = fit_logistic_regression(
        features, targets, np.full(9, 1e7), prior, 1.0
    )
    assert coefficients == pytest.approx([0.5, 2.0], abs=1e-3)
    assert fit_logistic_regression(
        features[:0], targets[:0], targets[:0], prior, 1.0
    ).tolist() == [9, -9]


def test_salts_only_duplicate_groups_over_size_limit(spark):
    hot_row_counts = {(1, "some text"): 55, (None, None): 101, (2, "x" * 500): 2}
    other_rows = [
        (1, "another text"),
        (3, "twice"),
        (3, "twice"),
        (4, "y" * 500),
        (None, ""),
    ]
    rows = other_rows + [
        row for row, count in hot_row_counts.items() for _ in range(count)
    ]
    salted_rows = [
        (*row, salt) for row, count in hot_row_counts.items() for salt in range(count)
    ]
    expected = salted_rows + [(*row, 0) for row in other_rows]
    assert_rows(salt_duplicate_rows(documents(spark, rows), limit_bytes=100), expected)


def test_map_chunks_limits_batch_size_for_long_texts(spark):
    texts_df = spark.range(0, 300, 1, 1).select(rpad("id", 100_000, "x").alias("text"))
    sizes_df = map_chunks(
        texts_df, lambda batch: {"n": [len(batch)]}, "n bigint", sized_by=None
    )
    total_rows, max_batch_rows = sizes_df.agg(F.sum("n"), F.max("n")).first()
    assert total_rows == 300
    assert max_batch_rows * 100_000 < 8 << 20


def test_worker_releases_memory_after_task(spark):
    def get_rss_mb(pid):
        status = Path(f"/proc/{pid}/status").read_text()
        return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) >> 10

    def allocate_memory(batch):
        rss_before = get_rss_mb("self")
        arrays = [pa.repeat(i, 1 << 17) for i in range(200)]
        return {"process": [os.getpid()], "before": [rss_before], "used": [len(arrays)]}

    schema = "process int, before int, used int"
    (task,) = map_chunks(
        spark.range(0, 1, 1, 1), allocate_memory, schema, sized_by=None
    ).collect()
    assert get_rss_mb(task.process) - task.before < task.used / 2
