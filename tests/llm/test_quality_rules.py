"""Tests for base metrics against brute force, and for the likelihood ratio on held-out labels."""

import math
import random
import re
from collections import Counter
from itertools import zip_longest

import pytest

from sellerhouse.llm import queries
from sellerhouse.llm.corpus import is_held_out, read_corpus, get_trusted_documents
from sellerhouse.llm.quality_rules import (
    assess_quality,
    drop_rejected,
    fit_likelihood_ratio,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, get_final_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 2 * repeated_word_count > len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_edge_case_rows_use_only_base_rules_without_trusted_documents(spark):
    rng = random.Random(1)
    unique_words = [f"w{n}" for n in range(100)]
    texts = ["".join(rng.choices("ab#| \n", k=rng.randint(0, 300))) for _ in range(200)]
    texts += [" ".join(unique_words[:size]) for size in (49, 50)]
    texts += [" ".join(unique_words[:size] + unique_words[:25]) for size in (74, 75)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    docs_df = documents(spark, rows)
    scored_df = assess_quality(docs_df, fit_likelihood_ratio(docs_df, docs_df.limit(0)))
    expected_metrics = [
        (doc_id, *compute_base_metrics(text or "")) for doc_id, text in rows
    ]
    assert_rows(
        scored_df, [(*row[:-1], 0.0, row[-1], not row[-1]) for row in expected_metrics]
    )
    assert [row[-1] for row in expected_metrics[-4:]] == [True, False, True, False]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    rows = [(1, "a b a c"), (2, "a b"), (3, "z z z a")]

    def get_ngrams(text):
        return [*text.split(), *zip_longest(text.split(), text.split()[1:])]

    raw, trusted = (
        Counter(g for _, text in subset for g in get_ngrams(text))
        for subset in (rows, rows[:2])
    )
    log_ratios = {
        g: math.log((trusted[g] + 1) / (raw[g] * trusted.total() / raw.total() + 1))
        for g in raw
    }
    model = fit_likelihood_ratio(
        documents(spark, rows), documents(spark, rows[:2]), smoothing=1
    )
    expected = [
        (n, sum(map(log_ratios.get, get_ngrams(text))) / len(get_ngrams(text)))
        for n, text in rows
    ]
    assert_rows(
        assess_quality(documents(spark, rows), model).select("doc_id", "score"),
        expected,
        1e-3,
    )


def test_drops_low_quality_rows_and_preserves_all_columns(spark):
    clean = [(n, generate_text(200, n)) for n in range(120)]
    # Synthetic low-quality text: ordinary words with symbols appended.
    low_quality = [
        (n, generate_text(200, n).replace(" ", "$$$ ")) for n in range(120, 140)
    ]
    docs_df = documents(spark, clean + low_quality)
    filtered_df = drop_rejected(
        docs_df, fit_likelihood_ratio(docs_df, documents(spark, clean[:60]))
    )
    assert_rows(filtered_df, documents(spark, clean))


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert assess_quality(empty_df, fit_likelihood_ratio(empty_df, empty_df)).isEmpty()


def test_separates_quality_classes_on_held_out_sample_labels(spark, sample):
    docs_df, labels_df = (
        read_corpus(spark, sample, name) for name in ("documents", "labels")
    )
    model = fit_likelihood_ratio(
        docs_df, get_trusted_documents(docs_df, labels_df.where(~is_held_out()))
    )
    scored = (
        assess_quality(docs_df, model)
        .join(labels_df.where(is_held_out()), "doc_id")
        .toPandas()
    )
    retention_rates = scored[~scored.base_failed].groupby("quality").kept.mean()
    assert retention_rates[1] == pytest.approx(1, abs=0.02)
    assert retention_rates[0] < 0.35


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, sample):
    plan = get_final_plan(queries.quality_verdicts(spark, sample))
    assert not re.search("Python|Arrow|Exchange", plan)
