"""Tests for Kneser-Ney scoring and the perplexity and toxicity classifiers.

Scores are checked against a recursive reference model, and classifiers against held-out labels.
"""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerhouse.llm import ngram_counts, ngram_scoring, queries
from sellerhouse.llm.kneser_ney import FALLBACK_DISCOUNTS, compute_modified_discounts
from sellerhouse.llm.perplexity import fit_language_model, score_by_perplexity
from sellerhouse.llm.toxicity import fit_toxicity
from tests.brute_force import area_under_roc
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_stored_rows
from tests.support import assert_rows, index_by_key, frame

TRUSTED_DOCUMENTS = [
    *enumerate(
        [
            None,
            "",
            *(generate_text(150, seed) for seed in range(60)),
            generate_text(150, 0),
        ]
    )
]


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney reference model with singleton n-grams pruned."""

    def __init__(self, texts, order):
        self.order = order
        grams = [gram for text in texts for gram in self.grams(text)]
        self.occurrences = Counter(
            gram[start:] for gram in grams for start in range(order)
        )
        counts = Counter(grams) + Counter(
            gram[1:] for gram in self.occurrences if len(gram) > 1
        )
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for gram, count in counts.items():
            self.followers[gram[:-1]][gram[-1]] = count
            counts_of_counts[len(gram)][count] += 1
        self.discounts = {
            length: compute_modified_discounts(histogram)
            for length, histogram in counts_of_counts.items()
        }

    def grams(self, text):
        words = ["<s>"] * (self.order - 1) + (text or "").split() + ["</s>"]
        return [
            tuple(words[i : i + self.order]) for i in range(len(words) - self.order + 1)
        ]

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.followers[()]) + 1)
        next_word_counts = self.followers[gram[:-1]]
        total = sum(next_word_counts.values())
        discounts = self.discounts[len(gram)]
        discounted_probs = {
            word: (count - discounts[min(count, 3) - 1]) / total
            for word, count in next_word_counts.items()
            if self.occurrences[(*gram[:-1], word)] > 1
        }
        return discounted_probs.get(gram[-1], 0) + (
            1 - sum(discounted_probs.values())
        ) * self.probability(gram[1:])


@pytest.fixture(scope="module")
def model(spark):
    """Fit a language model in two waves of four shards."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_counts, "SHARD_BYTES", 10_000)
        language_model = fit_language_model(
            documents(spark, TRUSTED_DOCUMENTS), waves=2
        )
    assert language_model.shards == 4
    return language_model


def create_labeled_df(spark, texts_and_labels):
    rows = [(n, *pair) for n, pair in enumerate(texts_and_labels)]
    return frame(spark, "doc_id bigint, text string, toxic int", rows)


def generate_text_with_expressions(seed, *expressions):
    """Generate text with expressions inserted at random. The toxic ones are made-up placeholders."""
    words = generate_text(120, seed).split()
    rng = random.Random(seed)
    for expression in expressions:
        words.insert(rng.randrange(len(words)), expression)
    return " ".join(words)


def test_computes_discounts_from_counts_of_counts():
    discounts = compute_modified_discounts(Counter({1: 60, 2: 20, 3: 10, 4: 6}))
    assert discounts == pytest.approx((0.6, 1.1, 1.56))
    assert compute_modified_discounts(Counter({1: 5})) == FALLBACK_DISCOUNTS


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey(
        [generate_text(300, 1), generate_text(300, 1), generate_text(200, 2)], 3
    )
    context = tuple(generate_text(300, 1).split()[:2])
    words = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability((*context, word)) for word in words
    ) == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("order", "slots"), [(2, 1 << 16), (3, 1), (3, 500), (4, 500)])
def test_scores_match_reference_regardless_of_partitioning(
    spark, model, monkeypatch, order, slots
):
    monkeypatch.setattr(ngram_scoring, "CELL_QUESTIONS", 10)
    monkeypatch.setattr(ngram_scoring, "PROBED_SHARE", 1.0)
    if order != model.tokens.order:
        model = fit_language_model(documents(spark, TRUSTED_DOCUMENTS), order, waves=1)
    reference = ReferenceKneserNey([text for _, text in TRUSTED_DOCUMENTS], order)
    rows = list(
        enumerate(
            [
                None,
                "never seen",
                generate_text(150, 0),
                generate_text(40, 1),
                generate_text(80, 99),
            ]
        )
    )
    expected = [
        (n, len(grams), sum(math.log(reference.probability(gram)) for gram in grams))
        for n, text in rows
        for grams in [reference.grams(text)]
    ]
    assert_rows(model.score(documents(spark, rows), 2, slots), expected, tolerance=1e-6)


@pytest.mark.parametrize("distinct_ids", [9000, 1])
def test_duplicate_documents_do_not_cause_shard_skew(
    spark, model, monkeypatch, distinct_ids
):
    text = " ".join(generate_text(1, 0).split() * 20)
    [baseline] = model.score(documents(spark, [(0, text)]), 1).collect()
    shard_sizes = []
    original_map_groups = ngram_scoring.map_groups

    def spy_map_groups(df, *args):
        lookups_by_shard = df.where("table = 'questions'").groupBy("shard")
        shard_sizes.extend(
            size
            for _, size in lookups_by_shard.agg(F.sum(F.length("records"))).collect()
        )
        return original_map_groups(df, *args)

    monkeypatch.setattr(ngram_scoring, "map_groups", spy_map_groups)
    monkeypatch.setattr(ngram_scoring, "CELL_QUESTIONS", 5000)
    duplicates_df = documents(spark, [(n % distinct_ids, text) for n in range(9000)])
    rows_per_id = 9000 // distinct_ids
    expected = [
        (n, rows_per_id * baseline.n_tokens, rows_per_id * baseline.nats)
        for n in range(distinct_ids)
    ]
    assert_rows(model.score(duplicates_df, 1, slots=1), expected)
    assert max(shard_sizes) < sum(shard_sizes) / 15


def test_applies_quantile_threshold_per_language(spark, model):
    non_english_rows = [
        (n, generate_text(100, n).replace("ba", "zu"), "xx") for n in range(100, 120)
    ]
    rows = [
        *((n, generate_text(100, n), "en") for n in range(200, 230)),
        *non_english_rows,
        (1, " ", "en"),
    ]
    rows += [(n, "all the same", None) for n in range(300, 305)]
    input_df = frame(spark, "doc_id bigint, text string, lang string", rows)
    scored_df = score_by_perplexity(input_df, model, 0.8, waves=1)
    retained_counts_df = scored_df.where("kept").groupBy("lang").count()
    assert dict(retained_counts_df.collect()) == {"en": 24, "xx": 16, None: 5}
    english_perplexities = sorted(
        row.perplexity for row in scored_df.collect() if row.doc_id >= 200 and row.lang
    )
    assert index_by_key(scored_df, "doc_id")[1][2:] == (
        0,
        None,
        english_perplexities[23],
        False,
    )


def test_perplexity_handles_edge_cases_and_empty_inputs(spark, model):
    input_df = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    results = index_by_key(score_by_perplexity(input_df, model, waves=1), "doc_id")
    assert set(results) == {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    assert (results[3].n_words, results[13].n_words) == (2, 30_000)
    assert results[11].perplexity == results[12].perplexity < results[9].perplexity
    assert score_by_perplexity(empty_df, model, waves=1).isEmpty()
    untrained_scores_df = score_by_perplexity(
        input_df, fit_language_model(empty_df, waves=1), waves=1
    )
    assert all(row.kept == (row.n_words > 0) for row in untrained_scores_df.collect())


def test_perplexity_filter_predicts_held_out_quality_labels(spark, sample):
    results = index_by_key(
        queries.perplexity_verdicts(spark, sample).where("held_out"), "doc_id"
    )
    retained_by_quality = defaultdict(list)
    for doc_id, quality in read_stored_rows(sample, "labels", "doc_id", "quality"):
        retained_by_quality[quality] += (
            [results[doc_id].kept] if doc_id in results else []
        )
    assert np.mean(retained_by_quality[1]) > 0.97
    assert np.mean(retained_by_quality[0]) < 0.35


def test_toxicity_model_learns_words_and_phrases_without_overfitting_duplicates(spark):
    # Both words of the toxic phrase are equally common in non-toxic texts, but not as a bigram.
    training_rows = [
        (generate_text_with_expressions(n, "go", "boil", "go", "boil"), 0)
        for n in range(400)
    ]
    training_rows += [
        (generate_text_with_expressions(n, "grolk", "Grolk!", "go", "boil"), 1)
        for n in range(400, 440)
    ]
    training_rows += [
        (generate_text_with_expressions(n, "go boil", "go boil"), 1)
        for n in range(440, 480)
    ]
    training_rows += [("grolk says the weekly newsletter", 1)] * 50 + [
        (None, 0),
        ("newsletter", None),
    ]
    labels_by_text = {
        generate_text_with_expressions(900, "GROLK", "grolk"): True,
        generate_text_with_expressions(901, "go boil", "go boil", "go boil"): True,
        generate_text_with_expressions(902, "boil", "go", "boil", "go"): False,
        generate_text_with_expressions(903, *["the weekly newsletter"] * 3): False,
    }
    rows = [*EDGE_CASE_ROWS, *enumerate(labels_by_text, 100)]
    classifier = fit_toxicity(create_labeled_df(spark, training_rows), waves=1)
    scores = dict(
        classifier.score(documents(spark, rows), waves=1)["doc_id", "score"].collect()
    )
    expected = {doc_id: labels_by_text.get(text, False) for doc_id, text in rows}
    assert {doc_id: score >= 0.7 for doc_id, score in scores.items()} == expected
    assert classifier.score(documents(spark, []), waves=1).isEmpty()


@pytest.mark.parametrize("labels", [[], [0] * 5, [1] * 5])
def test_toxicity_scores_are_constant_without_both_classes(spark, labels):
    training_df = create_labeled_df(
        spark, [(generate_text(200, n), label) for n, label in enumerate(labels)]
    )
    scored_df = fit_toxicity(training_df, order=2, waves=1).score(
        documents(spark, EDGE_CASE_ROWS), waves=1
    )
    min_score, max_score = scored_df.agg(F.min("score"), F.max("score")).first()
    assert 0 < min_score == pytest.approx(max_score)
    assert (max_score > 0.5) == any(labels)


def test_toxicity_model_predicts_held_out_labels(spark, sample):
    results = index_by_key(queries.toxicity_scores(spark, sample), "doc_id")
    labels = read_stored_rows(sample, "labels", "doc_id", "toxic")
    held_out = [
        (toxic, results[doc_id]) for doc_id, toxic in labels if results[doc_id].held_out
    ]
    assert len(results) == len(read_stored_rows(sample, "documents", "doc_id"))
    assert area_under_roc((bool(toxic), row.score) for toxic, row in held_out) > 0.85
    assert np.mean([toxic == row.predicted for toxic, row in held_out]) > 0.94
