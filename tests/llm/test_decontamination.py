"""Tests that winnowing-based decontamination matches a brute-force comparison of all windows."""

import random
import re

import duckdb
import pytest

from sellerhouse.definitions import load_definition
from sellerhouse.llm import decontamination, queries
from sellerhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, get_final_plan, frame

pytestmark = pytest.mark.usefixtures("as_if_large")


def benchmark(spark, items):
    return frame(spark, "item_id bigint, text string", items)


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def find_overlaps_brute_force(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), sorted(matched_positions)


def assert_matches_brute_force(spark, rows, items, window=10, gram=7):
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window, gram
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            row.item_ids,
            [position for span in row.spans for position in range(*span)],
        )
        for row in result_df.collect()
    ]
    assert_rows(actual, find_overlaps_brute_force(rows, items, window))


@pytest.mark.parametrize(("window", "gram"), [(10, 7), (10, 2), (6, 6)])
def test_handles_ties_and_near_matches_in_two_word_vocabulary(spark, window, gram):
    rng = random.Random(gram)

    def generate_rows(count, min_words, max_words):
        return [
            (n, " ".join(rng.choices("aB", k=rng.randint(min_words, max_words))))
            for n in range(count)
        ]

    assert_matches_brute_force(
        spark, generate_rows(150, 0, 60), generate_rows(12, 7, 16), window, gram
    )


def test_handles_edge_case_documents_and_items(spark):
    passage = (
        " ".join(EDGE_CASE_TEXTS[-1].split()[20_000:20_015]).upper().replace("Ö", "ö")
    )
    items = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (3, "one"),
        (100, passage),
        (None, generate_text(90, 6)),
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, items)


@pytest.mark.parametrize("stock_words", [9, 14])
def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch, stock_words):
    row_counts = []
    original_join = decontamination.spread_join

    def spy_spread_join(*args):
        row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(decontamination, "spread_join", spy_spread_join)
    phrase = " ".join(f"stock{n}" for n in range(stock_words))
    rows, items = (
        [(n, f"{prefix}{n} {phrase} {prefix}{n}") for n in range(300)]
        for prefix in "di"
    )
    assert_matches_brute_force(spark, rows, items)
    assert max(row_counts) < len(rows) * len(items) / 10


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, [])
    assert_matches_brute_force(spark, [], [(1, generate_text(20, 1))])


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    item_words = [f"word{n}" for n in range(30)]
    below_threshold, at_threshold = (
        f"{generate_text(40, n)} {', '.join(item_words[5 : 5 + n])} {generate_text(9, n)}"
        for n in (9, 10)
    )
    clean_rows = [(1, below_threshold), (2, None), (2, None), (None, below_threshold)]
    input_df = documents(spark, [*clean_rows, (1, at_threshold), (None, at_threshold)])
    result_df = drop_contaminated(
        input_df, benchmark(spark, [(1, " ".join(item_words))])
    )
    assert result_df.columns == input_df.columns
    assert_rows(result_df, documents(spark, clean_rows))


def test_benchmark_overlap_matches_sql_definition_on_sample(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = connection.execute(load_definition("benchmark_overlap")).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, sample), expected)


def test_dropping_few_documents_does_not_shuffle_text(spark):
    input_df = frame(
        spark,
        "doc_id bigint, text string",
        [(n, generate_text(40, n)) for n in range(5)],
    )
    result_df = drop_contaminated(
        input_df, benchmark(spark, [(1, generate_text(40, 3))])
    )
    assert "Exchange hashpartitioning" not in get_final_plan(result_df)
    assert_rows(result_df, input_df.where("doc_id != 3"))
