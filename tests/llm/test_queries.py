"""Tests that every query handles empty tables and nulls in any combination of columns."""

from itertools import product

import pytest

from sellerhouse.llm import queries
from tests.llm.corpus import generate_text, write_corpus

DOCUMENT_QUERIES = [
    queries.stored_token_ids,
    queries.personal_data,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.near_duplicate_classes,
    queries.toxicity_scores,
    queries.perplexity_verdicts,
]
IDS = range(12)


def with_nulls(rows):
    """Return the rows plus two copies of the first row for each combination of null fields."""
    return rows + 2 * list(product(*((value, None) for value in rows[0])))


PAGES = with_nulls(
    [(n, f"https://example.org/{n}", f"<p>{generate_text(60, n)}</p>") for n in IDS]
)


@pytest.fixture(scope="module")
def gappy(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("gappy"),
        documents=with_nulls(
            [(n, generate_text(80, n), "en", "web", 560) for n in IDS]
        ),
        labels=with_nulls([(n, int(n < 9), int(n % 4 == 0)) for n in IDS]),
        benchmark=with_nulls([(1, generate_text(20, 3))]),
        pages=PAGES,
    )


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_nulls_do_not_drop_documents(spark, gappy, query):
    assert {row.doc_id for row in query(spark, gappy).collect()} - {None} == set(IDS)


def test_nulls_do_not_drop_pages(spark, gappy):
    texts = [row.text for row in queries.page_articles(spark, gappy).collect()]
    assert sorted(texts) == sorted((html or "")[3:-4] for _, _, html in PAGES)


@pytest.mark.parametrize("query", [*DOCUMENT_QUERIES, queries.page_articles])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
