"""End-to-end tests for the corpus pipeline. All documents and the email address are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sellerhouse.llm.encoding import get_tokenizer_path
from sellerhouse.llm.queries import VOCABULARY
from sellerhouse.sources.parquet import pin, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import index_by_key


def test_applies_each_stage_and_leaves_clean_documents_unchanged(spark, tmp_path):
    question = " ".join(f"question{n}" for n in range(20))
    clean = {n: generate_text(200, n) for n in range(100)}
    short_id, duplicate_id, near_duplicate_id, contaminated_id, pii_id = range(200, 205)
    low_quality = {
        n: generate_text(200, n).replace(" ", " | ") for n in range(300, 310)
    }
    texts = clean | low_quality
    texts |= {
        short_id: "too short",
        duplicate_id: clean[1],
        near_duplicate_id: f"{clean[2]} and more",
    }
    texts |= {
        contaminated_id: f"{generate_text(99, 500)} {question}",
        pii_id: f"{generate_text(99, 501)} jo@example.org",
    }
    source = write_corpus(
        tmp_path,
        documents=[(n, text, "en", "web", len(text)) for n, text in texts.items()],
        labels=[(n, 1, 0) for n in range(50)] + [(300, 0, 0), (301, None, None)],
        benchmark=[(1, question)],
    )

    pieces = (
        corpus_pipeline.run(spark, source, f"{tmp_path}/out").orderBy("start").collect()
    )

    remaining_ids = set(texts)
    dropped_by_stage = [
        {short_id, *low_quality},
        {duplicate_id, near_duplicate_id},
        {contaminated_id},
        set(),
    ]
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=False
    ):
        stage_df = read_table(spark, f"{tmp_path}/out", name)
        remaining_ids = remaining_ids - dropped_ids
        assert stage_df.dtypes == read_table(spark, source, "documents").dtypes
        assert set(rows_by_id := index_by_key(stage_df, "doc_id")) == remaining_ids
    expected_texts = clean | {pii_id: f"{generate_text(99, 501)} [EMAIL]"}
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY))
    for doc_id, text in expected_texts.items():
        assert rows_by_id[doc_id][1:] == (text, "en", "web", len(text))
        ids = np.frombuffer(
            b"".join(p.ids for p in pieces if p.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [*tokenizer.encode(text).ids, 2]


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    source, docs_df = write_corpus(tmp_path), documents(spark, EDGE_CASE_ROWS)
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == documents(spark, []).columns
        docs_df = pin(stage(spark, docs_df, source))
    assert {row.doc_id for row in docs_df.collect()} == {
        4,
        11,
        13,
        -(2**63),
        2**63 - 1,
        None,
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
