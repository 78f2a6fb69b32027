"""Queries that run each corpus operator with its production settings on a directory of tables.

The operators return texts, spans and ids. These queries reduce large outputs to checksums, so that
two runs over a corpus can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size, transform

from sellerhouse.llm.corpus import (
    is_held_out,
    join_labels,
    read_corpus,
    get_trusted_documents,
)
from sellerhouse.llm.decontamination import find_contamination
from sellerhouse.llm.encoding import get_tokenizer_path
from sellerhouse.llm.main_text import extract_main_text
from sellerhouse.llm.near_duplicates import find_duplicate_clusters
from sellerhouse.llm.packing import pack
from sellerhouse.llm.perplexity import fit_language_model, score_by_perplexity
from sellerhouse.llm.pii import detect_pii, fit_span_classifier
from sellerhouse.llm.pii_patterns import BASE_PATTERNS, KINDS
from sellerhouse.llm.quality_rules import assess_quality, fit_likelihood_ratio
from sellerhouse.llm.token_store import read_token_store, write_token_store
from sellerhouse.llm.toxicity import fit_toxicity
from sellerhouse.session import new_scratch_path

VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_END_ID = 2
TOXICITY_THRESHOLD = 0.7


def stored_token_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a token store and return each document's offset, token count and token id checksum."""
    target = target or new_scratch_path(spark, "token_store")
    documents = read_corpus(spark, source, "documents")
    write_token_store(documents, target, get_tokenizer_path(VOCABULARY), STORE_END_ID)
    tokens_df = read_token_store(spark, target)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Count the PII spans in each document and list them as kind:start:end."""
    documents = read_corpus(spark, source, "documents")
    pii_df = detect_pii(documents, fit_span_classifier(documents))

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return pii_df.select(
        "doc_id",
        *(
            size(format_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(concat_ws(",", *map(format_spans, BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        concat_ws(",", *map(format_spans, KINDS)).alias("spans"),
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into cost-balanced sequences of 4,096 tokens, with one row per segment."""
    documents = read_corpus(spark, source, "documents")
    return pack(documents, get_tokenizer_path(VOCABULARY), PACKING_END_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Assess each document's quality by length, repetition and similarity to trusted text."""
    documents, labels = (
        read_corpus(spark, source, name) for name in ("documents", "labels")
    )
    return assess_quality(
        documents,
        fit_likelihood_ratio(documents, get_trusted_documents(documents, labels)),
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    documents, benchmark = (
        read_corpus(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the first document of each cluster as ``kept``."""
    clusters = find_duplicate_clusters(read_corpus(spark, source, "documents"))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the labels."""
    documents, labels = (
        read_corpus(spark, source, name) for name in ("documents", "labels")
    )
    train_labels = labels.where(~is_held_out()).select("doc_id", "toxic")
    model = fit_toxicity(join_labels(documents, train_labels))
    return model.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "margin",
    )


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_corpus(spark, source, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def perplexity_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Flag the 90% of documents with the lowest perplexity in each language as kept.

    The model is trained on trusted text. As for toxicity, a third of the labels is held out for evaluation.
    """
    documents, labels = (
        read_corpus(spark, source, name) for name in ("documents", "labels")
    )
    model = fit_language_model(
        get_trusted_documents(documents, labels.where(~is_held_out()))
    )
    return score_by_perplexity(documents, model).withColumn("held_out", is_held_out())
