"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing
``labels`` and ``benchmark``. All stages except the last preserve the input columns. Texts are never
truncated, extra columns may have any name, and empty input produces empty output.

    python corpus_pipeline.py SOURCE_FOLDER TARGET_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from sellerhouse.llm.corpus import read_corpus, get_trusted_documents
from sellerhouse.llm.decontamination import drop_contaminated
from sellerhouse.llm.encoding import get_tokenizer_path
from sellerhouse.llm.near_duplicates import drop_near_duplicates
from sellerhouse.llm.packing import pack
from sellerhouse.llm.pii import fit_span_classifier, redact
from sellerhouse.llm.quality_rules import drop_rejected, fit_likelihood_ratio
from sellerhouse.llm.queries import PACKING_END_ID, VOCABULARY
from sellerhouse.session import build_session, new_scratch_path
from sellerhouse.sources.parquet import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled as high quality.

    Null and empty texts count as short. Duplicate rows are kept or dropped together, and a score
    equal to the threshold passes. Without labels, only the length and repetition filters apply.
    """
    trusted_docs = get_trusted_documents(docs, read_corpus(spark, sf_dir, "labels"))
    return drop_rejected(docs, fit_likelihood_ratio(docs, trusted_docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Texts without words, including nulls, count as duplicates of each other. One row is kept among
    rows with the same id, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Shorter items must match in full. Null and empty texts are kept, and duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags, and recompute ``n_chars`` if the column exists.

    No rows are dropped. Null texts and texts without PII are unchanged.
    """
    redacted = redact(docs, fit_span_classifier(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with their token ids and sequence positions.

    A null or empty text encodes to just the end token. Duplicate rows and rows with a null id are
    packed like any other row.
    """
    chunks = pack(docs, get_tokenizer_path(VOCABULARY), PACKING_END_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written under ``output_dir`` and reread."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.source, arguments.target)
