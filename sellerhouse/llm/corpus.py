"""Corpus table schemas and helpers for reading and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    crc32,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from sellerhouse.llm.scratch import materialize
from sellerhouse.operators.joins import replicated, spread_join
from sellerhouse.sources.parquet import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS``, including any extra columns."""
    return spark.read.parquet(table_path(folder, name))


def join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join each document's ``doc_id`` and ``text`` with its distinct ``labels`` rows.

    Small label tables are broadcast to avoid shuffling the text.
    """
    return spread_join(
        documents.select("doc_id", "text"), replicated(labels.distinct()), "doc_id"
    )


def get_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled as high quality."""
    return join_labels(documents, labels.where(col("quality") == 1).select("doc_id"))


def row_bytes() -> Column:
    """Return the size of ``text`` in bytes, plus one byte of row overhead."""
    return coalesce(octet_length("text"), lit(0)) + 1


def sum_text_bytes(documents: DataFrame) -> int:
    """Return the sum of ``row_bytes`` over all documents."""
    return documents.agg(F.sum(row_bytes())).first()[0] or 0


def salt_duplicate_rows(documents: DataFrame, limit_bytes: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` with a ``copy`` salt to spread duplicates across partitions.

    Duplicate rows that together exceed ``limit_bytes`` are counted, then regenerated in parallel
    as copies 0, 1, ... Every other row is copy 0. Unlike a random salt, the values are
    deterministic across task retries and independent of input partitioning.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    keyed = texts.select("*", lit(0).cast("bigint").alias("copy"), identity())
    # Checking the ids usually rules out duplicates without scanning the text column.
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return keyed.drop("identity")
    key_sizes = keyed.groupBy("identity").agg(
        count("*").alias("n"), F.sum(row_bytes()).alias("all")
    )
    hot_keys = materialize(
        key_sizes.where((col("n") > 1) & (col("all") > limit_bytes)).select("identity")
    )
    if hot_keys.isEmpty():
        return keyed.drop("identity")

    hot_keys = replicated(hot_keys)
    duplicate_counts = (
        spread_join(keyed, hot_keys, "identity", "left_semi")
        .groupBy("doc_id", "text")
        .count()
    )
    step = ceil(limit_bytes / row_bytes())
    max_salt = col("count") - 1
    salt_ranges = duplicate_counts.withColumn(
        "first", explode(sequence(lit(0), max_salt, step))
    )
    salts = sequence("first", least(col("first") + step - 1, max_salt))
    # An explicit partition count stops AQE from coalescing ranges that are small until exploded.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = salt_ranges.repartition(num_partitions, "doc_id", "first").select(
        "doc_id", "text", explode(salts)
    )
    return (
        spread_join(keyed, hot_keys, "identity", "left_anti")
        .drop("identity")
        .union(salted)
    )


def is_held_out() -> Column:
    """Return a predicate for the third of all ids held out for classifier evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def identity() -> Column:
    """Return a composite key of id and text hash that also handles null or reused ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose ``identity`` is not in ``exclusions``, preserving all columns.

    Small exclusion sets are broadcast to avoid shuffling the text.
    """
    wrapped = documents.select(identity(), struct("*").alias("row"))
    excluded_keys = replicated(materialize(exclusions.select("identity").distinct()))
    return spread_join(wrapped, excluded_keys, "identity", "left_anti").select("row.*")
