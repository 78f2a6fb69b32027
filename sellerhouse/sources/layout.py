"""Sorted, shuffled and bucketed file layouts, and their data-skipping metrics for range queries."""

from collections.abc import Iterable, Mapping
from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from sellerhouse.functions.measures import money_sum, coalesce_zero, sum_where
from sellerhouse.operators.rows import union_with_label
from sellerhouse.sources.files import ensure_folder, input_bytes

BUCKET_BYTES = 128 * 1024 * 1024
MIN_BUCKETS = 8
# The largest power of two within Spark's bucket limit.
MAX_BUCKETS = 65_536
# Row limit per bucket, since a bucketed join processes each bucket in a single task.
MAX_BUCKET_ROWS = 50_000_000


def sort_for_write(
    rows: DataFrame, *order: Column | str, files: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so that output files are globally ordered and evenly sized.

    Ties are broken by row hash and then by source partition ID, so that a skewed value, or even a
    large group of duplicate rows, can span many files. Unlike a random salt, both are deterministic
    across task retries. If ``files`` is omitted, Spark picks the partition count by data size.
    """
    range_keys = [*order, xxhash64(*rows.columns), spark_partition_id()]
    partitioned_df = (
        rows.repartitionByRange(files, *range_keys)
        if files
        else rows.repartitionByRange(*range_keys)
    )
    return partitioned_df.sortWithinPartitions(*order)


def shuffled(rows: DataFrame, seed: int = 0, files: int | None = None) -> DataFrame:
    """Sort rows for writing in a pseudorandom order determined only by the seed and row values."""
    return sort_for_write(rows, xxhash64(lit(seed), *rows.columns), files=files)


def repartition_for_buckets(
    rows: DataFrame, key: str, sort_key: str, buckets: int
) -> DataFrame:
    """Repartition and sort rows for writing to a table bucketed by ``key``.

    A skewed bucket is written by multiple tasks, as files covering separate ranges of the sort
    key, while small buckets share a task.
    """
    return sort_for_write(rows, _bucket_id(key, buckets), sort_key)


def estimate_num_buckets(tables: Iterable[DataFrame]) -> int:
    """Return a power-of-two bucket count for the largest input, targeting ``BUCKET_BYTES`` each."""
    required_buckets = max(map(input_bytes, tables), default=0) // BUCKET_BYTES
    return min(max(1 << required_buckets.bit_length(), MIN_BUCKETS), MAX_BUCKETS)


def has_even_buckets(rows: DataFrame, key: str, buckets: int) -> bool:
    """Return whether buckets are small and balanced enough for one task each.

    No bucket may exceed ``MAX_BUCKET_ROWS`` or twice the average size. The average assumes at least
    ``MIN_BUCKETS``, since very few buckets give each task too much of the table even without skew.
    """
    bucket_counts_df = rows.groupBy(_bucket_id(key, buckets)).count()
    max_rows, total_rows = bucket_counts_df.agg(F.max("count"), F.sum("count")).first()
    return not total_rows or max_rows <= min(
        2 * total_rows / max(buckets, MIN_BUCKETS), MAX_BUCKET_ROWS
    )


def save_lookup(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Save aggregated rows as a bucketed table, so joins on ``key`` shuffle only the other side."""
    spark = rows.sparkSession
    buckets = estimate_num_buckets([rows])
    location = ensure_folder(spark, path)
    name = f"lookup_{sha256(location.encode()).hexdigest()[:16]}"
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(name, "parquet", "overwrite", path=location)
    return spark.table(name)


def save_catalog_table(rows: DataFrame, name: str, path: str) -> DataFrame:
    """Save rows as a catalog table at ``path``, overwriting any existing table with that name."""
    location = ensure_folder(rows.sparkSession, path)
    rows.write.format("parquet").mode("overwrite").option("path", location).saveAsTable(
        name
    )
    return rows.sparkSession.table(name)


def compare_layouts(
    layouts: Mapping[str, DataFrame], first: date, last: date
) -> DataFrame:
    """Return scan metrics for a purchase date range query on each layout of the line fact table.

    A file can be skipped when its min/max dates do not overlap the query range.
    """
    return union_with_label(
        {name: _measure_range_scan(df, first, last) for name, df in layouts.items()},
        "layout",
    )


def _bucket_id(key: str, buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row."""
    return pmod(F.hash(key), buckets)


def _measure_range_scan(lines_df: DataFrame, first: date, last: date) -> DataFrame:
    purchase_date = col("purchase_date")
    in_range = purchase_date.between(first, last)
    file_stats_df = lines_df.groupBy(col("_metadata.file_path")).agg(
        count("*").alias("rows"),
        count_if(in_range).alias("matching"),
        F.sum(when(in_range, col("item_total"))).alias("revenue"),
        ((F.min(purchase_date) <= last) & (F.max(purchase_date) >= first)).alias(
            "overlaps"
        ),
    )
    return file_stats_df.agg(
        coalesce_zero(F.sum("rows")).alias("total_rows"),
        coalesce_zero(F.sum("matching")).alias("matching_rows"),
        money_sum("revenue").alias("revenue"),
        count("*").alias("file_count"),
        count_if("overlaps").alias("files_overlapping"),
        sum_where(col("overlaps"), "rows").alias("rows_scanned"),
    ).withColumn("skippable_pct", 100 * (1 - try_divide("rows_scanned", "total_rows")))
