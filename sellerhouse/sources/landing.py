"""Parse the landing table, which holds one CSV file per row with varying layout and quality.

Columns are mapped using each file's own header, and malformed input never fails a job. Files and
records that violate their feed's declared schema are tagged with a reject reason instead.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count_if,
    element_at,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sellerhouse.functions import csv_text
from sellerhouse.schemas import EXTRACT_SCHEMAS

FEEDS = tuple(EXTRACT_SCHEMAS)
HEADER_RECORD_NO = 0


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files at ``<folder>/<feed>/*.csv`` as a landing table."""
    path = col("_metadata.file_path")
    return spark.read.text(f"{folder}/*/*.csv", wholetext=True).select(
        xxhash64(path).alias("file_id"),
        element_at(split(path, "/"), -2).alias("feed"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        col("value").alias("csv_text"),
    )


def parse_files(files_df: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Parse all feeds in one pass into one row per record. Feeds not in ``feeds`` are unknown.

    Record 0 represents the file itself, with a ``reject_reason`` of ``empty``, ``bad_header`` or
    null. Data records are numbered from 1, with a reason of ``bad_header``, ``field_count``,
    ``bad_value`` or null. ``values`` holds the feed's columns as strings in schema order.
    ``record_text`` is populated only for rejected rows.
    """
    required_columns = _case_by_feed(
        {feed: lit(list(EXTRACT_SCHEMAS[feed])) for feed in feeds}
    )
    header = col("header")
    is_valid_header = required_columns.isNotNull() & forall(
        required_columns,
        lambda name: size(F.filter(header, lambda field: field == name)) == 1,
    )
    with_header_df = _with_header(files_df).select(
        "file_id",
        "feed",
        "records",
        array_size(header).alias("width"),
        transform(
            required_columns, lambda name: array_position(header, name) - 1
        ).alias("places"),
        when(header.isNull(), "empty")
        .when(~is_valid_header, "bad_header")
        .alias("fault"),
    )
    max_columns = max(len(EXTRACT_SCHEMAS[feed]) for feed in feeds)
    ordered_fields = [
        get("fields", get("places", i).cast("int")) for i in range(max_columns)
    ]
    reason = (
        when(isnotnull("fault") | (col("record_no") == HEADER_RECORD_NO), col("fault"))
        .when(size("fields") != col("width"), "field_count")
        .when(
            _case_by_feed({feed: _has_invalid_value(feed) for feed in feeds}),
            "bad_value",
        )
    )
    # The generator blocks predicate pushdown. With a plain projection, a filter on the reject reason
    # would duplicate the parsing expression for every field that it checks.
    result_columns = inline(array(struct("reject_reason", "record_text", "values")))
    return (
        _explode_records(with_header_df)
        .withColumn("values", array(*map(csv_text.field_value, ordered_fields)))
        .withColumn("reject_reason", reason)
        .withColumn("record_text", when(isnotnull("reject_reason"), col("record_text")))
        .select("file_id", "feed", "record_no", result_columns)
    )


def cast_feed_records(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Cast a feed's records to its schema, skipping files with an invalid header.

    Rejected records keep their reject reason and have null values.
    """
    records_df = parsed_df.where(
        (col("feed") == feed)
        & (col("record_no") > HEADER_RECORD_NO)
        & ~col("reject_reason").eqNullSafe("bad_header")
    )
    columns = [
        when(isnull("reject_reason"), get("values", i).try_cast(sql_type)).alias(name)
        for i, (name, sql_type) in enumerate(EXTRACT_SCHEMAS[feed].items())
    ]
    return records_df.select("file_id", "record_no", "reject_reason", *columns)


def good_records(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return a feed's valid records, cast to its schema, with file ID and record number."""
    return (
        cast_feed_records(parsed_df, feed)
        .where(isnull("reject_reason"))
        .drop("reject_reason")
    )


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected records with their file ID, record number, raw text and reject reason."""
    is_rejected = isnotnull("reject_reason") & (col("record_no") > HEADER_RECORD_NO)
    return parsed_df.where(is_rejected).select(
        "file_id", "feed", "record_no", "reject_reason", "record_text"
    )


def refused_files(parsed_df: DataFrame) -> DataFrame:
    """Return files that are empty or have an invalid header, along with the header text."""
    is_rejected = isnotnull("reject_reason") & (col("record_no") == HEADER_RECORD_NO)
    return parsed_df.where(is_rejected).select(
        "file_id", "feed", "reject_reason", col("record_text").alias("header_text")
    )


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status and its counts of valid and rejected records."""
    is_record = col("record_no") > HEADER_RECORD_NO
    reason = col("reject_reason")
    status = when(reason.isin("empty", "bad_header"), reason).otherwise("ok")
    return parsed_df.groupBy("file_id", "feed", status.alias("status")).agg(
        count_if(is_record).alias("record_count"),
        count_if(is_record & reason.isNull()).alias("good_records"),
        count_if(is_record & reason.isNotNull()).alias("bad_records"),
    )


def infer_feed_schemas(files_df: DataFrame) -> DataFrame:
    """Infer the type of each column in a feed's headers from all of its landed values."""
    records_df = _explode_records(
        _with_header(files_df).select("feed", "header", "records")
    )
    fields_df = records_df.where(size("fields") == size("header")).select(
        "feed",
        "record_no",
        inline(arrays_zip("header", "fields")).alias("column_name", "field"),
    )
    is_header = col("record_no") == HEADER_RECORD_NO
    return (
        fields_df.withColumn(
            "value", when(~is_header, csv_text.field_value(col("field")))
        )
        .groupBy("feed", "column_name")
        .agg(
            count_if(is_header).alias("file_count"),
            *csv_text.type_inference_aggs(col("value")),
        )
        .withColumn("inferred_type", csv_text.inferred_type())
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    names = transform(
        csv_text.split_fields(get("records", HEADER_RECORD_NO)), csv_text.unquote
    )
    split_df = files_df.withColumn("records", csv_text.split_records("csv_text"))
    return split_df.withColumn("header", names)


def _explode_records(files_df: DataFrame) -> DataFrame:
    """Explode ``records`` into ``record_no``, ``record_text`` and ``fields``."""
    records_df = files_df.select(
        "*", posexplode_outer("records").alias("record_no", "record_text")
    )
    records_df = records_df.drop("records").fillna({"record_no": HEADER_RECORD_NO})
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if not files_df.isStreaming and len(files_df.inputFiles()) < parallelism:
        # Too few input files to use all cores, so rebalance before the expensive field parsing.
        records_df = records_df.hint("rebalance")
    return records_df.withColumn("fields", csv_text.split_fields(col("record_text")))


def _has_invalid_value(feed: str) -> Column:
    checks = [
        get("values", i).isNotNull()
        & csv_text.try_cast_strict(get("values", i), sql_type).isNull()
        for i, sql_type in enumerate(EXTRACT_SCHEMAS[feed].values())
        if sql_type != "string"
    ]
    return reduce(or_, checks, lit(False))


def _case_by_feed(feed_exprs: dict[str, Column]) -> Column:
    """Select the expression for the row's feed, or null if the feed is not in ``feed_exprs``."""
    return coalesce(
        *(when(col("feed") == feed, expr) for feed, expr in feed_exprs.items())
    )
