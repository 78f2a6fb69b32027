"""Full source system extracts in Parquet or CSV with headers, with columns resolved by name."""

import csv
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from sellerhouse.functions.csv_text import (
    DUMP_FORMATS,
    inferred_type,
    is_complete_record,
    type_inference_aggs,
    try_cast_strict,
)
from sellerhouse.schemas import EXTRACT_SCHEMAS
from sellerhouse.session import run_concurrently
from sellerhouse.sources.parquet import table_path

FILE_FORMATS = ("parquet", "csv")

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    # The default is NUL, which makes the reader drop NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}


class _CsvLayout(NamedTuple):
    """Grouping key for files that can be read together. The header retains any carriage return."""

    header: str
    spans_lines: bool


def read_extracts(
    spark: SparkSession,
    base_path: str,
    file_format: str = "parquet",
    file_names: Mapping[str, str] | None = None,
    infer_types: bool = False,
) -> dict[str, DataFrame]:
    """Read the eight extracts with their declared schemas, failing fast on a missing column.

    Parquet is read from ``<base_path>/<table>.parquet`` and CSV from ``<base_path>/<table>/``,
    unless ``file_names`` maps a table to another file, directory or glob under ``base_path``. With
    ``infer_types``, CSV column types are inferred from the data instead.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    if infer_types and file_format != "csv":
        raise ValueError("types can be inferred only from CSV")
    path_overrides = {
        name: f"{base_path}/{file}" for name, file in (file_names or {}).items()
    }

    def read_extract(name: str) -> DataFrame:
        if file_format == "csv":
            path = path_overrides.get(name, f"{base_path}/{name}")
            return (infer_csv if infer_types else read_csv)(
                spark, path, EXTRACT_SCHEMAS[name]
            )
        return read_parquet(
            spark,
            path_overrides.get(name, table_path(base_path, name)),
            EXTRACT_SCHEMAS[name],
        )

    return run_concurrently(spark, EXTRACT_SCHEMAS, read_extract)


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read Parquet files with the declared columns first, cast to their declared types."""
    return conform_to_schema(spark.read.parquet(path), columns, path)


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], source: str
) -> DataFrame:
    """Cast the declared columns and place them first. An invalid cast fails the job."""
    extra_columns = _validate_header(df.columns, columns, source)
    declared_columns = [
        (
            _fail_on_invalid_cast(col(name).try_cast(sql_type), name, sql_type)
            if (name, sql_type) not in df.dtypes
            else col(name)
        )
        for name, sql_type in columns.items()
    ]
    return df.select(*declared_columns, *map(_quoted_column, extra_columns))


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read CSV files with headers: typed declared columns first, then extra columns as strings.

    A missing column raises ``ValueError`` immediately. An invalid value or a record with the wrong
    number of fields fails the job that reads it. Empty fields are null.

    An initial scan detects each file's header and line ending. Files with one record per line can
    be split across tasks. A file with a quoted line break is read by a single task.
    """
    files_by_layout = _group_files_by_layout(spark, path)
    dfs = []
    for layout, files in files_by_layout.items():
        column_names = next(
            csv.reader([layout.header.removeprefix("\N{BYTE ORDER MARK}")])
        )
        extra_columns = _validate_header(column_names, columns, files[0])
        raw_df = _read_csv_fields(
            spark, files if len(files_by_layout) > 1 else [path], layout, column_names
        )
        dfs.append(
            raw_df.select(
                *starmap(_parse_column, columns.items()),
                *map(_quoted_column, extra_columns),
            )
        )
    if not dfs:
        raise ValueError(f"{path} has no header")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def infer_csv(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read CSV files with headers, inferring column types from all values.

    Unlike Spark's schema inference, this keeps codes with leading zeros, such as zip prefixes, as
    strings.
    """
    raw_df = read_csv(spark, path, dict.fromkeys(required, "string"))
    values = raw_df.select(
        posexplode(array(*map(_quoted_column, raw_df.columns))).alias("place", "value")
    )
    type_stats = values.groupBy("place").agg(*type_inference_aggs(col("value")))
    inferred_types = dict(
        type_stats.select("place", inferred_type("timestamp_ntz")).collect()
    )
    columns = [
        _quoted_column(name).cast(inferred_types.get(index, "string")).alias(name)
        for index, name in enumerate(raw_df.columns)
    ]
    return raw_df.select(*columns)


def write_csv(
    df: DataFrame, path: str, time_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS"
) -> None:
    """Write UTF-8 CSV files with headers that round-trip losslessly through ``read_csv``."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, timestampNTZFormat=time_format
    ).csv(path)


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> dict[_CsvLayout, list[str]]:
    """Group file paths by CSV layout.

    Collects one row per file to the driver, comparable in size to Spark's own file listing.
    """
    decoded_path = url_decode(replace("file", lit("+"), lit("%2B")))
    is_first_block = col("_metadata.file_block_start") == 0
    lines = spark.read.text(path, lineSep="\n").where(~col("value").isin("", "\r"))
    file_layouts = (
        lines.withColumn("place", when(is_first_block, monotonically_increasing_id()))
        .groupBy(col("_metadata.file_path").alias("file"))
        # Including collect_set makes Spark use hash-based instead of sort-based aggregation.
        .agg(
            min_by("value", "place").alias("header"),
            collect_set(is_complete_record(col("value"))).alias("whole"),
        )
        .where(isnotnull("header"))
        .select(decoded_path, "header", array_contains("whole", False))
    )
    files_by_layout = defaultdict(list)
    for file_path, *layout in sorted(file_layouts.collect()):
        files_by_layout[_CsvLayout(*layout)].append(file_path)
    return files_by_layout


def _read_csv_fields(
    spark: SparkSession, files: list[str], layout: _CsvLayout, column_names: list[str]
) -> DataFrame:
    reader = spark.read.schema(
        StructType([StructField(name, StringType()) for name in column_names])
    )
    if layout.spans_lines and layout.header.endswith("\r"):
        # Set CRLF explicitly: auto-detection would also normalize it inside quoted fields.
        reader = reader.option("lineSep", "\r\n")
    return reader.csv(
        files, multiLine=layout.spans_lines, **_CSV_OPTIONS, **_STRICT_READ_OPTIONS
    )


def _parse_column(name: str, sql_type: str) -> Column:
    if sql_type == "string":
        return col(name)
    return _fail_on_invalid_cast(
        try_cast_strict(col(name), sql_type, DUMP_FORMATS), name, sql_type
    )


def _validate_header(
    header: list[str], columns: Mapping[str, str], path: str
) -> list[str]:
    """Check that each declared column appears exactly once, and return the extra column names."""
    invalid_columns = [name for name in columns if header.count(name) != 1]
    if invalid_columns:
        raise ValueError(
            f"{path} lacks or repeats the columns {', '.join(invalid_columns)}"
        )
    return [name for name in header if name not in columns]


def _fail_on_invalid_cast(cast_value: Column, name: str, sql_type: str) -> Column:
    """Return the cast value, failing the job if the cast turned a non-null value into null."""
    raw_value = col(name)
    message = concat(
        lit(f"{name} must be {sql_type}, but holds "), raw_value.cast("string")
    )
    return coalesce(
        cast_value, when(raw_value.isNotNull(), raise_error(message))
    ).alias(name)


def _quoted_column(name: str) -> Column:
    """Return a quoted column reference, since names from files may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
