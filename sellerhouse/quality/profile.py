"""Column profiling, control totals and key skew metrics."""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    max_by,
    nullifzero,
    struct,
    substring_index,
    trim,
    when,
)

from sellerhouse.functions.measures import coalesce_zero, sum_where
from sellerhouse.operators.ordered import quantile
from sellerhouse.operators.rows import union_all

DISTRIBUTION_CANDIDATES = ("seller_id", "order_id", "product_id", "purchase_date")
_NUMERIC_TYPES = ("int", "bigint", "double", "decimal")


def value_counts(tables: Sequence[DataFrame]) -> DataFrame:
    """Count occurrences (``copies``) per ``column`` and ``value`` in one scan and one shuffle.

    Values are cast to strings. Columns are indexed from 0 across all tables, because names would
    double the shuffle size. Every column has a row for null, even if its table is empty.
    """
    column_ids = count()
    unpivoted_df = union_all(_unpivot_columns(df, column_ids) for df in tables)
    return unpivoted_df.groupBy("column", "value").agg(F.sum("_copies").alias("copies"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's nulls, cardinality, top value count, string length and padding."""
    value = col("value")
    is_blank = trim(value) == ""
    profile = _aggregate_per_column(
        tables,
        top_count=coalesce_zero(F.max(when(value.isNotNull(), col("copies")))),
        max_length=F.max(length(value)),
        blank_count=sum_where(is_blank, "copies"),
        padded_count=sum_where(~is_blank & (trim(value) != value), "copies"),
    )
    return _mask_non_string_metrics(
        profile, "max_length", "blank_count", "padded_count"
    )


def non_number_counts(_table: str, rows: DataFrame) -> list[Column]:
    """Return row and null count aggregates for each non-numeric column, aliased to its name."""
    return [
        struct(F.count("*").alias("rows"), count_if(isnull(name)).alias("nulls")).alias(
            name
        )
        for name, sql_type in rows.dtypes
        if sql_type.partition("(")[0] not in _NUMERIC_TYPES
    ]


def compute_control_totals(
    tables: Mapping[str, DataFrame],
    precision: int = 24,
    scale: int = 2,
    counted: Mapping[str, Mapping[str, Row]] | None = None,
) -> DataFrame:
    """Compute per-column control totals for reconciling a transfer against the source system.

    Each numeric value is rounded to ``scale`` places, then summed as ``decimal(precision, scale)``.

    ``counted`` holds the ``non_number_counts`` metrics collected while the tables were written.
    Those columns are neither read nor shuffled, and report only a row count and a null count.
    """
    if counted:
        remaining = {
            name: df.drop(*counted.get(name, ())) for name, df in tables.items()
        }
        remaining = {name: df for name, df in remaining.items() if df.columns}
        computed_df = compute_control_totals(remaining or tables, precision, scale)
        observed_df = _column_counts_to_df(computed_df.sparkSession, counted)
        return (computed_df if remaining else computed_df.limit(0)).unionByName(
            observed_df, allowMissingColumns=True
        )

    value, frequency = col("value"), col("copies")
    sql_type = _column_labels(tables)["sql_type"]
    is_numeric = substring_index(sql_type, "(", 1).isin(*_NUMERIC_TYPES)
    amount = when(is_numeric, value.cast(f"decimal({precision},{scale})") * frequency)
    totals = _aggregate_per_column(
        tables,
        text_length=coalesce_zero(F.sum(length(value) * frequency)),
        number_total=F.sum(amount).cast(f"decimal({precision},{scale})"),
        latest_time=F.max(
            when(sql_type == "timestamp_ntz", value.cast("timestamp_ntz"))
        ),
    )
    return _mask_non_string_metrics(totals, "text_length")


def measure_key_skew(
    rows: DataFrame, candidates: Sequence[str] = DISTRIBUTION_CANDIDATES
) -> DataFrame:
    """Measure the skew of each candidate distribution key: max, median and p99 group sizes."""
    size_histogram = (
        value_counts([rows.select(*candidates)])
        .withColumn("rows", nullifzero("copies"))
        .groupBy("column", "rows")
        .agg(F.count("rows").alias("copies"), F.min("value").alias("value"))
    )
    # n rows have fewer than sqrt(2n) distinct group sizes, so the window partitions stay small.
    column_window = Window.partitionBy("column")
    cumulative_df = size_histogram.withColumns(
        {
            "below": F.sum("copies").over(column_window.orderBy("rows"))
            - col("copies"),
            "size": F.sum("copies").over(column_window),
        }
    )
    skew = cumulative_df.groupBy("column").agg(
        lit(list(candidates))[col("column")].alias("key_column"),
        F.sum("copies").alias("group_count"),
        max_by("value", "rows").alias("heaviest_value"),
        F.max("rows").alias("heaviest_rows"),
        (F.max("rows") / F.sum(col("rows") * col("copies"))).alias("heaviest_share"),
        quantile("rows", Fraction(1, 2)).alias("median_rows"),
        quantile("rows", Fraction(99, 100)).alias("p99_rows"),
    )
    return skew.drop("column")


def _unpivot_columns(rows: DataFrame, column_ids: Iterator[int]) -> DataFrame:
    value_structs = [
        struct(
            lit(next(column_ids)).alias("column"),
            col(name).cast("string").alias("value"),
        )
        for name in rows.columns
    ]
    null_placeholder_df = rows.sparkSession.range(0, 1, 1, 1).select(
        lit(0).alias("_copies")
    )
    return (
        rows.withColumn("_copies", lit(1))
        .unionByName(null_placeholder_df, allowMissingColumns=True)
        .select(inline(array(*value_structs)), "_copies")
    )


def _column_counts_to_df(
    spark: SparkSession, counted: Mapping[str, Mapping[str, Row]]
) -> DataFrame:
    count_structs = [
        struct(
            lit(table), lit(name), *(lit(metric).cast("bigint") for metric in metrics)
        )
        for table, counts in counted.items()
        for name, metrics in counts.items()
    ]
    counts_df = spark.range(0, 1, 1, 1).select(inline(array(*count_structs)))
    return counts_df.toDF("table_name", "column_name", "row_count", "null_count")


def _column_labels(tables: Mapping[str, DataFrame]) -> dict[str, Column]:
    """Map the ``column`` index from ``value_counts`` to a table name, column name and SQL type."""
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    return {
        label: lit([column[index] for column in columns])[col("column")]
        for index, label in enumerate(["table_name", "column_name", "sql_type"])
    }


def _aggregate_per_column(
    tables: Mapping[str, DataFrame], **extra_metrics: Column
) -> DataFrame:
    metrics = {
        **_column_labels(tables),
        "row_count": F.sum("copies"),
        "null_count": sum_where(isnull("value"), "copies"),
        "distinct_count": F.count("value"),
        **extra_metrics,
    }
    grouped = value_counts(list(tables.values())).groupBy("column")
    return grouped.agg(*(metric.alias(name) for name, metric in metrics.items())).drop(
        "column"
    )


def _mask_non_string_metrics(metrics_df: DataFrame, *names: str) -> DataFrame:
    is_string = col("sql_type") == "string"
    masked_df = metrics_df.withColumns(
        {name: when(is_string, col(name)) for name in names}
    )
    return masked_df.drop("sql_type")
