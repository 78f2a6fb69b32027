"""Helpers for selecting, unioning and generating rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as the leading column ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table, including empty ones."""
    counts = {
        name: table.agg(count("*").alias("row_count")) for name, table in tables.items()
    }
    return union_with_label(counts, "table_name")


def top_row_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols`` descending with nulls last.

    Using an aggregate instead of a window means each task shuffles only one candidate per key,
    regardless of skew. ``extra_aggregates`` are computed over all rows of the key.
    """
    top_rows = df.groupBy(key).agg(
        F.max(struct(*order_cols)).alias("_best"), *extra_aggregates
    )
    return top_rows.select(key, "_best.*", *top_rows.columns[2:])


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a sort key for ``min_by`` that orders by ``columns`` ascending with nulls last."""
    return struct(*(field for name in columns for field in (isnull(name), col(name))))


def top(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position``. Each task keeps at most ``limit``."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def get_date_bounds(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Return one row with the minimum and maximum of ``date_col``, or nulls if there are no dates."""
    return df.agg(F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"))


def build_date_spine(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Generate one ``date_key`` row per day from the minimum to the maximum of ``date_col``."""
    return get_date_bounds(df, date_col).select(
        explode(sequence("first_day", "last_day")).alias("date_key")
    )
