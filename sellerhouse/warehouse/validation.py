"""Validation of staged rows against the warehouse schemas.

Parquet tables accept nulls in required columns, and reject overlong strings or numeric overflow
only partway through a write. Validating first lets a load handle these before modifying any data.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from sellerhouse.operators.rows import union_with_label
from sellerhouse.warehouse.specs import SPECS, TableSpec

# Results of ``fit_counts``, keyed by table name.
ValidationCounts = Mapping[str, Mapping[str, int]]


def filter_valid_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return valid rows in the declared column order and types. Numbers round half away from 0."""
    columns = [
        col(name) if _get_varchar_length(sql_type) else col(name).cast(sql_type)
        for name, sql_type in spec.columns.items()
    ]
    return rows.where(~_is_invalid(rows, spec)).select(*columns)


def unfit_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return invalid rows with their original values and a ``violations`` array column."""
    violations = [
        when(
            is_violated,
            struct(lit(column).alias("column_name"), lit(rule).alias("rule")),
        )
        for (column, rule), is_violated in _build_violation_conditions(
            rows, spec
        ).items()
    ]
    return rows.where(_is_invalid(rows, spec)).withColumn(
        "violations", array_compact(array(*violations))
    )


def fit_counts(name: str, rows: DataFrame) -> list[Column]:
    """Return aggregates for a table's total (``staged_rows``) and invalid (``unfit_rows``) rows."""
    return [
        count("*").alias("staged_rows"),
        count_if(_is_invalid(rows, SPECS[name])).alias("unfit_rows"),
    ]


def count_unfit(
    staged_tables: Mapping[str, DataFrame],
    precomputed_counts: ValidationCounts | None = None,
) -> DataFrame:
    """Return ``fit_counts`` for every table. Tables in ``precomputed_counts`` are not rescanned."""

    def count_rows(name: str, rows: DataFrame) -> DataFrame:
        if not precomputed_counts or name not in precomputed_counts:
            return rows.agg(*fit_counts(name, rows))
        count_literals = (
            lit(value).cast("bigint").alias(key)
            for key, value in precomputed_counts[name].items()
        )
        return rows.sparkSession.range(0, 1, 1, 1).select(*count_literals)

    return union_with_label(
        {name: count_rows(name, df) for name, df in staged_tables.items()}, "table_name"
    )


def summarize_violations(quarantined_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count quarantined rows by table, row key, column and violated rule."""
    violations = {
        name: df.select(
            col(SPECS[name].key).cast("string").alias("row_key"), inline("violations")
        )
        for name, df in quarantined_tables.items()
    }
    return (
        union_with_label(violations, "table_name")
        .groupBy("table_name", "row_key", "column_name", "rule")
        .agg(count("*").alias("row_count"))
    )


def _is_invalid(rows: DataFrame, spec: TableSpec) -> Column:
    return reduce(or_, _build_violation_conditions(rows, spec).values())


def _build_violation_conditions(
    rows: DataFrame, spec: TableSpec
) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) pair to a predicate that is true on violation and never null."""
    staged_types = dict(rows.dtypes)
    conditions = {(spec.key, "null_key"): isnull(spec.key)}
    for name, sql_type in spec.columns.items():
        if max_length := _get_varchar_length(sql_type):
            conditions[name, "too_long"] = isnotnull(name) & (
                F.length(name) > max_length
            )
        elif staged_types.get(name) != sql_type:
            conditions[name, "overflow"] = (
                isnotnull(name) & col(name).try_cast(sql_type).isNull()
            )
    return conditions


def _get_varchar_length(sql_type: str) -> int | None:
    base_type, _, length = sql_type.removesuffix(")").partition("(")
    return int(length) if base_type == "varchar" else None
