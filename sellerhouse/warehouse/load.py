"""Bulk loads from staged tables into the warehouse, and post-load row count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from sellerhouse.operators.rows import union_with_label
from sellerhouse.session import run_concurrently
from sellerhouse.sources.parquet import pin, write_table
from sellerhouse.warehouse.catalog import Warehouse
from sellerhouse.warehouse.specs import SPECS
from sellerhouse.warehouse.validation import (
    ValidationCounts,
    count_unfit,
    filter_valid_rows,
    unfit_rows,
)

# The date dimension is generated and has no source row count, so it is not reconciled.
RECONCILED_TABLES = tuple(name for name in SPECS if name != "dim_date")


def load_valid_tables(
    warehouse: Warehouse, staged_tables: Mapping[str, DataFrame], append: bool = False
) -> DataFrame:
    """Load each fully valid table, and report staged, invalid and loaded row counts per table.

    A table with any invalid row is rejected and keeps its existing rows; the others still load.
    """
    validation_counts = _validate_tables(staged_tables)
    warehouse.create(sized_for=staged_tables.values())
    valid_names = [
        name for name, counts in validation_counts.items() if not counts.unfit_rows
    ]
    run_concurrently(
        warehouse.spark,
        valid_names,
        lambda name: _load_table(warehouse, name, staged_tables[name], append),
    )
    reports = {
        name: warehouse.table(name).agg(
            lit(counts.staged_rows).cast("bigint").alias("staged_rows"),
            lit(counts.unfit_rows).cast("bigint").alias("unfit_rows"),
            count("*").alias("loaded_rows"),
        )
        for name, counts in validation_counts.items()
    }
    return union_with_label(reports, "table_name").withColumn(
        "matches", col("loaded_rows") == col("staged_rows")
    )


def load_valid_rows(
    warehouse: Warehouse,
    staged_tables: Mapping[str, DataFrame],
    quarantine: str,
    append: bool = False,
    counted: ValidationCounts | None = None,
) -> dict[str, DataFrame]:
    """Load valid rows, and write invalid rows with their violations to the ``quarantine`` path.

    With ``append``, both destinations keep their existing rows. Returns all quarantined rows per
    table. Tables with precomputed counts in ``counted`` skip the validation scan.
    """
    validation_counts = _validate_tables(staged_tables, counted)
    warehouse.create(sized_for=staged_tables.values())

    def quarantine_and_load(name: str) -> DataFrame:
        invalid_df = unfit_rows(staged_tables[name], SPECS[name])
        # Avoid rescanning a table that has no invalid rows.
        invalid_df = (
            invalid_df if validation_counts[name].unfit_rows else invalid_df.limit(0)
        )
        quarantined_df = write_table(invalid_df, quarantine, name, append=append)
        _load_table(warehouse, name, staged_tables[name], append)
        return quarantined_df

    return run_concurrently(warehouse.spark, staged_tables, quarantine_and_load)


def load_without_validation(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Load all rows with the declared layout but their own types, and return the loaded tables.

    Sorting reads its input twice, so each table is first materialized in the scratch directory.
    """
    warehouse.create(like=tables, sized_for=tables.values())
    run_concurrently(
        warehouse.spark, tables, lambda name: warehouse.replace(name, pin(tables[name]))
    )
    return warehouse.tables(tables)


def reconcile_row_counts(
    loaded_tables: Mapping[str, DataFrame], expected_counts: Mapping[str, int]
) -> DataFrame:
    """Compare each loaded table's row count with the count recorded during staging."""
    counts = {
        name: df.agg(
            lit(expected_counts[name]).cast("bigint").alias("expected_count"),
            count("*").alias("row_count"),
        )
        for name, df in loaded_tables.items()
    }
    difference = col("row_count") - col("expected_count")
    return union_with_label(counts, "table_name").withColumns(
        {"difference": difference, "matches": difference == 0}
    )


def describe_layout(warehouse: Warehouse) -> DataFrame:
    """Report each table's layout properties, row count, and sort key distinct and null counts."""

    def describe_table(name: str) -> DataFrame:
        layout = warehouse.layout(name)
        return warehouse.table(name).agg(
            *(lit(value).cast("string").alias(key) for key, value in layout.items()),
            count("*").alias("row_count"),
            count_distinct(layout["sort_key"]).alias("sort_key_values"),
            count_if(isnull(layout["sort_key"])).alias("sort_key_nulls"),
        )

    return union_with_label(
        run_concurrently(warehouse.spark, SPECS, describe_table), "table_name"
    )


def _validate_tables(
    staged_tables: Mapping[str, DataFrame], counted: ValidationCounts | None = None
) -> dict[str, Row]:
    """Validate all tables in one job before any write. Collects one row of counts per table."""
    return {
        row.table_name: row for row in count_unfit(staged_tables, counted).collect()
    }


def _load_table(warehouse: Warehouse, name: str, rows: DataFrame, append: bool) -> None:
    write = warehouse.append if append else warehouse.replace
    write(name, filter_valid_rows(rows, SPECS[name]))
