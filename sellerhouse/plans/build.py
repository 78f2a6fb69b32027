"""Build and stage the star schema and seller mart from the eight extracts."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    lit,
    to_date,
    unix_date,
)

from sellerhouse.functions.measures import PURCHASED, money_sum
from sellerhouse.model.mart import seller_kpis_from_stored
from sellerhouse.model.star import dim_date
from sellerhouse.model.tables import MART, MART_INPUTS, STAR_TABLES, Tables
from sellerhouse.operators.rows import union_with_label
from sellerhouse.operators.tallies import ObservedMetrics
from sellerhouse.quality.keys import build_report
from sellerhouse.schemas import EXTRACT_SCHEMAS
from sellerhouse.sources.extracts import conform_to_schema, read_extracts
from sellerhouse.sources.parquet import write_table, write_tables
from sellerhouse.sources.snapshot import Snapshot
from sellerhouse.warehouse.catalog import Warehouse
from sellerhouse.warehouse.load import load_valid_rows
from sellerhouse.warehouse.staged import read_staged_tables
from sellerhouse.warehouse.validation import fit_counts

MONEY_COLUMNS = {
    "fact_order_items": "item_total",
    "fact_payments": "total_payment_value",
    MART: "total_revenue",
}
_ORDER_FACT_DEPENDENTS = ("dim_date", "fact_order_items")


def ingest_csv(
    spark: SparkSession, source: str, target: str, **read_options: Any
) -> dict[str, DataFrame]:
    """Convert the eight CSV extracts to typed Parquet tables that queries can use as a source."""
    return write_tables(read_extracts(spark, source, "csv", **read_options), target)


def build_star(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    resume: bool = False,
    tallies: Sequence[ObservedMetrics] = (),
    **read_options: Any,
) -> DataFrame:
    """Build the star schema, overwriting any previous build, and return its audit report.

    The typed raw tables, the star tables and a manifest of their schemas and row counts are written
    to ``<target>/staging``. It serves as both the staging area and a self-contained snapshot, so no
    table is written twice. The extracts are parsed once; the star build and the audit read the
    stored copies. Audit findings never fail the run. With ``resume``, an interrupted build writes
    only the missing tables. The metrics in ``tallies`` are collected for every table written in
    this run. ``read_options`` are passed to ``read_extracts``.

    With ``infer_types``, the raw tables are stored with their inferred types. The star tables
    inherit them, except for join keys and columns used in calculations, which are cast to their
    declared types.
    """
    extracts = read_extracts(spark, source, **read_options)
    snapshot = Snapshot(spark, f"{target}/staging")
    snapshot.begin(resume)
    raw = snapshot.add(extracts, extracts, *tallies)
    tables = Tables(lambda name: _conform_to_star_schema(name, raw[name]))
    date_metrics = ObservedMetrics(_purchase_day_bounds)
    first_pass_names = [name for name in STAR_TABLES if name != "dim_date"]
    star = snapshot.add(tables, first_pass_names, date_metrics, *tallies)
    if date_bounds := date_metrics.taken().get("fact_orders"):
        tables["dim_date"] = _build_date_dimension(spark, **date_bounds)
    star |= snapshot.add(tables, ["dim_date"], *tallies)
    snapshot.finish()
    return write_table(
        build_report(raw | star, snapshot.row_counts()), target, "build_report"
    )


def build_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller mart from the star schema in ``folder``, overwriting any mart there.

    If the star schema is plain Parquet from another tool, the mart is written as plain Parquet too.
    """
    staging = Snapshot(spark, folder)
    mart = _mart_of(read_staged_tables(spark, folder, MART_INPUTS))
    return (
        staging.replace(MART, mart)
        if staging.exists()
        else write_table(mart, folder, MART)
    )


def load_external_star(
    warehouse: Warehouse, source: str, target: str
) -> dict[str, DataFrame]:
    """Load an externally staged star schema and its mart, and return the rejected rows.

    ``source`` is never modified. The mart and the quarantined rows are written to ``target``. The
    mart and its inputs are validated within the jobs that build the mart.
    """
    star = read_staged_tables(warehouse.spark, source, STAR_TABLES)
    validation_metrics = ObservedMetrics(fit_counts)
    mart = write_table(
        validation_metrics.watch(MART, _mart_of(star, validation_metrics)), target, MART
    )
    return load_valid_rows(
        warehouse,
        star | {MART: mart},
        f"{target}/quarantine",
        counted=validation_metrics.taken(),
    )


def stage(
    spark: SparkSession,
    tables: Tables,
    folder: str,
    resume: bool = False,
    shared: Mapping[str, DataFrame] | None = None,
    tallies: Sequence[ObservedMetrics] = (),
) -> Snapshot:
    """Stage the eight star tables and the mart, and record their row counts.

    With ``resume``, tables completed by a previous run are reused. ``shared`` holds star tables
    that another build staged from the same inputs; they are read in place rather than copied. The
    folder is marked complete only after all non-shared tables are written. The metrics in
    ``tallies`` are collected for every table written in this run.
    """
    staging = Snapshot(spark, folder)
    staging.begin(resume)
    star, date_metrics = dict(shared or {}), ObservedMetrics(_purchase_day_bounds)
    first_pass_names = [
        name for name in STAR_TABLES if name not in (*star, *_ORDER_FACT_DEPENDENTS)
    ]
    star |= staging.add(tables, first_pass_names, date_metrics, *tallies)
    remaining_names = [name for name in STAR_TABLES if name not in star]
    rebased_tables = _with_stored_order_fact(tables, star["fact_orders"])
    if date_bounds := date_metrics.taken().get("fact_orders"):
        rebased_tables["dim_date"] = _build_date_dimension(spark, **date_bounds)
    star |= staging.add(rebased_tables, remaining_names, *tallies)
    staging.add({MART: _mart_of(star)}, [MART], *tallies)
    staging.finish()
    return staging


def summarise_staging(staging: Snapshot) -> DataFrame:
    """Return each staged table's build run, row count, distinct key count and monetary total."""
    manifest = staging.manifest()
    summaries = {
        name: df.agg(
            lit(manifest[name].built_in_run).alias("built_in_run"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_keys"),
            money_sum(MONEY_COLUMNS.get(name, lit(None))).alias("money_total"),
        )
        for name, df in staging.tables().items()
    }
    return union_with_label(summaries, "table_name")


def _with_stored_order_fact(tables: Tables, order_fact: DataFrame) -> Tables:
    """Copy ``tables`` so that any table not yet planned reads orders from the stored order fact."""
    rebased_tables = Tables(tables.__getitem__)
    rebased_tables.update(
        tables,
        fact_orders=order_fact,
        raw_orders=order_fact.select(*EXTRACT_SCHEMAS["raw_orders"]),
    )
    return rebased_tables


def _purchase_day_bounds(name: str, rows: DataFrame) -> list[Column]:
    """Return min and max purchase date aggregates, in epoch days, for ``fact_orders`` only."""
    if name != "fact_orders":
        return []
    epoch_day = unix_date(to_date(rows[PURCHASED]))
    return [F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")]


def _build_date_dimension(
    spark: SparkSession, first: int | None, last: int | None
) -> DataFrame:
    """Build the date dimension from the ``_purchase_day_bounds`` values, its only dependency."""
    date_bounds = array(
        *(date_from_unix_date(lit(day).cast("int")) for day in (first, last))
    )
    return dim_date(
        spark.range(0, 1, 1, 1).select(explode(date_bounds).alias(PURCHASED))
    )


def _mart_of(
    star: Mapping[str, DataFrame], tallies: ObservedMetrics | None = None
) -> DataFrame:
    """Build the seller mart. Computing it collects any ``tallies`` metrics on its three inputs."""
    if tallies is None:
        return seller_kpis_from_stored(*(star[name] for name in MART_INPUTS))
    lines, sellers, reviews = (tallies.watch(name, star[name]) for name in MART_INPUTS)
    # The line fact is scanned twice; observe only the scan that checks for a skewed order key.
    return seller_kpis_from_stored(
        star["fact_order_items"], sellers, reviews, part_of=lines
    )


def _conform_to_star_schema(name: str, rows: DataFrame) -> DataFrame:
    required_types = {
        column: sql_type
        for column, sql_type in EXTRACT_SCHEMAS[name].items()
        if sql_type != "string" or column.endswith("_id") or "category" in column
    }
    return conform_to_schema(rows, required_types, name)
