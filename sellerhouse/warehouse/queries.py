"""Load and layout jobs that read from ``source`` and write to ``target`` or a scratch directory."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sellerhouse.incremental.changes import ITEMS, ORDERS, build_current_tables
from sellerhouse.model.star import with_seller_location
from sellerhouse.model.tables import STAGED_TABLES, Tables, inputs_of, open_tables
from sellerhouse.operators.joins import replicated
from sellerhouse.operators.tallies import ObservedMetrics
from sellerhouse.plans.build import stage
from sellerhouse.reports.requests import answer_requests
from sellerhouse.reports.sales import FIRST_DAY, LAST_DAY, order_summary
from sellerhouse.session import run_concurrently, new_scratch_path
from sellerhouse.sources import layout
from sellerhouse.sources.parquet import pin, write_table, write_tables
from sellerhouse.sources.snapshot import Snapshot
from sellerhouse.warehouse import load
from sellerhouse.warehouse.catalog import open_warehouse, warehouse_from_location
from sellerhouse.warehouse.diff import compare_tables
from sellerhouse.warehouse.validation import fit_counts, summarize_violations

ORDER_ITEMS_TABLE = "fact_order_items"
# Minimum number of files needed to show the effect of sorting on data skipping.
MIN_COMPARED_FILES = 8


def warehouse_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Stage the nine tables, load each valid one atomically, and reconcile the row counts."""
    target = target or new_scratch_path(spark, "load")
    staging = stage(spark, open_tables(spark, source), f"{target}/staging")
    warehouse = warehouse_from_location(spark, f"{target}/warehouse", buckets)
    return load.load_valid_tables(warehouse, staging.tables())


def warehouse_load_quarantine(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load all valid staged rows, and summarize the quarantined rows by table, key and rule."""
    target = target or new_scratch_path(spark, "load")
    return summarize_violations(
        _stage_and_load(spark, open_tables(spark, source), target, buckets)
    )


def warehouse_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Load the warehouse, then run all report requests and a date range query against it alone."""
    target = target or new_scratch_path(spark, "reports")
    tables = open_tables(spark, source)
    _stage_and_load(spark, tables, target)
    loaded_tables = open_warehouse(spark, f"{target}/warehouse").tables()
    return answer_requests(tables["report_requests"], loaded_tables, first, last)


def warehouse_build_diff(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return keys whose rows differ between warehouses built before and after all logged changes.

    Tables unaffected by the change logs are staged and validated once, with the old warehouse. Both
    warehouses and both quarantines get all nine tables, and all nine are compared as stored.
    """
    target, tables = target or new_scratch_path(spark, "diff"), open_tables(
        spark, source
    )
    builds = {"old": tables, "new": build_current_tables(tables)}
    affected_names = [
        name
        for name in STAGED_TABLES
        if inputs_of(name) & {ORDERS.extract, ITEMS.extract}
    ]

    quarantined_tables = _stage_and_load(spark, builds["old"], f"{target}/old")
    staging = Snapshot(spark, f"{target}/old/staging")
    shared_tables = {
        name: staging.table(name)
        for name in STAGED_TABLES
        if name not in affected_names
    }
    _stage_and_load(spark, builds["new"], f"{target}/new", shared=shared_tables)

    old_warehouse, new_warehouse = (
        open_warehouse(spark, f"{target}/{name}/warehouse") for name in builds
    )
    write_tables(
        {name: quarantined_tables[name] for name in shared_tables},
        f"{target}/new/quarantine",
    )
    run_concurrently(
        spark,
        shared_tables,
        lambda name: new_warehouse.replace(name, old_warehouse.table(name)),
    )
    return compare_tables(
        old_warehouse.tables(), new_warehouse.tables(), likely_changed=affected_names
    )


def warehouse_table_layout(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load the nine tables with their distribution and sort keys, and describe their layout."""
    warehouse = warehouse_from_location(
        spark, target or new_scratch_path(spark, "layout"), buckets
    )
    load.load_without_validation(
        warehouse, open_tables(spark, source).pick(STAGED_TABLES)
    )
    return load.describe_layout(warehouse)


def order_summary_colocated(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Summarize delivery, payment and review per order from three co-bucketed fact tables."""
    fact_tables = open_tables(spark, source).pick(
        ["fact_orders", "fact_payments", "fact_reviews"]
    )
    warehouse = warehouse_from_location(
        spark, target or new_scratch_path(spark, "colocated"), buckets
    )
    orders_df, payments_df, reviews_df = load.load_without_validation(
        warehouse, fact_tables
    ).values()
    is_balanced = layout.has_even_buckets(orders_df, "order_id", warehouse.buckets)
    return order_summary(orders_df, payments_df, reviews_df, colocated=is_balanced)


def sort_key_comparison(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Compare data skipping for a date range between sorted and shuffled order item layouts."""
    items_df = pin(open_tables(spark, source)[ORDER_ITEMS_TABLE])
    num_files = max(len(items_df.inputFiles()), MIN_COMPARED_FILES)
    variants = {
        "sorted": layout.sort_for_write(items_df, "purchase_date", files=num_files),
        "shuffled": layout.shuffled(items_df, files=num_files),
    }
    written_tables = write_tables(
        variants, target or new_scratch_path(spark, "sort_keys")
    )
    return layout.compare_layouts(written_tables, first, last)


def layout_sorted(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the order items fact table sorted by purchase date."""
    items_df = layout.sort_for_write(
        pin(open_tables(spark, source)[ORDER_ITEMS_TABLE]), "purchase_date"
    )
    return write_table(
        items_df, target or new_scratch_path(spark, "sorted"), ORDER_ITEMS_TABLE
    )


def layout_shuffled(
    spark: SparkSession, source: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Write the order items fact table in a seeded random order."""
    items_df = layout.shuffled(pin(open_tables(spark, source)[ORDER_ITEMS_TABLE]), seed)
    return write_table(
        items_df, target or new_scratch_path(spark, "shuffled"), ORDER_ITEMS_TABLE
    )


def layout_bucketed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the order items fact table bucketed by seller and sorted by date within each bucket."""
    warehouse = warehouse_from_location(
        spark, target or new_scratch_path(spark, "bucketed"), buckets
    )
    return load.load_without_validation(
        warehouse, open_tables(spark, source).pick([ORDER_ITEMS_TABLE])
    )[ORDER_ITEMS_TABLE]


def layout_replicated(spark: SparkSession, source: str) -> DataFrame:
    """Join order items to seller locations, broadcasting the seller dimension if it is small."""
    tables = open_tables(spark, source)
    return with_seller_location(
        tables[ORDER_ITEMS_TABLE], replicated(tables["dim_seller"])
    )


def _stage_and_load(
    spark: SparkSession,
    tables: Tables,
    target: str,
    buckets: int | None = None,
    shared: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Stage the tables, load valid rows into ``<target>/warehouse``, and return quarantined rows.

    Each table is validated by the job that stages it. ``shared`` tables are already staged
    elsewhere and must be loaded by the caller.
    """
    validation_metrics = ObservedMetrics(fit_counts)
    staging = stage(
        spark, tables, f"{target}/staging", shared=shared, tallies=[validation_metrics]
    )
    warehouse = warehouse_from_location(spark, f"{target}/warehouse", buckets)
    return load.load_valid_rows(
        warehouse,
        staging.tables(),
        f"{target}/quarantine",
        counted=validation_metrics.taken(),
    )
