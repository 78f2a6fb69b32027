"""End-to-end jobs that read a folder of input tables and write to ``target`` or a scratch path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from sellerhouse.incremental.changes import build_change_feed
from sellerhouse.model.tables import MART, MART_INPUTS, STAR_TABLES, open_tables
from sellerhouse.operators.batches import split_by_arrival_time
from sellerhouse.operators.rows import union_with_label
from sellerhouse.plans import build, changes, refresh
from sellerhouse.schemas import EXTRACT_SCHEMAS
from sellerhouse.session import new_scratch_path
from sellerhouse.sources import landing
from sellerhouse.sources.parquet import read_input, write_table
from sellerhouse.sources.snapshot import Snapshot, write_snapshot
from sellerhouse.warehouse.catalog import warehouse_from_location


def star_schema_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Build, stage, snapshot and audit the full star schema, and return the build report."""
    target = target or new_scratch_path(spark, "star")
    return build.build_star(spark, source, target, file_format=file_format)


def seller_kpis(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the seller mart's three inputs, then build the mart and write it to the same folder."""
    target = target or new_scratch_path(spark, "mart")
    write_snapshot(spark, open_tables(spark, source).pick(MART_INPUTS), target)
    return build.build_mart(spark, target)


def parquet_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the eight star tables and the mart as Parquet, and summarise what was written."""
    staging = build.stage(
        spark, open_tables(spark, source), target or new_scratch_path(spark, "staging")
    )
    return build.summarise_staging(staging)


def warehouse_snapshot_restore(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Back up all raw and star tables, restore them from the backup alone, and compare counts."""
    target = target or new_scratch_path(spark, "snapshot")
    write_snapshot(
        spark, open_tables(spark, source).pick([*EXTRACT_SCHEMAS, *STAR_TABLES]), target
    )
    backup = Snapshot(spark, target)
    manifest = backup.manifest()
    checks = {
        name: restored_df.agg(
            lit("raw" if name in EXTRACT_SCHEMAS else "star").alias("layer"),
            lit(",".join(restored_df.columns)).alias("column_names"),
            lit(manifest[name].schema_ddl).alias("schema_ddl"),
            lit(manifest[name].row_count).cast("bigint").alias("row_count"),
            count("*").alias("restored_rows"),
        )
        for name, restored_df in backup.tables().items()
    }
    return union_with_label(checks, "table_name")


def warehouse_refresh_from_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the warehouse from the landed CSV files and return its seller mart."""
    target = target or new_scratch_path(spark, "refresh")
    warehouse = warehouse_from_location(spark, f"{target}/warehouse")
    refresh.refresh_from_landing(
        read_input(spark, source, "landing_files"), warehouse, target
    )
    return warehouse.table(MART)


def warehouse_apply_changes(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Apply order updates, deletes and item changes incrementally, and return the stored mart."""
    tables = open_tables(spark, source)
    incremental_tables = changes.ChangingTables(
        spark, target or new_scratch_path(spark, "changes")
    ).start(tables)
    for batch in split_by_arrival_time(
        build_change_feed(tables), "exported_at", batches
    ):
        incremental_tables.apply(batch, tables)
    return incremental_tables.read()[MART]


def landing_file_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return each landed file's status and its valid and rejected record counts."""
    audit = landing.audit_files(
        landing.parse_files(read_input(spark, source, "landing_files"))
    )
    return write_table(
        audit, target or new_scratch_path(spark, "file_audit"), "landing_file_audit"
    )


def landing_ingest_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest landed order item files and return each record, typed or with its reject reason."""
    files = read_input(spark, source, "landing_files")
    feed = "raw_order_items"
    ingested = refresh.ingest_landing(
        files, target or new_scratch_path(spark, "landed_items"), [feed]
    )
    return landing.cast_feed_records(ingested.records, feed)


def landing_ingest_reviews(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest landed review files and return the valid reviews with their text intact."""
    files = read_input(spark, source, "landing_files")
    feed = "raw_reviews"
    ingested = refresh.ingest_landing(
        files, target or new_scratch_path(spark, "landed_reviews"), [feed]
    )
    return ingested.raw[feed]


def landing_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each feed's schema from its landed files, including any new columns."""
    return landing.infer_feed_schemas(read_input(spark, source, "landing_files"))
