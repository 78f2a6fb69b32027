"""Refresh the warehouse from the landing zone."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from sellerhouse.model.tables import Tables
from sellerhouse.plans.build import stage
from sellerhouse.quality.keys import audit_keys, count_orphans
from sellerhouse.sources import landing
from sellerhouse.sources.parquet import write_table, write_tables
from sellerhouse.warehouse.catalog import Warehouse
from sellerhouse.warehouse.load import (
    RECONCILED_TABLES,
    load_valid_rows,
    reconcile_row_counts,
)

_REJECTS = "rejects"


class IngestResult(NamedTuple):
    """Stored ingestion output: all parsed records, and a typed table of valid records per feed."""

    records: DataFrame
    raw: dict[str, DataFrame]


def ingest_landing(
    files: DataFrame, target: str, feeds: Sequence[str] | None = None
) -> IngestResult:
    """Ingest landed files, optionally only those of ``feeds``, parsing each file once.

    Valid records are written to typed tables in ``<target>/raw`` with their file ID and record
    number. Rejected files and records are written to ``<target>/quarantine`` with a reject reason.
    """
    if feeds is not None:
        files = files.where(col("feed").isin(*feeds))
    feeds = feeds or landing.FEEDS
    records = _write_partitioned_records(landing.parse_files(files, feeds), target)
    rejected_df = records.where(col("pile") == _REJECTS)
    outputs = {
        "quarantine/refused_files": landing.refused_files(rejected_df),
        "quarantine/rejected_records": landing.rejected_records(rejected_df),
    }
    for feed in feeds:
        outputs[f"raw/{feed}"] = landing.good_records(
            records.where(col("pile") == feed), feed
        )
    stored_tables = write_tables(outputs, target)
    return IngestResult(records, {feed: stored_tables[f"raw/{feed}"] for feed in feeds})


def refresh_from_landing(
    files: DataFrame, warehouse: Warehouse, target: str
) -> dict[str, DataFrame]:
    """Ingest, stage, load and audit the landed files. The refresh is idempotent.

    Invalid data never fails the run: anything that cannot be parsed or loaded is written to
    ``<target>/quarantine``. The audits are written to ``<target>/audits`` and returned by name.
    """
    ingested = ingest_landing(files, target)
    staging = stage(
        warehouse.spark, Tables(ingested.raw.__getitem__), f"{target}/staging"
    )
    staged = staging.tables()
    load_valid_rows(warehouse, staged, f"{target}/quarantine")
    raw = {feed: df.drop("file_id", "record_no") for feed, df in ingested.raw.items()}
    audits = {
        "files": landing.audit_files(ingested.records),
        "duplicate_keys": audit_keys(raw),
        "orphan_keys": count_orphans(raw | staged),
        "reconciliation": reconcile_row_counts(
            warehouse.tables(RECONCILED_TABLES), staging.row_counts()
        ),
    }
    return write_tables(audits, f"{target}/audits")


def _write_partitioned_records(parsed_df: DataFrame, target: str) -> DataFrame:
    """Write one ``pile`` partition per feed and one for rejects, to allow partition pruning."""
    labeled_df = parsed_df.withColumn(
        "pile", when(isnull("reject_reason"), col("feed")).otherwise(_REJECTS)
    )
    return write_table(labeled_df, target, "parsed_records", partition_by=["pile"])
