"""Readers for tables staged by this library or by an external tool."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sellerhouse.functions.measures import MONEY_TYPE
from sellerhouse.session import run_concurrently
from sellerhouse.sources.extracts import read_parquet
from sellerhouse.sources.files import exists
from sellerhouse.sources.parquet import table_path
from sellerhouse.sources.snapshot import IncompleteSnapshot, Snapshot
from sellerhouse.warehouse.specs import SPECS

# These columns are not rounded until load time.
_AVERAGE_COLUMNS = (
    "avg_item_price",
    "on_time_rate",
    "avg_delay_days",
    "avg_review_score",
)


def read_staged_tables(
    spark: SparkSession, staging_path: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read the named tables, or all available ones. Fail fast on a missing table or column.

    A directory with a manifest is also rejected if its last build is incomplete. Without a
    manifest, each table is read from the plain Parquet file or directory ``<name>.parquet``. Its
    columns are resolved by name, and monetary values are rounded to the nearest cent.
    """
    snapshot = Snapshot(spark, staging_path)
    if snapshot.is_finished():
        return {name: snapshot.table(name) for name in names or snapshot.manifest()}
    if snapshot.exists():
        raise IncompleteSnapshot(f"the last build in {staging_path} has not finished")

    available = [
        name for name in SPECS if exists(spark, table_path(staging_path, name))
    ]
    names = list(names or available)
    if missing := [name for name in names if name not in available]:
        raise LookupError(f"{staging_path} has no table {', '.join(missing)}")

    def read_parquet_table(name: str) -> DataFrame:
        declared_types = SPECS[name].columns
        columns = {
            column: _staged_type(column, sql_type)
            for column, sql_type in declared_types.items()
        }
        return read_parquet(spark, table_path(staging_path, name), columns).select(
            *columns
        )

    return run_concurrently(spark, names, read_parquet_table)


def _staged_type(column: str, declared_type: str) -> str:
    """Return a type wide enough to hold out-of-range values, so the load can report them."""
    widened_types = {"varchar": "string", "int": "bigint", "decimal": MONEY_TYPE}
    return (
        "double"
        if column in _AVERAGE_COLUMNS
        else widened_types.get(declared_type.partition("(")[0], declared_type)
    )
