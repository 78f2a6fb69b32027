"""Read and write Parquet tables stored at ``<folder>/<name>.parquet``."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sellerhouse.schemas import INPUT_SCHEMAS, ddl
from sellerhouse.session import run_concurrently, new_scratch_path

# For tables that consist mostly of IDs, which compress poorly with Spark's default codec.
HIGH_COMPRESSION_CODEC = "zstd"


def table_path(folder: str, name: str) -> str:
    """Return the path of a table within a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without triggering a Spark job."""
    return spark.read.schema(ddl(INPUT_SCHEMAS[name])).parquet(table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table by name, inferring its schema."""
    return spark.read.parquet(table_path(folder, name))


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view for use in ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
    codec: str | None = None,
) -> DataFrame:
    """Overwrite or append to a table, and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    mode = "append" if append else "overwrite"
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently, and return DataFrames that read them back."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, tables, lambda name: write_table(tables[name], folder, name)
    )


def write_measured(
    rows: DataFrame,
    folder: str,
    name: str,
    codec: str | None = None,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a table and collect aggregate metrics over its rows in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(key) for key, expr in aggregates.items())
    )
    return write_table(observed_df, folder, name, codec=codec), observation.get


def pin(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "pinned"), "rows")
