"""Helpers for building inputs and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id

from sellerhouse.definitions import prepend_dependency_ctes
from sellerhouse.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# Disable auto broadcast joins and partition coalescing so small inputs behave like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# AQE thresholds for splitting skewed partitions, scaled down for test data.
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def sample_folder(scale: str) -> str:
    """Return the directory of the sample dataset for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame, where ``schema`` is an input table name or a DDL string."""
    columns = INPUT_SCHEMAS.get(schema) or dict(
        column.split(" ") for column in schema.split(", ")
    )
    ddl = ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
    return spark.createDataFrame(arrow_table(columns, rows), ddl)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Inject a failure into any task that evaluates the DataFrame's rows."""
    return df.where(assert_true(spark_partition_id() < 0, "planned failure").isNull())


def write_inputs(
    directory: Path, tables: Mapping[str, Iterable[Mapping | Sequence]]
) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, columns in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def run_sql(source_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query on the input tables. It may reference the library's SQL definitions."""
    with _connect(source_dir) as connection:
        return connection.execute(prepend_dependency_ctes(query)).fetchall()


def assert_matches_sql(actual: DataFrame, source_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the result of a self-contained query."""
    with _connect(source_dir) as connection:
        schema = connection.execute(f"DESCRIBE {query}").fetchall()
        expected = connection.execute(query).fetchall()
    dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in schema
    ]
    assert actual.dtypes == dtypes
    assert_rows(actual, expected)


def assert_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert that rows match in any order, counting duplicates. Only floats use ``tolerance``."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def index_by_key(df: DataFrame, key: str) -> dict[Any, Any]:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"(?m)^\+- == Initial Plan ==", plan)[0]


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Execute a DataFrame and return its total uncompressed shuffle size in bytes."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    sizes = re.findall(r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)", plan.getvalue())
    return sum(float(number) * 1024 ** "BKMG".index(unit) for number, unit in sizes)


def get_compression_codecs(directory: Path | str) -> set[str]:
    """Return the compression codecs of the non-empty Parquet files under a directory."""
    footers = map(pq.read_metadata, get_parquet_mtimes(directory))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def get_parquet_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each Parquet part file under a directory to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _connect(source_dir: str):
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
