"""Utilities that limit scratch disk usage in long-running, shuffle-heavy jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sellerhouse.session import unique_name, new_scratch_path
from sellerhouse.sources.files import resolve

MAX_WAVES = 6
# A shuffle smaller than this does not justify another scan of the input.
WAVE_SHUFFLE_BYTES = 256 << 20

# With large rows, the Parquet writer must check its buffer size often to keep row groups small.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

MaterializeFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, **write_options: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and release its shuffle files."""
    return _write_and_reload(
        rows, new_scratch_path(rows.sparkSession, "settled"), write_options
    )


@contextmanager
def scratch_store(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a variant of ``materialize`` for large rows, backed by a directory deleted on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda rows: _write_and_reload(
            rows, f"{scratch_dir}/{unique_name('rows')}", LARGE_ROW_WRITE_OPTIONS
        )
    finally:
        fs, hadoop_path = resolve(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def resolve_num_waves(shuffle_bytes: float, wanted: int | None = None) -> int:
    """Return the number of waves to split a job into: ``wanted``, or an estimate from shuffle size.

    Only one wave's shuffle files are on disk at a time, at the cost of one input scan per wave.
    The number of waves does not affect results.
    """
    if wanted is not None and wanted < 1:
        raise ValueError("waves must be positive")
    return wanted or min(int(shuffle_bytes // WAVE_SHUFFLE_BYTES) + 1, MAX_WAVES)


def _write_and_reload(
    rows: DataFrame, path: str, write_options: dict[str, str]
) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        rows.write.options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
