"""Spark session setup, shared scratch paths and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results. Skewed joins rely on the first two, both Spark defaults.
SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Hot keys compress well, so skewed partitions look smaller than they are. Lower the thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer shuffled hash join to sort-merge join when every partition is small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single build generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sellerhouse") -> SparkSession:
    """Return the active session or create one. The caller sets master, memory and partitions."""
    builder = SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that every executor can reach, below ``spark.checkpoint.dir``.

    Where that setting is missing, a local session falls back to a temporary folder. A cluster
    has no safe fallback, so there it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sellerhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{unique_name(prefix)}"


def unique_name(prefix: str) -> str:
    """Append a random suffix to ``prefix`` to make a directory or table name unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def run_concurrently(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``job(name)`` for all names concurrently, so small tables don't queue behind large ones.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    names = list(names)
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
