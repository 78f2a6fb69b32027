"""File system helpers that use Spark's Hadoop configuration."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI.

    The catalog needs a qualified URI because it resolves relative paths against its own directory.
    """
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files, from Spark's file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        leaf.relation() for leaf in leaf_nodes if leaf.nodeName() == "LogicalRelation"
    )
    return sum(relation.sizeInBytes() for relation in relations)
