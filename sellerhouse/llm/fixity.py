"""Fixity audits of web archive replicas using Merkle trees.

Record hashes roll up into offset ranges, larger ranges, files, file buckets and a single root.
A node's path depends only on file names and offsets, so all replicas share the same tree layout
regardless of corrupt or missing data. Each site can build its own tree. An audit reads only the
trees, and at each level compares only the children of nodes that differ.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    expr,
    floor,
    format_string,
    greatest,
    isnull,
    lit,
    md5,
    nullif,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from sellerhouse.llm.warc import scan_archive
from sellerhouse.operators.joins import semi_join
from sellerhouse.session import run_concurrently, new_scratch_path
from sellerhouse.sources.parquet import pin, read_table, write_table

# Bytes covered per node at each of the two levels below a file.
RANGE_BYTES = (64 << 20, 256 << 10)

# A leaf's path consists of the file bucket, file, byte ranges and offset.
_TREE_DEPTH = len(RANGE_BYTES) + 3
# Each file also has a leaf for its stored size, which accounts for bytes outside any record.
_SIZE_OFFSET = -1
_LEAF_COLUMNS = ("file", "offset", "length", "record_id", "url", "sha256", "intact")


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored as one ``path`` and ``hash`` table per level. Level 0 is the root."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, spark: SparkSession, archive: str, folder: str) -> "MerkleTree":
        """Build an archive's tree. The root is written last, so only complete trees have one."""
        nodes = write_table(
            _build_leaves(scan_archive(spark, archive)), folder, f"level_{_TREE_DEPTH}"
        )
        for depth in reversed(range(_TREE_DEPTH)):
            child = concat_ws(":", element_at("path", -1), "hash")
            digest = sha2(array_join(sort_array(collect_list(child)), "\n"), 256)
            parents = nodes.groupBy(_ancestor_path(depth).alias("path")).agg(
                digest.alias("hash")
            )
            nodes = write_table(parents, folder, f"level_{depth}")
        return cls(spark, folder)

    def root(self) -> str | None:
        """Return the root hash, or None if the archive is empty."""
        row = self.level(0).first()
        return row["hash"] if row else None

    def level(self, depth: int) -> DataFrame:
        """Return all nodes at ``depth``."""
        return read_table(self.spark, self.folder, f"level_{depth}")

    def children(self, parents: DataFrame, depth: int) -> DataFrame:
        """Return the nodes at ``depth`` whose parent path is in ``parents``."""
        nodes = self.level(depth).withColumn("parent", _ancestor_path(depth - 1))
        return semi_join(nodes, parents.select(col("path").alias("parent")), "parent")


def audit_replicas(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Build the trees of two archives concurrently and compare them with ``locate_differences``."""
    archives = {"first": first, "second": second}
    scratch_dir = new_scratch_path(spark, "fixity")
    trees = run_concurrently(
        spark,
        archives,
        lambda name: MerkleTree.build(spark, archives[name], f"{scratch_dir}/{name}"),
    )
    return locate_differences(*trees.values())


def locate_differences(first: MerkleTree, second: MerkleTree) -> DataFrame:
    """Return one row per difference, with ``file``, ``finding``, ``record_id`` and ``url``.

    A record is ``altered``, ``missing`` from the second replica, ``extra`` in it, or only
    ``moved`` by earlier corruption. A file whose stored size differs also gets a ``resized`` row.
    Each side's ``offset`` and ``length`` identify the bytes to repair, and ``intact`` indicates
    which side to repair from. Records with the same id are paired in file order. For identical
    archives, including empty ones, the result is empty and only the roots are read.
    """
    mismatches = first.level(0).union(second.level(0))
    if first.root() == second.root():
        return _classify_differences(
            *(tree.level(_TREE_DEPTH).limit(0) for tree in (first, second))
        )
    for depth in range(1, _TREE_DEPTH + 1):
        first_nodes, second_nodes = (
            tree.children(mismatches, depth) for tree in (first, second)
        )
        replica_counts = first_nodes.union(second_nodes).groupBy("path", "hash").count()
        mismatches = pin(replica_counts.where("count = 1").select("path"))
    return _classify_differences(
        *(semi_join(nodes, mismatches, "path") for nodes in (first_nodes, second_nodes))
    )


def _build_leaves(records: DataFrame) -> DataFrame:
    file_sizes = records.where("offset = 0").select(
        "file", lit(_SIZE_OFFSET).alias("offset"), col("file_size").alias("length")
    )
    leaves = records.select(*_LEAF_COLUMNS).unionByName(
        file_sizes, allowMissingColumns=True
    )
    offset = greatest("offset", lit(0))
    path_parts = [*(floor(offset / size) for size in RANGE_BYTES), col("offset")]
    bucket = substring(md5("file"), 1, 3)
    path = array(
        bucket, col("file"), *(format_string("%016d", part) for part in path_parts)
    )
    digest = sha2(concat_ws(" ", lit("leaf"), "offset", "length", "sha256"), 256)
    return leaves.select(path.alias("path"), digest.alias("hash"), *_LEAF_COLUMNS)


def _ancestor_path(depth: int) -> Column:
    return F.slice("path", 1, depth)


def _classify_differences(
    first_leaves: DataFrame, second_leaves: DataFrame
) -> DataFrame:
    def add_join_keys(leaves: DataFrame, side: str) -> DataFrame:
        key = struct(
            "file", "record_id", (col("offset") == _SIZE_OFFSET).alias("is_size")
        )
        occurrence = row_number().over(Window.partitionBy(key).orderBy("offset"))
        return leaves.select(
            key.alias("name"),
            occurrence.alias("nth"),
            struct(*_LEAF_COLUMNS).alias(side),
        )

    joined = add_join_keys(first_leaves, "first").join(
        add_join_keys(second_leaves, "second"), ["name", "nth"], "full"
    )
    finding = (
        when(col("name.is_size"), "resized")
        .when(isnull("second"), "missing")
        .when(isnull("first"), "extra")
        .when(
            expr("first.sha256 = second.sha256 AND first.length = second.length"),
            "moved",
        )
        .otherwise("altered")
    )
    detail_columns = (
        column
        for side in ("first", "second")
        for column in (
            nullif(col(f"{side}.offset"), lit(_SIZE_OFFSET)).alias(f"{side}_offset"),
            col(f"{side}.length").alias(f"{side}_length"),
            col(f"{side}.intact").alias(f"{side}_intact"),
        )
    )
    url = coalesce("first.url", "second.url").alias("url")
    return joined.select(
        "name.file", finding.alias("finding"), "name.record_id", url, *detail_columns
    )
