"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from sellerhouse.operators.joins import spread_join
from sellerhouse.session import new_scratch_path
from sellerhouse.sources.parquet import write_measured, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its nodes.

    ``edges`` has the columns ``a`` and ``b``. Each iteration merges every node into a nearby
    representative and connects the representatives. These are chosen by a newly seeded hash, so
    any graph shrinks by a constant factor on average, and even a long chain needs only O(log n)
    iterations (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020). No step collects an
    adjacency list or a whole component. Each iteration is materialized, so losing an executor
    recomputes only one iteration.
    """
    scratch_dir = new_scratch_path(edges.sparkSession, "components")
    contractions: list[DataFrame] = []
    while True:
        iteration = len(contractions)
        edges, metrics = write_measured(
            _simplify_edges(edges), scratch_dir, f"edges_{iteration}", left=count("*")
        )
        if not metrics["left"]:
            break
        representatives = write_table(
            _find_representatives(edges, seed=iteration),
            scratch_dir,
            f"leaders_{iteration}",
        )
        contractions.append(representatives)
        edges = _relabel(_relabel(edges, "a", representatives), "b", representatives)

    labels = contractions.pop() if contractions else edges
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "leader", labels)
    return labels.toDF("node", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.where(col("a") != col("b")).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose a representative within two hops of each node.

    The candidates are the node's lowest-hash neighbour and that neighbour's lowest-hash neighbour.
    The lower hash is chosen. The second hop lets all leaves of a hub merge in one iteration.
    """
    symmetric_edges = edges.union(edges.select("b", "a"))
    sort_key = struct(xxhash64(lit(seed), "b").alias("hash"), col("b").alias("id"))
    first_hops = symmetric_edges.groupBy(col("a").alias("node")).agg(
        F.min(sort_key).alias("near")
    )
    candidates = spread_join(
        first_hops.withColumn("via", col("near.id")),
        first_hops.toDF("via", "far"),
        "via",
    )
    return candidates.select("node", least("near", "far")["id"].alias("leader"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using a two-column mapping, leaving unmapped values unchanged."""
    mapped = spread_join(df, mapping.toDF(column, "_new"), column, "left")
    return mapped.withColumn(column, coalesce("_new", column)).select(*df.columns)
