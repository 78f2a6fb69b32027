"""Connected components of a document graph, using one shuffle per iteration.

Each task processes its edges in bounded chunks and contracts every local component to one root
node, its ``hub``. Hubs that share a document are then connected, and the next iteration processes
only those edges. Hubs are chosen by a hash that is reseeded in each iteration, so even a chain
whose edges are all in different tasks shrinks by a constant factor on average.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from sellerhouse.llm.scratch import materialize
from sellerhouse.llm.tasks import Columns, map_partitions
from sellerhouse.llm.words import hash_columns
from sellerhouse.operators.joins import replicated, spread_join

EDGES_PER_CHUNK = 1 << 20


def find_connected_components(
    edges: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign each ``doc_id`` in ``edges`` a ``label``: the id of some document in its component.

    ``edges`` must have two non-null id columns. Duplicate edges and self-loops are allowed.
    """
    edges = edges.toDF("a", "b")
    iteration_labels: list[DataFrame] = []
    while not edges.isEmpty():
        contract = partial(
            _contract_partition, seed=len(iteration_labels), chunk_links=chunk_links
        )
        hubs = map_partitions(
            edges, contract, "doc_id bigint, hub bigint", sized_by=None
        )
        # Each document contributes at most one row per chunk, regardless of its degree.
        label = F.min("hub").over(Window.partitionBy("doc_id"))
        labelled_hubs = materialize(
            hubs.repartition("doc_id").distinct().withColumn("label", label)
        )
        iteration_labels.append(labelled_hubs.where("hub = label").drop("hub"))
        edges = (
            labelled_hubs.where("hub != label").select("hub", "label").toDF("a", "b")
        )
    if not iteration_labels:
        return edges.toDF("doc_id", "label")
    return reduce(
        lambda acc, labels: materialize(_relabel(labels, acc)),
        reversed(iteration_labels),
    )


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a ``find_connected_components`` result with edges between labels or new documents."""
    if edges.isEmpty():
        return labels
    merged = find_connected_components(edges)
    return materialize(_relabel(labels, merged).union(merged).distinct())


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = spread_join(
        labels, replicated(label_mapping.toDF("label", "later")), "label", "left"
    )
    return joined.select("doc_id", coalesce("later", "label").alias("label"))


def _contract_partition(
    batches: Iterator[pa.RecordBatch], seed: int, chunk_links: int
) -> Iterator[Columns]:
    buffer, num_edges = [], 0
    for batch in batches:
        for offset in range(0, len(batch), chunk_links):
            buffer.append(batch.slice(offset, chunk_links))
            num_edges += len(buffer[-1])
            if num_edges >= chunk_links:
                yield _contract(pa.Table.from_batches(buffer), seed)
                buffer, num_edges = [], 0
    if buffer:
        yield _contract(pa.Table.from_batches(buffer), seed)


def _contract(edges: pa.Table, seed: int) -> Columns:
    """Map each document in ``edges`` to the one with the lowest hash in its local component."""
    ids = np.concatenate((edges["a"].to_numpy(), edges["b"].to_numpy()))
    # The hash is collision-free for a given seed, so it both identifies and orders the ids.
    hashes = hash_columns([np.full(len(ids), seed, np.uint64), ids.view(np.uint64)])
    _, first_indices, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    endpoints = ranks.reshape(2, -1)
    roots = np.arange(len(first_indices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        endpoints = roots[endpoints]
    return {"doc_id": ids[first_indices], "hub": ids[first_indices][roots]}
