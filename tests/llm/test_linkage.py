"""Tests for connected components against a reference that merges sets one edge at a time."""

import random
from itertools import pairwise

import pytest

from sellerhouse.llm import linkage
from tests.support import frame

_RANDOM = random.Random(1)
GRAPHS = {
    "none": [],
    "loops, repeats and extreme ids": [
        (1, 1),
        (2, 3),
        (3, 2),
        (2, 3),
        (-(2**63), 2**63 - 1),
    ],
    "star": [(7, leaf) for leaf in range(300)],
    "sparse": [(_RANDOM.randrange(300), _RANDOM.randrange(300)) for _ in range(150)],
}


def table(spark, edges):
    return frame(spark, "a bigint, b bigint", edges).repartition(3)


def compute_expected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return sorted(map(sorted, set(components.values())))


def group_by_label(labels_df):
    components = {}
    for doc_id, label in labels_df.collect():
        components.setdefault(label, []).append(doc_id)
    assert all(label in members for label, members in components.items())
    return sorted(map(sorted, components.values()))


@pytest.mark.parametrize("shape", GRAPHS)
def test_finds_components_across_chunks_and_tasks(spark, shape):
    labels_df = linkage.find_connected_components(
        table(spark, GRAPHS[shape]), chunk_links=20
    )
    assert group_by_label(labels_df) == compute_expected_components(GRAPHS[shape])


def test_shuffled_path_graph_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_map_partitions = linkage.map_partitions

    def spy_map_partitions(*args, **kwargs):
        calls.append(1)
        return original_map_partitions(*args, **kwargs)

    monkeypatch.setattr(linkage, "map_partitions", spy_map_partitions)
    edges = random.Random(2).sample(list(pairwise(range(2000))), 1999)
    labels_df = linkage.find_connected_components(table(spark, edges), chunk_links=16)
    assert group_by_label(labels_df) == [list(range(2000))]
    assert len(calls) <= 20


def test_incremental_edges_merge_components_and_add_documents(spark):
    initial_edges = [(1, 2), (3, 4), (5, 6)]
    labels_df = linkage.find_connected_components(table(spark, initial_edges))
    labels_by_id = dict(labels_df.collect())
    new_edges = [(labels_by_id[1], labels_by_id[3]), (labels_by_id[5], 7), (8, 9)]
    merged_df = linkage.merge_components(labels_df, table(spark, new_edges))
    assert group_by_label(merged_df) == compute_expected_components(
        initial_edges + new_edges
    )
