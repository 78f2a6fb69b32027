"""Generic operator tests against brute-force Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from sellerhouse.operators import ordered
from sellerhouse.operators.batches import split_by_arrival_time
from sellerhouse.operators.components import connected_components
from sellerhouse.operators.cooccurrence import find_frequent_pairs
from sellerhouse.operators.effects import estimate_factor_effects
from sellerhouse.operators.joins import spread_join
from tests.brute_force import find_connected_components, fit_ridge_effects
from tests.small_shop import at
from tests.support import assert_rows, frame

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def numbers():
    """Return skewed (key, position, value) rows with a hot key that spans many partitions."""
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None, None, "a", "b", "c"]
    return [
        (rng.choice(keys), n, rng.choice([None, *range(-20, 20)])) for n in range(400)
    ]


def get_non_null_values(rows, key, end_index=None):
    return [v for k, _, v in rows[:end_index] if k == key and v is not None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_spread_join_matches_standard_join(spark, how, nulls_match):
    left = frame(spark, "key string, a int", [("x", 1), ("x", 1), ("y", 2), (None, 3)])
    right = frame(spark, "key string, b int", [("x", 4), ("x", 5), ("z", 6), (None, 7)])
    condition = left.key.eqNullSafe(right.key) if nulls_match else left.key == right.key
    expected_df = left.join(right, condition, how).drop(right.key)
    assert_rows(spread_join(left, right, "key", how, nulls_match), expected_df)


def test_running_aggregates_accumulate_across_partitions(spark, numbers):
    value_col = col("value")
    result_df = ordered.with_running_aggregates(
        frame(spark, "key string, n int, value int", numbers),
        ["key"],
        ["n"],
        so_far=ordered.sum_before(value_col),
        peak=ordered.max_before(value_col),
        total=ordered.group_sum(value_col),
    )
    expected = []
    for key, n, value in numbers:
        preceding = get_non_null_values(numbers, key, n)
        aggregates = (
            sum(preceding),
            max(preceding, default=None),
            sum(get_non_null_values(numbers, key)),
        )
        expected.append((key, n, value, *aggregates))
    assert_rows(result_df, expected)


def test_quantiles_are_exact(spark, numbers):
    df = frame(spark, "key string, n int, value int", numbers)
    result_df = (
        ordered.value_positions(df, ["key"], "value")
        .groupBy("key")
        .agg(ordered.median("value"), ordered.quantile("value", Fraction(9, 10)))
    )
    groups = {key: sorted(get_non_null_values(numbers, key)) for key, _, _ in numbers}
    expected = [
        (k, statistics.median(v), v[(9 * len(v) - 1) // 10]) for k, v in groups.items()
    ]
    assert_rows(result_df, expected)


def test_ties_share_a_rank_and_null_ranks_last(spark, numbers):
    df = frame(spark, "key string, n int, value int", numbers)
    expected = [
        (
            key,
            n,
            value,
            1
            + sum(
                value is None or other > value
                for other in get_non_null_values(numbers, key)
            ),
        )
        for key, n, value in numbers
    ]
    assert_rows(ordered.with_ranks(df, ["key"], rank="value"), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, 1001 + n) for n in range(200)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    edges = path_edges + star_edges + random_edges + path_edges[:5]
    components = defaultdict(set)
    for node, component in connected_components(
        frame(spark, "a int, b int", edges)
    ).collect():
        components[component].add(node)
    assert set(map(frozenset, components.values())) == set(
        find_connected_components(edges).values()
    )


@pytest.mark.parametrize("tile_items", [4, 512])
def test_frequent_pairs_are_counted_across_basket_sizes(spark, tile_items):
    rng = random.Random(9)
    baskets = [
        sorted(rng.sample(range(60), size)) for size in [55, 30, 30, 1, *[3] * 60]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows(
        find_frequent_pairs(
            frame(spark, "basket int, item int", basket_items), tile_items
        ),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n > 1
        ],
    )


def test_large_basket_does_not_cause_pair_explosion(spark):
    large_basket = [(0, item) for item in range(100_000)]
    two_item_baskets = [(1 + item // 2, item) for item in range(100_000)]
    pairs_df = find_frequent_pairs(
        frame(spark, "basket int, item int", large_basket + two_item_baskets)
    )
    assert_rows(
        pairs_df.groupBy(col("b") - col("a"), "shared").count(), [(1, 2, 50_000)]
    )


def test_factor_effects_converge_for_large_weakly_connected_levels(spark):
    rng = np.random.default_rng(2)
    sizes = {
        (level, control): 1 for level in range(6) for control in range(level, level + 3)
    }
    sizes |= {(0, 0): 10**6, (5, 7): 10**5}
    cells = [(*cell, n, n * rng.normal()) for cell, n in sizes.items()]
    effects = estimate_factor_effects(
        frame(spark, "level int, control int, n int, total double", cells), 10
    )
    assert_rows(effects, fit_ridge_effects(cells, 10).items(), tolerance=1e-7)


def test_batches_follow_arrival_order_and_preserve_all_rows(spark):
    timestamps = [at("01-01"), at("01-02"), at("01-03"), at("01-04"), None]
    batches = split_by_arrival_time(
        frame(spark, "at timestamp_ntz", zip(timestamps)), "at", 3
    )
    assert [{row.at for row in batch.collect()} for batch in batches] == [
        {timestamps[0]},
        {timestamps[1]},
        set(timestamps[2:]),
    ]
