"""Tests for analytics with no SQL definition: graph, regression and approximate queries."""

import math
from collections import Counter, defaultdict

import pytest

from sellerhouse.analytics import queries, sketches
from tests.brute_force import find_connected_components, fit_ridge_effects
from tests.support import assert_rows, index_by_key, run_sql


@pytest.fixture(params=["odd", "sample", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(approx_df, exact_rows, key_width):
    """Assert that keys and line counts are exact, and both estimates are within 5% or 2."""
    estimates = {
        row[: key_width + 1]: row[key_width + 1 :] for row in approx_df.collect()
    }
    assert set(estimates) == {row[: key_width + 1] for row in exact_rows}
    for row in exact_rows:
        assert estimates[row[: key_width + 1]] == pytest.approx(
            row[key_width + 1 :], rel=0.05, abs=2
        )


def test_competitor_groups(spark, source):
    offers = run_sql(
        source,
        "SELECT DISTINCT seller_id, product_id FROM raw_order_items WHERE seller_id NOTNULL",
    )
    sellers_by_product = defaultdict(set)
    for seller, product in offers:
        sellers_by_product[product].add(seller)
    sellers_by_product.pop(None, None)
    edges = [
        (a, b)
        for sellers in sellers_by_product.values()
        for a in sellers
        for b in sellers
    ]
    groups = find_connected_components(
        [*edges, *((seller, seller) for seller, _ in offers)]
    )
    shared_product_counts = Counter(
        s
        for sellers in sellers_by_product.values()
        if len(sellers) > 1
        for s in sellers
    )
    assert_rows(
        queries.seller_competitor_groups(spark, source),
        [
            (seller, min(group), len(group), shared_product_counts[seller])
            for seller, group in groups.items()
        ],
    )


def test_adjusted_delivery_days(spark, source):
    deliveries = run_sql(
        source,
        """-- uses: seller_orders, one_row_per_customer
        SELECT seller_id, customer_prefix, delivered_at::DATE - purchased_at::DATE AS took
        FROM seller_orders JOIN one_row_per_customer USING (customer_id)
        WHERE customer_prefix IS NOT NULL AND took >= 0""",
    )
    mean = sum(days for *_, days in deliveries) / max(len(deliveries), 1)
    effects = fit_ridge_effects(
        [
            (seller, zip_prefix, 1, days - mean)
            for seller, zip_prefix, days in deliveries
        ],
        10,
    )
    expected = []
    for seller, effect in effects.items():
        seller_days = [days for seller_id, _, days in deliveries if seller_id == seller]
        expected.append(
            (
                seller,
                len(seller_days),
                sum(seller_days) / len(seller_days),
                mean + effect,
            )
        )
    assert_rows(queries.seller_adjusted_delivery_days(spark, source), expected)


def test_seller_reach(spark, source):
    exact_rows = run_sql(
        source,
        """-- uses: order_lines
        SELECT seller_id, count(DISTINCT line), count(DISTINCT order_id),
               count(DISTINCT customer_unique_id)
        FROM (SELECT *, row_number() OVER () AS line FROM order_lines)
        LEFT JOIN raw_customers USING (customer_id) WHERE seller_id IS NOT NULL GROUP BY ALL""",
    )
    assert_estimates_within_tolerance(
        queries.approx_seller_reach(spark, source), exact_rows, key_width=1
    )


def test_active_seller_rollup(spark, source):
    exact_rows = run_sql(
        source,
        """-- uses: order_lines
        SELECT grain, date_trunc(nullif(grain, 'all'), purchase_date)::DATE, count(),
               count(DISTINCT seller_id), count(DISTINCT order_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year', 'all']) AS grain FROM order_lines)
        WHERE purchase_date IS NOT NULL GROUP BY ALL""",
    )
    assert_estimates_within_tolerance(
        queries.approx_active_seller_rollup(spark, source), exact_rows, key_width=2
    )


def test_delivery_quantiles(spark, source):
    durations = run_sql(
        source,
        """-- uses: order_lines
        SELECT seller_id, list_sort(list(
            (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 3.6e9))
        FROM order_lines
        WHERE seller_id IS NOT NULL AND order_delivered_customer_date >= order_purchase_timestamp
        GROUP BY ALL""",
    )
    estimates = index_by_key(
        queries.approx_delivery_quantiles(spark, source), "seller_id"
    )
    assert {s: row.line_count for s, row in estimates.items()} == {
        s: len(h) for s, h in durations
    }
    for seller, hours in durations:
        for name, quantile in sketches.DELIVERY_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(hours)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(hours)) + 1, len(hours))
            assert hours[min_rank - 1] <= estimates[seller][name] <= hours[max_rank - 1]


def test_frequent_keys(spark, source):
    expected = []
    for column in ("seller_id", "product_id"):
        values = run_sql(
            source, f"SELECT {column} FROM raw_order_items WHERE {column} NOTNULL"
        )
        counts = Counter(value for (value,) in values)
        expected += [
            (column, v, n, len(values))
            for v, n in counts.items()
            if n * 500 >= len(values)
        ]
    assert_rows(queries.approx_frequent_keys(spark, source), expected)


def test_finds_key_at_frequency_threshold_in_long_tail(spark):
    keys_df = spark.range(0, 100_000, 1, 7).selectExpr(
        "if(id % 500 = 0, 'hot', string(id)) AS key"
    )
    assert_rows(
        sketches.find_frequent_keys(keys_df, ["key"]), [("key", "hot", 200, 100_000)]
    )
