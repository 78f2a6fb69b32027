"""Tests that query results match their reference SQL definitions."""

import re

import pytest

from sellerhouse.definitions import list_definition_names, load_definition
from sellerhouse.registry import discover_queries
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in list_definition_names()
}

CORE_QUERIES = [
    "seller_kpis",
    "headline_kpis",
    "top_sellers",
    "seller_detail",
    "fulfillment_summary",
    "seller_revenue_in_range",
    "seller_late_streaks",
    "products_bought_together",
]
# These queries return rows even on empty input, or have to build a calendar with no input dates.
EMPTY_INPUT_QUERIES = [
    "dim_date",
    "headline_kpis",
    "fulfillment_by_state",
    "fulfillment_cube",
    "duplicate_key_audit",
    "orphan_key_audit",
    "raw_column_profile",
    "distribution_key_skew",
    "revenue_bridge",
    "warehouse_load",
    "date_range_backfill",
    "open_order_backlog",
    "stream_overdue_orders",
]


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_query_matches_sql_on_sample_data(spark, sample, name):
    assert_matches_sql(QUERIES[name](spark, sample), sample, load_definition(name))


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_matches_sql_on_empty_input(spark, empty, name):
    assert_matches_sql(QUERIES[name](spark, empty), empty, load_definition(name))
