"""Tests for single-request reports on the small dataset."""

from datetime import date

import pytest

from sellerhouse.model.tables import MART_INPUTS, open_tables
from sellerhouse.reports import fulfillment, sales, sellers
from sellerhouse.sources.parquet import pin
from tests.support import assert_rows, frame


@pytest.fixture(scope="module")
def tables(spark, small):
    return open_tables(spark, small)


@pytest.fixture(scope="module")
def mart(tables):
    return pin(tables["seller_kpis"])


@pytest.mark.parametrize(
    ("measure", "ranking"),
    [
        ("total_revenue", ["s1", "s2", "s3"]),
        ("order_count", ["s2", "s1", "s3"]),
        ("on_time_rate", ["s3", "s1", "s2"]),
        ("avg_review_score", ["s1", "s2", "s3"]),
    ],
)
def test_top_sellers_sorts_by_measure(mart, measure, ranking):
    rows = sellers.top_sellers(mart, sort_by=measure).collect()
    assert [(row.position, row.seller_id) for row in rows] == list(
        enumerate(ranking, 1)
    )


@pytest.mark.parametrize(("limit", "rows"), [(0, 0), (2, 2), (100, 3)])
def test_top_sellers_respects_limit(mart, limit, rows):
    assert sellers.top_sellers(mart, limit).count() == rows


@pytest.mark.parametrize(
    "arguments",
    [{"limit": -1}, {"limit": 101}, {"sort_by": "avg_item_price"}, {"sort_by": ""}],
)
def test_top_sellers_rejects_invalid_arguments(mart, arguments):
    with pytest.raises(ValueError):
        sellers.top_sellers(mart, **arguments)


def test_rejected_requests_include_reason(spark):
    requests = [
        {"request_id": 1, "route": "top"},
        {"request_id": 2, "route": "top", "row_limit": 101},
        {"request_id": 3, "route": "top", "sort_by": "Total_revenue"},
        {"request_id": 4, "route": "detail", "row_limit": -1},
    ]
    rejected_df = sellers.get_rejected_top_requests(
        frame(spark, "report_requests", requests)
    )
    reasons_df = rejected_df.select("request_id", "reason")
    assert_rows(reasons_df, [(2, "limit_out_of_range"), (3, "unknown_measure")])


@pytest.mark.parametrize(
    ("seller", "found"), [("s1", 1), ("S1", 0), ("s4", 0), ("s9", 0)]
)
def test_seller_detail_returns_only_known_sellers_with_sales(mart, seller, found):
    detail_df = sellers.seller_detail(mart, seller)
    assert (detail_df.columns, detail_df.count()) == (mart.columns, found)


@pytest.mark.parametrize(
    ("state", "answer"),
    [
        (None, ("all", 0.5, -2.0, 8)),
        ("", ("all", 0.5, -2.0, 8)),
        ("SP", ("SP", 0.5, -2.4, 4)),
        ("RJ", ("RJ", 1.0, 0.0, 1)),
        ("MG", ("MG", None, None, 0)),
    ],
)
def test_fulfillment_summary(tables, state, answer):
    lines_df = tables["fact_order_items"]
    sellers_df = tables["dim_seller"]
    assert_rows(fulfillment.fulfillment_summary(lines_df, sellers_df, state), [answer])


def test_overall_fulfillment_can_count_distinct_orders(tables):
    summary_df = fulfillment.overall_fulfillment(
        tables["fact_order_items"], distinct_orders=True
    )
    assert summary_df.first().order_count == 6


def test_headline_kpis_are_not_averages_of_seller_kpis(tables):
    kpis_df = sales.headline_kpis(*tables.pick(MART_INPUTS).values())
    assert_rows(kpis_df, [(3, 0.5, 2.75)])


def test_revenue_range_end_date_is_inclusive(tables):
    revenue_df = sales.revenue_in_range(
        tables["fact_order_items"], date(2018, 1, 1), date(2018, 2, 1)
    )
    assert_rows(revenue_df, [("s1", 264, 3), ("s2", 88, 3), ("s9", 11, 1)])
