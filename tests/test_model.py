"""Star schema and data mart tests against hand-computed values for the small dataset."""

from datetime import date
from decimal import Decimal

import pytest

from sellerhouse.model import queries
from sellerhouse.model.tables import open_tables
from tests.support import assert_rows, index_by_key


@pytest.fixture
def tables(spark, small):
    return open_tables(spark, small)


def test_durations_use_calendar_days_and_on_time_flag_uses_timestamps(tables):
    measures_df = tables["fact_orders"].select(
        "order_id", "delivery_delay_days", "delivered_on_time", "fulfillment_days"
    )
    assert_rows(
        measures_df,
        [
            ("o1", -5, True, 4),
            ("o2", 0, False, 8),
            ("o3", None, None, None),
            ("o4", 0, True, 10),
            ("o5", None, False, 5),
            ("o6", 3, False, 13),
            ("o7", None, None, None),
        ],
    )


def test_orphan_items_are_dropped_and_null_freight_gives_null_total(tables):
    totals_df = (
        tables["fact_order_items"]
        .where("order_id >= 'o5'")
        .select("order_id", "item_total")
    )
    assert_rows(totals_df, [("o5", Decimal(11)), ("o6", None)])


def test_keeps_latest_review_and_breaks_ties_by_highest_score(tables):
    scores_df = tables["fact_reviews"].select("order_id", "review_score")
    assert_rows(scores_df, [("o1", 5), ("o2", 3), ("o6", 1), ("o7", 2)])


def test_payment_count_includes_null_values(tables):
    assert_rows(
        tables["fact_payments"], [("o1", 275, 2), ("o2", 44, 1), ("o3", None, 1)]
    )


def test_category_falls_back_to_untranslated_name(tables):
    categories_df = tables["dim_product"].select("product_id", "category_english")
    assert_rows(categories_df, [("p1", "books"), ("p2", "jogos"), ("p3", None)])


def test_dim_date_has_no_gaps_and_weeks_start_on_sunday(tables):
    days = index_by_key(tables["dim_date"], "date_key")
    assert (len(days), min(days), max(days)) == (33, date(2018, 1, 1), date(2018, 2, 2))
    assert days[date(2018, 1, 7)][1:] == (2018, 1, 7, 0)


def test_mart_weights_by_order_line_and_counts_undelivered_as_not_on_time(tables):
    assert_rows(
        tables["seller_kpis"].drop("seller_city"),
        [
            ("s1", "SP", 2, 264, 80, 2 / 3, -10 / 3, 13 / 3),
            ("s2", "SP", 3, 88, 140 / 3, 1 / 3, -1, 3),
            ("s3", "RJ", 1, 22, 20, 1, 0, None),
        ],
    )


def test_rebuild_overwrites_existing_table(spark, small, odd, tmp_path):
    queries.dim_seller(spark, odd, str(tmp_path))
    queries.dim_seller(spark, small, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "dim_seller.parquet")).count() == 4


def test_enriched_lines_are_registered_in_catalog_with_or_without_broadcast(
    spark, small
):
    expected = queries.order_lines_enriched(spark, small, table="wide_lines").collect()
    queries.order_lines_enriched(
        spark, small, table="wide_lines", replicate_sellers=True
    )
    assert len(expected) == 7
    assert_rows(spark.table("wide_lines"), expected)
