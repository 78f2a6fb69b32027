"""Data quality audit tests on inputs small enough to verify by hand."""

from collections import Counter

from sellerhouse.model.tables import open_tables
from sellerhouse.quality import keys, orders, queries
from sellerhouse.schemas import ORDER_COLUMNS
from sellerhouse.sources.parquet import read_table
from tests.small_shop import order
from tests.support import assert_rows, index_by_key, frame


def test_null_key_counts_as_duplicate(spark):
    rows = [("a", 1), ("a", 1), ("b", 1), ("b", None), ("c", 1), (None, 1)]
    key_profile = keys.profile_key(
        frame(spark, "id string, size int", rows), ["id"]
    ).first()
    assert key_profile.asDict() == {
        "row_count": 6,
        "null_key_rows": 1,
        "distinct_keys": 3,
        "duplicate_rows": 3,
        "repeated_keys": 2,
        "conflicting_keys": 1,
    }


def test_orphans_are_counted_per_order_line(spark, small):
    assert_rows(queries.orphan_sellers(spark, small), [(8, 1, 0, 1)])
    assert_rows(queries.orphan_products(spark, small), [(8, 2, 0, 1)])


def test_revenue_bridge_reconciles_with_mart(spark, odd):
    steps = index_by_key(queries.revenue_bridge(spark, odd), "step")
    mart_rows = open_tables(spark, odd)["seller_kpis"].collect()
    assert steps["mart"].revenue == sum(row.total_revenue or 0 for row in mart_rows)


def test_dropped_orders_include_reason(spark):
    newer = order("o1", delivered="01-09")
    older = order("o1", "shipped")
    raw_df = frame(
        spark, "raw_orders", [newer, newer, newer, older, order("o2"), order(None)]
    )
    dropped_df = orders.get_dropped_duplicates(raw_df, orders.deduplicate(raw_df))
    assert_rows(
        dropped_df.select("order_id", "reason", "copies"),
        [("o1", "repeated_row", 2), ("o1", "older_version", 1), (None, "no_id", 1)],
    )


def test_deduplicated_and_quarantined_orders_reconcile_with_input(spark, odd, tmp_path):
    deduplicated_df = queries.orders_deduplicate(spark, odd, str(tmp_path)).select(
        *ORDER_COLUMNS
    )
    row_counts = Counter(map(tuple, deduplicated_df.collect()))
    for row in read_table(
        spark, str(tmp_path / "quarantine"), "dropped_orders"
    ).collect():
        row_counts[row[: len(ORDER_COLUMNS)]] += row.copies
    assert row_counts == Counter(
        map(tuple, open_tables(spark, odd)["raw_orders"].collect())
    )
    assert_rows(
        orders.deduplicate(deduplicated_df).select(*ORDER_COLUMNS), deduplicated_df
    )
