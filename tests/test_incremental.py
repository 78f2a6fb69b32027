"""Tests that incremental jobs are idempotent, order-independent and match a full rebuild."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from sellerhouse.definitions import load_definition
from sellerhouse.incremental import lines, mart, orders, reviews
from sellerhouse.incremental.backfill import MonthlyOrders
from sellerhouse.incremental.changes import build_change_feed, build_current_tables
from sellerhouse.incremental.compaction import MonthlyLines, compact_and_report
from sellerhouse.model import star
from sellerhouse.model.tables import open_tables
from sellerhouse.operators.batches import split_by_arrival_time
from sellerhouse.plans.changes import ChangingTables
from sellerhouse.sources.journal import Journal
from sellerhouse.sources.versioned import VersionedTable
from tests.small_shop import SMALL_TABLES, item_update, order, order_delete, update
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_parquet_mtimes,
    frame,
    write_inputs,
)


@pytest.fixture
def tables(spark, odd):
    return open_tables(spark, odd)


def test_upsert_handles_out_of_order_and_replayed_batches(tables, odd, tmp_path):
    table = orders.init_order_table(tables["fact_orders"], str(tmp_path))
    older_batch, newer_batch = split_by_arrival_time(
        tables["order_updates"], "changed_at", 2
    )
    for batch in (newer_batch, older_batch, newer_batch):
        orders.upsert_orders(table, batch)
    assert_matches_sql(
        table.read().drop("changed_at"), odd, load_definition("fact_orders_upsert")
    )
    assert orders.get_pending_changes(table.read(), tables["order_updates"]).isEmpty()


def test_restated_lines_match_full_rebuild(spark, tables, tmp_path):
    items_df = tables["raw_order_items"]
    updates_df = tables["order_updates"]
    table = lines.get_line_table(spark, str(tmp_path)).overwrite(
        tables["fact_order_items"]
    )
    changed_df = star.fact_orders(orders.get_latest_updates(updates_df))
    current_df = star.fact_orders(
        orders.apply_order_updates(tables["raw_orders"], updates_df)
    )
    for _ in range(2):
        lines.restate_lines(table, items_df, tables["fact_orders"], changed_df)
        assert_rows(table.read(), star.fact_order_items(items_df, current_df))


def test_merge_reviews_is_idempotent(spark, tables, tmp_path):
    raw_df = tables["raw_reviews"]
    table = reviews.get_review_table(spark, str(tmp_path))
    table.overwrite(star.fact_reviews(raw_df.where("review_score = 3")))
    reviews.merge_reviews(table, raw_df)
    assert {row.action for row in reviews.merge_reviews(table, raw_df).collect()} == {
        "keep"
    }
    assert_rows(table.read(), tables["fact_reviews"])


def test_only_sellers_of_changed_orders_are_affected(spark, small):
    changes_df = frame(
        spark, "order_updates", [update(1, "03-01", "o3"), update(2, "03-01", "o7")]
    )
    items_df = open_tables(spark, small)["raw_order_items"]
    assert_rows(mart.find_affected_sellers(items_df, changes_df), [("s2",)])


def test_backfill_can_empty_partition_without_rewriting_other_files(spark, tmp_path):
    def make_fact_orders(**purchase_dates):
        rows = [order(order_id, bought=day) for order_id, day in purchase_dates.items()]
        return star.fact_orders(frame(spark, "raw_orders", rows))

    table = MonthlyOrders(spark, str(tmp_path))
    table.overwrite(make_fact_orders(a="01-31", b="02-01", c="03-31", d=None))
    january_mtimes = get_parquet_mtimes(f"{table.path}/purchase_month=2018-01-01")
    for _ in range(2):
        corrected_df = make_fact_orders(a="01-02", b="03-01", c="03-31", e="04-01")
        table.backfill(corrected_df, date(2018, 2, 1), date(2018, 3, 31))
        assert_rows(
            table.read().select("order_id", "purchase_date"),
            [
                ("a", date(2018, 1, 31)),
                ("b", date(2018, 3, 1)),
                ("c", date(2018, 3, 31)),
                ("d", None),
            ],
        )
    assert january_mtimes
    assert january_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def inject_failure_at_call(patch, target, method_name, call_number):
    original = getattr(target, method_name)
    call_counter = count(1)

    def call_or_fail(*args, **kwargs):
        if next(call_counter) == call_number:
            raise OSError("planned failure")
        return original(*args, **kwargs)

    patch.setattr(target, method_name, call_or_fail)


@pytest.mark.parametrize("merge", [1, 2, 3, 4])
def test_applied_changes_match_full_rebuild_after_crash_and_revert(
    spark, tmp_path, merge
):
    feeds = {
        "order_updates": [
            update(1, "03-01", "o3", "delivered", "02-01 18:00", "02-10", "02-20"),
            update(2, "03-02", "o3", "shipped", "02-01 18:00", None, "02-20"),
        ],
        "order_deletes": [order_delete(1, "03-01", "o2")],
        "order_item_updates": [item_update(1, "03-01", "o4", seller="s4")],
    }
    tables = open_tables(spark, write_inputs(tmp_path / "inputs", SMALL_TABLES | feeds))
    feed_df = build_change_feed(tables)
    stored_tables = ChangingTables(spark, str(tmp_path)).start(tables)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        inject_failure_at_call(patch, VersionedTable, "merge", merge)
        stored_tables.apply(feed_df.where("day(exported_at) = 1"), tables)

    ChangingTables(spark, str(tmp_path)).apply(feed_df, tables)

    rebuilt_tables = build_current_tables(tables)
    for name, df in stored_tables.read().items():
        assert_rows(df, rebuilt_tables[name])


def test_rebuild_after_all_changes_matches_sql_definition(tables, odd):
    mart_df = build_current_tables(tables)["seller_kpis"]
    assert_matches_sql(mart_df, odd, load_definition("warehouse_apply_changes"))


def test_compaction_rewrites_only_fragmented_partitions_and_is_crash_safe(
    spark, tmp_path
):
    def make_lines(start, end, date_expr):
        return spark.range(start, end, 1, 1).selectExpr(
            "md5(string(id)) AS order_id",
            "1.00 AS item_total",
            f"{date_expr} AS purchase_date",
        )

    table = MonthlyLines(spark, str(tmp_path))
    target_size = 30_000
    # January is sorted. February is unsorted and skewed, with a third of its rows on the 9th.
    table.append(make_lines(0, 31, "make_date(2018, 1, int(id) + 1)"))
    february_expr = "make_date(2018, 2, int(if(id % 3 = 0, 9, nullif(id % 29, 0))))"
    for start in (1000, 3000):
        table.append(make_lines(start, start + 2000, february_expr))
    rows = table.read().collect()
    january_files = [f for f in table.read().inputFiles() if "8-01-01" in f]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        inject_failure_at_call(patch, Journal, "append", 1)
        table.compact(target_size)
    assert_rows(table.read(), rows)

    report_df = compact_and_report(table, target_size).select(
        "purchase_month", "files_before", "rewritten"
    )

    assert_rows(
        report_df,
        [(date(2018, 1, 1), 1, False), (date(2018, 2, 1), 2, True), (None, 2, True)],
    )
    assert_rows(table.read(), rows)
    files = sorted(table.read().inputFiles())
    assert set(january_files) < set(files)
    february_parts = [
        pq.ParquetFile(file[len("file://") :]).read()
        for file in files
        if "8-02-01" in file
    ]
    purchase_dates = [
        day for part in february_parts for day in part["purchase_date"].to_pylist()
    ]
    assert purchase_dates == sorted(purchase_dates)
    assert max(map(len, february_parts)) < len(purchase_dates) / 4
    table.compact(target_size)
    assert sorted(table.read().inputFiles()) == files
