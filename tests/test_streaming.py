"""Streaming jobs across stops and crashes, and their tables between batches."""

from hashlib import md5
from itertools import count, permutations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from sellerhouse.definitions import load_definition
from sellerhouse.schemas import INPUT_SCHEMAS
from sellerhouse.sources.parquet import read_table
from sellerhouse.sources.versioned import VersionedTable
from sellerhouse.streaming import lines, orders, queries, sellers
from sellerhouse.streaming.feeds import read_feed_stream
from tests.brute_force import parse_csv_rows, get_file_status, parse_landed_records
from tests.small_shop import item, order, review, update
from tests.support import (
    SMALL_PARTITIONS_CONF,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    get_parquet_mtimes,
    frame,
    settings,
    run_sql,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def arrive(spark, tmp_path):
    """Drop rows into a feed's inbox, and return the feed as a stream."""
    numbers = count()

    def drop(feed, *rows):
        inbox = tmp_path / "inbox" / f"{feed}.parquet"
        inbox.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(INPUT_SCHEMAS[feed], rows), inbox / f"{next(numbers)}.parquet"
        )
        return read_feed_stream(spark, str(inbox.parent), feed)

    return drop


def run_with_crash_recovery(query, spark, source, target):
    """Crash once the second batch is stored but before Spark has noted that, and then resume."""
    foreach_batch = DataStreamWriter.foreachBatch

    def crashing(writer, handle):
        def handle_and_crash(rows, batch_id):
            handle(rows, batch_id)
            if batch_id == 1:
                raise OSError("planned failure")

        return foreach_batch(writer, handle_and_crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", crashing)
        with pytest.raises(StreamingQueryException, match="planned failure"):
            query(spark, source, target)
    return query(spark, source, target)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_order_state,
        queries.stream_delivery_windows,
        queries.stream_overdue_orders,
        queries.stream_order_line_join,
        queries.stream_seller_daily_revenue,
        queries.stream_seller_review_score,
    ],
)
def test_a_crash_neither_loses_nor_doubles_rows(spark, odd, tmp_path, query):
    result = run_with_crash_recovery(query, spark, odd, str(tmp_path))
    assert_matches_sql(result, odd, load_definition(query.__name__))


@pytest.mark.parametrize(
    "query", [queries.stream_overdue_orders, queries.stream_seller_review_score]
)
def test_a_crash_between_two_tables_is_made_good(spark, odd, tmp_path, query):
    merge, merges = VersionedTable.merge, count(1)

    def crash_at_the_fourth(*args, **kwargs):
        if next(merges) == 4:
            raise OSError("planned failure")
        return merge(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "merge", crash_at_the_fourth)
        with pytest.raises(StreamingQueryException, match="planned failure"):
            query(spark, odd, str(tmp_path))
    assert_matches_sql(
        query(spark, odd, str(tmp_path)), odd, load_definition(query.__name__)
    )


def test_a_joined_batch_that_is_offered_again_is_not_appended_again(
    spark, odd, tmp_path
):
    queries.stream_order_line_join(spark, odd, str(tmp_path))
    # Without its mark the last batch looks as it would after a crash just before the mark.
    for mark in (tmp_path / "_progress" / "commits").glob("*2*"):
        mark.unlink()
    resumed = queries.stream_order_line_join(spark, odd, str(tmp_path))
    assert (tmp_path / "_progress" / "commits" / "2").exists()
    assert_matches_sql(resumed, odd, load_definition("stream_order_line_join"))


def test_every_landed_file_is_taken_once_despite_a_crash(spark, odd, tmp_path):
    files = run_sql(odd, "FROM landing_files WHERE feed = 'raw_orders'")
    expected = []
    for file_id, number, reason, *values in parse_landed_records(files, "raw_orders"):
        bought, _, _, came, promised = values[3:]
        measures = (
            bought and bought.date(),
            came and promised and (came.date() - promised.date()).days,
            came and bool(promised and came <= promised),
            came and bought and (came.date() - bought.date()).days,
        )
        if reason is None:
            expected.append((file_id, number, *values[:3], *measures))

    assert_rows(
        run_with_crash_recovery(
            queries.stream_landing_ingest, spark, odd, str(tmp_path)
        ),
        expected,
    )
    records = sum(len(parse_csv_rows(text)[1:]) for *_, text in files)
    refused = sum(get_file_status(feed, text) != "ok" for _, feed, _, text in files)
    quarantine = read_table(spark, str(tmp_path), "quarantine")
    assert quarantine.count() == records - len(expected) + refused


def test_alerts_are_raised_by_the_clock_then_resolved_or_withdrawn(arrive, tmp_path):
    def alerts_after(*updates):
        live = orders.start_overdue_alerts(
            arrive("order_updates", *updates), str(tmp_path)
        )
        return live.caught_up().drop("promised_at")

    waiting = [
        update(n, "01-10", name, "shipped", promised="01-10")
        for n, name in enumerate("ab")
    ]
    assert_rows(alerts_after(*waiting), [])
    assert_rows(
        alerts_after(update(3, "01-12", "other")), [("a", "open", 2), ("b", "open", 2)]
    )
    late = update(4, "01-13", "a", delivered="01-13", promised="01-10")
    punctual_after_all = update(5, "01-11", "b", delivered="01-09", promised="01-10")
    assert_rows(alerts_after(late, punctual_after_all), [("a", "resolved", 3)])


def test_a_replaced_review_stops_counting(spark, arrive, tmp_path):
    items = frame(
        spark, "raw_order_items", [item("o1"), item("o1"), item("o2", seller="s2")]
    )

    def scores_after(*reviews):
        live = sellers.start_review_scores(
            arrive("raw_reviews", *reviews), items, str(tmp_path)
        )
        return live.caught_up()

    first = scores_after(review("o1", 1, "01-05"), review("o2", 4, "01-05"))
    assert_rows(first, [("s1", 2, 1.0, 2), ("s2", 1, 4.0, 0)])
    later = [
        review("o1", 5, "01-06"),
        review("o1", 2, "01-01"),
        review("o2", None, "01-06"),
    ]
    assert_rows(scores_after(*later), [("s1", 2, 5.0, 0)])


@pytest.mark.parametrize("feeds", list(permutations(["raw_order_items", "raw_orders"])))
def test_rows_meet_partners_that_arrive_after_a_restart(arrive, tmp_path, feeds):
    rows = {
        "raw_order_items": [item("large", position) for position in range(9)]
        + [item("repeated")],
        "raw_orders": [order("repeated", bought=f"01-0{day}") for day in "123"]
        + [order("large")],
    }
    streams, (first, second) = [arrive(feed) for feed in rows], feeds
    arrive(first, *rows[first])
    live = lines.start_line_join(*streams, str(tmp_path))
    assert live.caught_up().isEmpty()
    arrive(second, *rows[second])
    joined = lines.start_line_join(*streams, str(tmp_path)).caught_up()
    expected = [("large", position) for position in range(9)] + [("repeated", 1)] * 3
    assert_rows(joined.select("order_id", "order_item_id"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_an_order_that_turns_hot_later_is_spread_over_tasks(spark, arrive, tmp_path):
    streams = arrive("raw_order_items"), arrive("raw_orders", order("hot"))
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert lines.start_line_join(*streams, str(tmp_path)).caught_up().isEmpty()
        for file in range(8):
            products = (md5(f"{file} {n}".encode()).hexdigest() for n in range(2000))
            arrive(
                "raw_order_items",
                *(item("hot", product=product) for product in products),
            )
        assert (
            lines.start_line_join(*streams, str(tmp_path)).caught_up().count() == 16_000
        )
    written = get_parquet_mtimes(tmp_path / "order_lines.parquet")
    assert max(pq.read_metadata(file).num_rows for file in written) <= 4000


def test_copies_of_an_update_collapse_before_the_shuffle(arrive, tmp_path):
    copies = [update(1, "01-10", "a")] * 50
    for _ in range(2):
        live = orders.start_delivery_windows(
            arrive("order_updates", *copies), str(tmp_path)
        )
        assert [row.update_count for row in live.caught_up().collect()] == [1] * 4
    plan = live.query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    assert "partial_min" in plan.rpartition("Exchange")[2]
