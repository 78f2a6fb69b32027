"""Tests for journals, versioned tables, file layouts and scratch directories."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from sellerhouse.session import run_concurrently, new_scratch_path
from sellerhouse.sources.journal import Journal
from sellerhouse.sources.layout import shuffled, sort_for_write
from sellerhouse.sources.versioned import VersionedTable
from sellerhouse.warehouse.queries import sort_key_comparison
from tests.support import (
    assert_rows,
    index_by_key,
    get_parquet_mtimes,
    with_task_failure,
    frame,
    run_sql,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, "key string, value int", pairs)


@pytest.fixture
def table(spark, tmp_path, rows):
    versioned_table = VersionedTable(spark, str(tmp_path), ["key"], max_changes=3)
    return versioned_table.overwrite(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))


def test_journal_returns_latest_entry(spark, tmp_path):
    assert Journal(spark, str(tmp_path)).latest() is None
    for number in range(11):
        Journal(spark, str(tmp_path)).append({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}


def test_merge_replaces_all_rows_per_key_without_rewriting_files(table, rows, tmp_path):
    mtimes_before = get_parquet_mtimes(tmp_path)
    previous_df = table.read()
    table.merge(rows(("a", 5), (None, 6), ("c", 7)))
    table.merge(rows(("c", 8), ("c", 8), ("b", 0)), remove=col("value") == 0)
    assert_rows(table.read(), [("a", 5), (None, 6), ("c", 8), ("c", 8)])
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert_rows(previous_df, [("a", 1), ("a", 2), ("b", 3), (None, 4)])


def test_failed_merge_leaves_table_unchanged(table, rows):
    rows_before = table.read().collect()
    with pytest.raises(Exception, match="planned failure"):
        table.merge(with_task_failure(rows(("a", 5))), step=1)
    assert_rows(table.read(), rows_before)
    assert table.notes() == {}


def test_merge_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="value"):
        table.merge(frame(spark, "key string, value double", [("a", 1.5)]))


def test_accumulated_changes_are_compacted(table, rows):
    for step in range(6):
        table.merge(rows(("a", step), ("b", -1)), remove=col("value") < 0, step=step)
    assert_rows(table.read(), [("a", 5), (None, 4)])
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 4
    assert table.notes() == {"step": 5}


def test_small_merges_do_not_rewrite_large_base(spark, rows, tmp_path):
    base_rows = [(str(number), number) for number in range(100)]
    table = VersionedTable(spark, str(tmp_path), ["key"], max_changes=2).overwrite(
        rows(*base_rows)
    )
    base_files = set(table.read().inputFiles())
    for step in range(4):
        table.merge(rows((str(step), -1), ("new", step)), remove=col("value") < 0)
    assert_rows(table.read(), [*base_rows[4:], ("new", 3)])
    assert base_files < set(table.read().inputFiles())


def test_sorted_layout_enables_data_skipping_unlike_shuffled_layout(
    spark, sample, tmp_path
):
    layouts = index_by_key(sort_key_comparison(spark, sample, str(tmp_path)), "layout")
    totals_sql = """-- uses: items_in_date_range, fact_order_items
        SELECT (SELECT count() FROM fact_order_items), count(), sum(item_total)
        FROM items_in_date_range"""
    assert (
        [layouts["sorted"][1:4]]
        == [layouts["shuffled"][1:4]]
        == run_sql(sample, totals_sql)
    )
    assert layouts["sorted"].skippable_pct > 70
    assert layouts["shuffled"].skippable_pct == 0

    files = sorted(get_parquet_mtimes(tmp_path / "sorted.parquet"))
    purchase_dates = [
        day
        for file in files
        for day in pq.read_table(file)["purchase_date"].to_pylist()
        if day
    ]
    assert len(files) == layouts["sorted"].file_count > 1
    assert purchase_dates == sorted(purchase_dates)


def test_sort_for_write_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).select(lit("same").alias("key"))
    partition_sizes_df = (
        sort_for_write(duplicates_df, "key", files=4)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 3000


def test_shuffled_row_order_depends_only_on_seed(spark):
    df = spark.range(100)
    assert shuffled(df, 1).collect() == shuffled(df.repartition(3), 1).collect()
    assert shuffled(df, 1).collect() != shuffled(df, 2).collect()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "job")


def test_remaining_concurrent_jobs_complete_when_one_fails(spark):
    completed = []
    with pytest.raises(ValueError):
        run_concurrently(
            spark, ["x", "1", "2"], lambda name: completed.append(int(name))
        )
    assert sorted(completed) == [1, 2]
