"""Tests that warehouse builds, loads and diffs avoid unnecessary shuffles and writes."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, rpad, when

from sellerhouse.model.mart import seller_kpis, seller_kpis_from_stored
from sellerhouse.model.tables import MART_INPUTS, open_tables
from sellerhouse.operators import joins
from sellerhouse.sources.parquet import pin
from sellerhouse.sources.snapshot import write_snapshot
from sellerhouse.warehouse.catalog import warehouse_from_location
from sellerhouse.warehouse.diff import compare_rows
from tests.support import (
    assert_rows,
    get_compression_codecs,
    get_parquet_mtimes,
    get_final_plan,
    frame,
    measure_shuffle_bytes,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_diff_does_not_shuffle_unchanged_rows(spark):
    old_df = spark.range(5000).withColumn("text", rpad("id", 1000, "x"))
    new_df = old_df.withColumn("text", when(col("id") != 7, col("text")))
    diff_df = compare_rows(old_df, new_df)
    assert measure_shuffle_bytes(diff_df) < 5000 * 1000 / 4
    assert_rows(diff_df, [("7", 1, 1, 1, 1, "text")])


def test_diff_detects_moved_nulls_swapped_values_and_changed_duplicates(spark):
    old_rows = [
        ("moved", "x", None),
        ("a", "1", ""),
        ("b", "2", ""),
        *[("pair", "x", "x")] * 2,
    ]
    new_rows = [
        ("moved", None, "x"),
        ("a", "2", ""),
        ("b", "1", ""),
        *[("pair", "y", "y")] * 2,
    ]
    assert_rows(
        compare_rows(
            *(
                frame(spark, "id string, a string, b string", rows)
                for rows in (old_rows, new_rows)
            )
        ),
        [
            ("moved", 1, 1, 1, 1, "a,b"),
            ("a", 1, 1, 1, 1, "a"),
            ("b", 1, 1, 1, 1, "a"),
            ("pair", 2, 2, 2, 2, None),
        ],
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_prefiltered_join_is_exact_when_filter_is_saturated(
    spark, monkeypatch, nulls_match
):
    monkeypatch.setattr(joins, "SIEVE_CELLS", 2)
    left_keys = [None, None, 3, *range(200)]
    right_keys = [None, *range(0, 200, 3)]
    left_df, right_df = (
        frame(spark, "key int", zip(values)) for values in (left_keys, right_keys)
    )
    matching_keys = right_keys if nulls_match else right_keys[1:]
    for how, should_match in (("left_semi", True), ("left_anti", False)):
        expected = [
            (key,) for key in left_keys if (key in matching_keys) == should_match
        ]
        assert_rows(
            joins.prefiltered_join(left_df, right_df, "key", how, nulls_match), expected
        )


def test_stored_lines_are_shuffled_once_unless_order_id_is_skewed(spark, sample):
    lines_df, *other_dfs = map(
        pin, open_tables(spark, sample).pick(MART_INPUTS).values()
    )
    optimized_df = seller_kpis_from_stored(lines_df, *other_dfs)
    baseline_df = seller_kpis(lines_df, *other_dfs)
    assert measure_shuffle_bytes(optimized_df) < 0.8 * measure_shuffle_bytes(
        baseline_df
    )
    assert_rows(optimized_df, baseline_df)
    skewed_df = lines_df.withColumn(
        "order_id", expr("if(order_item_id = 1, 'hot', order_id)")
    )
    assert "REPARTITION" not in get_final_plan(
        seller_kpis_from_stored(skewed_df, *other_dfs)
    )


@pytest.mark.parametrize(
    ("buckets", "files"), [(4, range(16, 17)), (64, range(64, 72))]
)
def test_facts_are_repartitioned_only_for_high_bucket_counts(
    spark, tmp_path, buckets, files
):
    payments_df = spark.range(0, 4000, 1, 4).selectExpr("md5(string(id)) AS order_id")
    warehouse = warehouse_from_location(spark, str(tmp_path), buckets).create(
        {"fact_payments": payments_df}
    )
    warehouse.replace("fact_payments", payments_df)
    assert_rows(warehouse.table("fact_payments"), payments_df)
    ids_per_file = [
        pq.read_table(file)["order_id"].to_pylist()
        for file in get_parquet_mtimes(tmp_path)
    ]
    assert len(ids_per_file) in files
    assert all(ids == sorted(ids) for ids in ids_per_file)
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_staging_tables_use_zstd_compression(spark, tmp_path):
    write_snapshot(spark, {"numbers": spark.range(10)}, str(tmp_path))
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
