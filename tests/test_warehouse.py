"""Tests for loading the typed warehouse tables."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from sellerhouse.model.tables import open_tables
from sellerhouse.plans.build import stage
from sellerhouse.session import unique_name
from sellerhouse.sources import layout
from sellerhouse.warehouse import load
from sellerhouse.warehouse.catalog import Warehouse, warehouse_from_location
from sellerhouse.warehouse.diff import compare_rows
from sellerhouse.warehouse.queries import warehouse_table_layout
from sellerhouse.warehouse.specs import SPECS
from sellerhouse.warehouse.validation import filter_valid_rows
from tests.small_shop import SMALL_TABLES, item
from tests.support import (
    assert_rows,
    index_by_key,
    get_parquet_mtimes,
    with_task_failure,
    frame,
    write_inputs,
)


@pytest.fixture(scope="module")
def staged(spark, small, tmp_path_factory):
    return stage(
        spark, open_tables(spark, small), str(tmp_path_factory.mktemp("staging"))
    ).tables()


@pytest.fixture
def sellers(staged):
    return {"dim_seller": staged["dim_seller"]}


@pytest.fixture
def warehouse(spark, tmp_path):
    return warehouse_from_location(spark, str(tmp_path / "the team's warehouse"))


def with_long_state(df):
    state_col = when(col("seller_id") == "s1", "SP   ").otherwise(col("seller_state"))
    return df.withColumn("seller_state", state_col)


def test_load_applies_declared_types_and_reload_preserves_counts(warehouse, staged):
    first_report = load.load_valid_tables(warehouse, staged).collect()
    assert all(row.matches for row in first_report)
    assert_rows(load.load_valid_tables(warehouse, staged), first_report)
    for name, spec in SPECS.items():
        expected_dtypes = [
            (c, "string" if "varchar" in dtype else dtype)
            for c, dtype in spec.columns.items()
        ]
        assert warehouse.table(name).dtypes == expected_dtypes
    kpis_by_seller = index_by_key(warehouse.table("seller_kpis"), "seller_id")
    assert kpis_by_seller["s1"].on_time_rate == Decimal("0.6667")


def test_rejected_table_keeps_existing_rows_while_others_load(
    warehouse, staged, sellers
):
    load.load_valid_tables(warehouse, sellers)
    batch = {
        "dim_seller": with_long_state(staged["dim_seller"]),
        "dim_date": staged["dim_date"],
    }
    report_df = load.load_valid_tables(warehouse, batch)
    assert_rows(
        report_df.drop("matches"), [("dim_seller", 4, 1, 4), ("dim_date", 33, 0, 33)]
    )
    assert_rows(warehouse.table("dim_seller"), staged["dim_seller"])


def test_failed_overwrite_preserves_existing_rows(warehouse, sellers):
    load.load_valid_tables(warehouse, sellers)
    with pytest.raises(Exception, match="planned failure"):
        warehouse.replace("dim_seller", with_task_failure(sellers["dim_seller"]))
    assert_rows(warehouse.table("dim_seller"), sellers["dim_seller"])


def test_invalid_rows_are_quarantined_intact_until_corrected(
    warehouse, sellers, tmp_path
):
    invalid_batch = {"dim_seller": with_long_state(sellers["dim_seller"])}
    quarantine_df = load.load_valid_rows(warehouse, invalid_batch, str(tmp_path))[
        "dim_seller"
    ]
    assert_rows(
        quarantine_df,
        [("s1", "01037", "são paulo", "SP   ", [("seller_state", "too_long")])],
    )
    assert warehouse.table("dim_seller").count() == 3
    assert load.load_valid_rows(warehouse, sellers, str(tmp_path))[
        "dim_seller"
    ].isEmpty()
    assert warehouse.table("dim_seller").count() == 4


def test_quarantined_rows_accumulate_across_appends(warehouse, sellers, tmp_path):
    invalid_batch = {"dim_seller": with_long_state(sellers["dim_seller"])}
    for batch in (invalid_batch, invalid_batch, sellers):
        quarantine_df = load.load_valid_rows(
            warehouse, batch, str(tmp_path), append=True
        )["dim_seller"]
    assert (warehouse.table("dim_seller").count(), quarantine_df.count()) == (10, 2)


def test_bucket_count_scales_with_initial_load_size(warehouse, staged, monkeypatch):
    orders_df = staged["fact_orders"]
    assert layout.estimate_num_buckets([orders_df]) == layout.MIN_BUCKETS
    size = sum(
        os.path.getsize(file.removeprefix("file://")) for file in orders_df.inputFiles()
    )
    monkeypatch.setattr(layout, "BUCKET_BYTES", size // 20)
    load.load_valid_tables(warehouse, {"fact_orders": orders_df})
    assert warehouse.buckets == 32


def test_compare_rows_matches_identical_rows_one_to_one(spark):
    unchanged = [("same", 1, None), (None, 1, "x")]
    old = [*unchanged, ("changed", 1, None), ("gone", 1, "x"), *[("fewer", 1, "x")] * 3]
    new = [
        *unchanged,
        ("changed", 2, ""),
        (None, 1, "x"),
        ("fewer", 1, "x"),
        ("fewer", 1, "X"),
    ]
    assert_rows(
        compare_rows(
            *(frame(spark, "id string, a int, b string", rows) for rows in (old, new))
        ),
        [
            ("changed", 1, 1, 1, 1, "a,b"),
            ("gone", 1, 0, 1, 0, None),
            ("fewer", 3, 2, 2, 1, None),
            (None, 1, 2, 0, 1, None),
        ],
    )


def test_reconciliation_detects_duplicate_append(warehouse, sellers):
    for _ in range(2):
        load.load_valid_tables(warehouse, sellers, append=True)
    report_df = load.reconcile_row_counts(warehouse.tables(sellers), {"dim_seller": 4})
    assert_rows(report_df, [("dim_seller", 4, 8, 4, False)])


def test_new_catalog_recovers_existing_rows_and_bucket_count(spark, staged, tmp_path):
    orders = {"fact_orders": staged["fact_orders"]}
    load.load_valid_tables(
        Warehouse(spark, unique_name("old"), str(tmp_path), buckets=3), orders
    )
    reopened = Warehouse(spark, unique_name("new"), str(tmp_path)).create()
    assert reopened.buckets == 3
    assert_rows(reopened.table("fact_orders"), orders["fact_orders"])
    with pytest.raises(ValueError, match="3 buckets"):
        Warehouse(spark, "other", str(tmp_path), buckets=5)


def test_relative_location_resolves_against_working_directory(spark, sellers, tmp_path):
    load.load_valid_tables(
        warehouse_from_location(spark, os.path.relpath(tmp_path)), sellers
    )
    assert get_parquet_mtimes(tmp_path / "dim_seller")


def test_create_fails_if_database_exists_at_different_location(
    spark, warehouse, tmp_path
):
    warehouse.create()
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, warehouse.database, str(tmp_path / "elsewhere")).create()


def test_files_are_bucketed_by_distribution_key_and_sorted(spark, sample, tmp_path):
    warehouse_table_layout(spark, sample, str(tmp_path))
    for name, spec in SPECS.items():
        bucket_by_key = {}
        assert get_parquet_mtimes(tmp_path / name)
        for file in get_parquet_mtimes(tmp_path / name):
            columns, bucket = pq.read_table(file).to_pydict(), file.rsplit("_", 1)[1]
            values = [value for value in columns[spec.sort_key] if value is not None]
            assert values == sorted(values)
            for key in columns.get(spec.distribution_key, []):
                assert bucket_by_key.setdefault(key, bucket) == bucket
        assert bool(bucket_by_key) == (spec.distribution == "hash")


def test_avg_item_price_rounds_half_up(spark, tmp_path):
    # Dividing the double 0.15 by 6 gives slightly less than 0.025.
    items = [item("o1", price="0.02"), item("o1", price="0.03")] * 3
    source = write_inputs(tmp_path, SMALL_TABLES | {"raw_order_items": items})
    kpis_df = filter_valid_rows(
        open_tables(spark, source)["seller_kpis"], SPECS["seller_kpis"]
    )
    assert kpis_df.first().avg_item_price == Decimal("0.03")
