"""Tests that builds, loads and diffs avoid redundant work. All edge-case rows are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from sellerhouse.definitions import load_definition
from sellerhouse.incremental.changes import build_current_tables
from sellerhouse.model.tables import MART_INPUTS, STAR_TABLES, open_tables
from sellerhouse.operators.tallies import ObservedMetrics
from sellerhouse.plans.build import build_star, stage, load_external_star
from sellerhouse.quality.profile import compute_control_totals, non_number_counts
from sellerhouse.schemas import EXTRACT_SCHEMAS
from sellerhouse.sources import snapshot
from sellerhouse.sources.parquet import pin, read_table, write_measured, write_tables
from sellerhouse.warehouse import load
from sellerhouse.warehouse.catalog import open_warehouse, warehouse_from_location
from sellerhouse.warehouse.diff import compare_rows
from sellerhouse.warehouse.queries import warehouse_build_diff
from sellerhouse.warehouse.specs import SPECS
from sellerhouse.warehouse.validation import (
    count_unfit,
    fit_counts,
    filter_valid_rows,
    unfit_rows,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    with_task_failure,
    get_final_plan,
    frame,
)


@pytest.fixture
def scanned_to_validate(monkeypatch):
    """Record the tables that each load scans only to count invalid rows."""
    scanned_tables = []

    def spy(*args):
        counts_df = count_unfit(*args)
        scanned_tables.append(
            {Path(file).parent.stem for file in counts_df.inputFiles()}
        )
        return counts_df

    monkeypatch.setattr(load, "count_unfit", spy)
    return scanned_tables


@pytest.fixture
def staged_from(monkeypatch):
    """Record the input files read to stage each table."""
    input_files = {}

    def spy(df, output_dir, name, /, *args, **aggregates):
        input_files[name] = df.inputFiles()
        return write_measured(df, output_dir, name, *args, **aggregates)

    monkeypatch.setattr(snapshot, "write_measured", spy)
    return input_files


def test_build_diff_restages_only_extracts_that_receive_changes(
    spark, small, monkeypatch
):
    sources = []

    def spy(df, /, *args, **aggregates):
        sources.extend(Path(file).stem for file in df.inputFiles())
        return write_measured(df, *args, **aggregates)

    monkeypatch.setattr(snapshot, "write_measured", spy)
    assert warehouse_build_diff(spark, small).collect() == []
    read_counts = Counter(name for name in sources if name in EXTRACT_SCHEMAS)
    assert read_counts == dict.fromkeys(EXTRACT_SCHEMAS, 1) | {
        "raw_orders": 2,
        "raw_order_items": 2,
    }


def test_staged_tables_are_not_rescanned_for_validation_or_dim_date(
    spark, small, scanned_to_validate, staged_from
):
    warehouse_build_diff(spark, small)
    assert scanned_to_validate == [set(), set()]
    assert staged_from["dim_date"] == []


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_observed_metrics_match_staged_tables(spark, request, data, tmp_path):
    source = request.getfixturevalue(data)
    validation_metrics = ObservedMetrics(fit_counts)
    staged_tables = stage(
        spark, open_tables(spark, source), str(tmp_path), tallies=[validation_metrics]
    ).tables()
    assert set(validation_metrics.taken()) == set(SPECS)
    assert_rows(
        count_unfit(staged_tables, validation_metrics.taken()),
        count_unfit(staged_tables),
    )
    assert_matches_sql(staged_tables["dim_date"], source, load_definition("dim_date"))


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_control_totals_rescan_only_tables_with_numeric_columns(
    spark, request, data, tmp_path, staged_from
):
    source = request.getfixturevalue(data)
    null_metrics = ObservedMetrics(non_number_counts)
    build_star(spark, source, str(tmp_path), tallies=[null_metrics])
    staged_tables = snapshot.Snapshot(spark, f"{tmp_path}/staging").tables()
    assert staged_from["dim_date"] == []
    assert_matches_sql(staged_tables["dim_date"], source, load_definition("dim_date"))

    columns = ["table_name", "column_name", "row_count", "null_count", "number_total"]
    totals_df = compute_control_totals(
        staged_tables, counted=null_metrics.taken()
    ).select(columns)
    assert_rows(totals_df, compute_control_totals(staged_tables).select(columns))
    scanned_tables = {Path(file).parent.stem for file in totals_df.inputFiles()}
    assert "fact_payments" in scanned_tables
    assert not scanned_tables & {"raw_orders", "raw_customers", "dim_customer"}


def test_observed_tables_without_numeric_columns_are_not_scanned(spark):
    null_metrics = ObservedMetrics(non_number_counts)
    notes_df = pin(
        null_metrics.watch(
            "notes", frame(spark, "text string", zip(["a", "a", "", None]))
        )
    )
    totals_df = compute_control_totals(
        {"notes": with_task_failure(notes_df)}, counted=null_metrics.taken()
    )
    assert totals_df.dtypes == compute_control_totals({"notes": notes_df}).dtypes
    assert_rows(totals_df, [("notes", "text", 4, 1, None, None, None, None)])


@pytest.mark.parametrize("emptied", [None, "fact_order_items", "dim_seller"])
def test_external_star_load_validates_mart_inputs_on_read(
    spark, small, emptied, tmp_path, scanned_to_validate
):
    null_rows_df = spark.range(2).select()
    star_tables = {
        name: df.limit(0) if name == emptied else df.unionByName(null_rows_df, True)
        for name, df in open_tables(spark, small).pick(STAR_TABLES).items()
    }
    external_tables = write_tables(star_tables, f"{tmp_path}/given")
    warehouse = warehouse_from_location(spark, f"{tmp_path}/warehouse")

    invalid_by_table = load_external_star(warehouse, f"{tmp_path}/given", str(tmp_path))

    for name in MART_INPUTS:
        assert invalid_by_table[name].count() == (0 if name == emptied else 2)
        assert_rows(
            warehouse.table(name), filter_valid_rows(external_tables[name], SPECS[name])
        )
    if not emptied:
        assert scanned_to_validate == [set(STAR_TABLES) - set(MART_INPUTS)]


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_new_warehouse_and_quarantine_are_complete(spark, request, data, tmp_path):
    source = request.getfixturevalue(data)
    warehouse_build_diff(spark, source, str(tmp_path))
    current_tables = build_current_tables(open_tables(spark, source))
    new_warehouse = open_warehouse(spark, f"{tmp_path}/new/warehouse")
    for name, spec in SPECS.items():
        current_df = pin(current_tables[name])
        assert_rows(new_warehouse.table(name), filter_valid_rows(current_df, spec))
        assert_rows(
            read_table(spark, f"{tmp_path}/new/quarantine", name),
            unfit_rows(current_df, spec),
        )


@pytest.mark.parametrize(
    ("old", "new"),
    [
        (
            [("a", None), ("b", "x"), ("b", "x"), (None, "x")],
            [("a", ""), ("b", "x"), (None, "y")],
        ),
        ([(None, None)] * 2, [(None, None)] * 2),
        ([], [("a", "x")]),
        ([], []),
    ],
)
def test_likely_changed_hint_does_not_affect_diff_result(spark, old, new):
    dfs = [frame(spark, "id string, text string", rows) for rows in (old, new)]
    assert_rows(compare_rows(*dfs, likely_changed=True), compare_rows(*dfs))


def test_likely_changed_diff_scans_each_input_twice(spark):
    old_df = pin(spark.range(5))
    new_df = pin(spark.range(6))
    # An eager scan would trigger the injected task failure.
    compare_rows(with_task_failure(old_df), new_df, likely_changed=True)
    assert (
        get_final_plan(compare_rows(old_df, new_df, likely_changed=True)).count(
            "FileScan"
        )
        == 4
    )


def test_diff_short_circuits_for_unchanged_table(spark):
    old_df = pin(spark.range(5))
    new_df = pin(spark.range(5))
    assert compare_rows(old_df, new_df).inputFiles() == []
