"""End-to-end build tests: reruns, failure recovery and snapshots."""

import pytest

from sellerhouse.definitions import load_definition
from sellerhouse.model.tables import STAGED_TABLES, STAR_TABLES, open_tables
from sellerhouse.plans import build, queries
from sellerhouse.schemas import EXTRACT_SCHEMAS
from sellerhouse.sources.parquet import write_table
from sellerhouse.sources.snapshot import IncompleteSnapshot, Snapshot, write_snapshot
from tests.support import (
    assert_matches_sql,
    assert_rows,
    index_by_key,
    get_parquet_mtimes,
    with_task_failure,
)


def test_failed_build_resumes_without_rewrites_or_exposing_partial_output(
    spark, small, tmp_path
):
    staging_dir = str(tmp_path)
    failing_tables = open_tables(spark, small)
    failing_tables["fact_order_items"] = with_task_failure(
        failing_tables["fact_order_items"]
    )
    with pytest.raises(Exception, match="planned failure"):
        build.stage(spark, failing_tables, staging_dir)
    mtimes_before = get_parquet_mtimes(tmp_path)
    partial_df = open_tables(spark, small)["fact_order_items"].limit(1)
    write_table(partial_df, f"{staging_dir}/side_0", "fact_order_items")
    with pytest.raises(IncompleteSnapshot):
        Snapshot(spark, staging_dir).tables()

    staging = build.stage(spark, open_tables(spark, small), staging_dir, resume=True)

    rebuilt = {
        name for name, entry in staging.manifest().items() if entry.built_in_run == 2
    }
    assert rebuilt == {"fact_order_items", "seller_kpis"}
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    staged_tables = staging.tables()
    for name in STAGED_TABLES:
        assert_matches_sql(staged_tables[name], small, load_definition(name))


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_snapshot_restores_every_table_exactly(spark, request, data, tmp_path):
    source = request.getfixturevalue(data)
    report = index_by_key(
        queries.warehouse_snapshot_restore(spark, source, str(tmp_path)), "table_name"
    )
    assert set(report) == {*EXTRACT_SCHEMAS, *STAR_TABLES}
    for name, restored_df in Snapshot(spark, str(tmp_path)).tables().items():
        assert_matches_sql(
            restored_df,
            source,
            f"FROM {name}" if name in EXTRACT_SCHEMAS else load_definition(name),
        )
        assert report[name].layer == ("raw" if name in EXTRACT_SCHEMAS else "star")
        assert report[name].column_names.split(",") == restored_df.columns
        assert (
            report[name].row_count == report[name].restored_rows == restored_df.count()
        )


def test_failed_export_preserves_previous_snapshot(spark, tmp_path):
    snapshot_dir = str(tmp_path)
    for num_rows in (1, 2, 3):
        df = spark.range(num_rows)
        write_snapshot(spark, {"a": df, "b": df}, snapshot_dir)
        with pytest.raises(Exception, match="planned failure"):
            Snapshot(spark, snapshot_dir).replace("b", with_task_failure(df))
        with pytest.raises(Exception, match="planned failure"):
            write_snapshot(
                spark, {"a": spark.range(9), "b": with_task_failure(df)}, snapshot_dir
            )
        for name in "ab":
            assert_rows(Snapshot(spark, snapshot_dir).table(name), df)
