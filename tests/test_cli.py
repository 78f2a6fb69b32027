"""End-to-end CLI tests, from extracts to reports."""

import json

import pytest

from sellerhouse.cli import main
from sellerhouse.model.tables import STAR_TABLES, open_tables
from sellerhouse.schemas import EXTRACT_SCHEMAS
from sellerhouse.sources.extracts import write_csv
from sellerhouse.sources.parquet import write_tables
from sellerhouse.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def staging(spark, small, tmp_path_factory):
    target = tmp_path_factory.mktemp("built")
    assert main(["build", small, str(target)]) == 0
    assert main(["mart", f"{target}/staging"]) == 0
    return f"{target}/staging"


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        capsys.readouterr()
        assert main(args) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def assert_reports(run, source):
    top_sellers = run("top", source, "--limit", "2", "--sort-by", "order_count")
    assert [row["seller_id"] for row in top_sellers] == ["s2", "s1"]
    assert run("seller", source, "s1")[0]["total_revenue"] == "264.00"
    assert run("fulfillment", source, "--state", "RJ")[0]["order_count"] == 1
    assert len(run("revenue", source, "2018-01-01", "2018-02-01")) == 3
    assert run("sql", source, "SELECT count(*) AS n FROM fact_orders") == [{"n": 7}]


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_reports_and_queries_read_from_staging_tables(run, staging):
    assert_reports(run, staging)
    assert run("query", "kpi_seller_count", staging) == [{"seller_count": 3}]


def test_all_nine_tables_load_and_reports_are_read_only(run, staging, tmp_path):
    report = run("load", staging, str(tmp_path), "--database", "from_the_command_line")
    assert [row["matches"] for row in report] == [True] * 9
    mtimes_after_load = get_file_mtimes(tmp_path)
    assert_reports(run, "from_the_command_line")
    assert len(run("revenue", str(tmp_path), "2018-02-02", "2018-02-02")) == 1
    assert run("diff", "from_the_command_line", str(tmp_path)) == []
    assert get_file_mtimes(tmp_path) == mtimes_after_load


def test_loading_plain_parquet_requires_mart(spark, run, small, tmp_path, capsys):
    star_tables = open_tables(spark, small).pick(STAR_TABLES)
    parquet_dir = f"{tmp_path}/plain"
    items_df = star_tables["fact_order_items"]
    inexact_total = items_df.item_total.cast("double") - 1e-9
    star_tables["fact_order_items"] = items_df.withColumn("item_total", inexact_total)
    write_tables(
        {name: df.select(*sorted(df.columns)) for name, df in star_tables.items()},
        parquet_dir,
    )
    load_command = [
        "load",
        parquet_dir,
        f"{tmp_path}/warehouse",
        "--database",
        "from_plain_parquet",
    ]
    assert main(load_command) == 1
    assert "no table seller_kpis" in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()

    assert run("mart", parquet_dir)[0]["seller_count"] == 3
    assert [row["matches"] for row in run(*load_command)] == [True] * 9
    assert_reports(run, parquet_dir)

    Snapshot(spark, parquet_dir).begin()
    assert [
        main(command)
        for command in (load_command, ["mart", parquet_dir], ["top", parquet_dir])
    ] == [1, 1, 1]


def test_build_supports_schema_inference(spark, run, small, tmp_path, capsys):
    for name, df in open_tables(spark, small).pick(EXTRACT_SCHEMAS).items():
        write_csv(df, f"{tmp_path}/csv/{name}", "yyyy-MM-dd HH:mm:ss")
    run("build", f"{tmp_path}/csv", str(tmp_path), "--format", "csv", "--infer-types")
    staging = f"{tmp_path}/staging"
    dtypes = [
        dtype for _, dtype in Snapshot(spark, staging).table("raw_payments").dtypes
    ]
    assert dtypes == ["string", "bigint", "string", "bigint", "double"]
    assert main(["load", staging, f"{tmp_path}/warehouse"]) == 1
    assert "no table seller_kpis" in capsys.readouterr().err
    expected_kpis = {"seller_count": 3, "on_time_rate": 0.5, "avg_review_score": 2.75}
    assert run("mart", staging) == [expected_kpis]


def test_rerunning_range_query_does_not_write_files(run, small, tmp_path):
    command = ["query", "seller_revenue_in_range", small, "--target", str(tmp_path)]
    first_result = run(*command)
    mtimes = get_file_mtimes(tmp_path)
    assert run(*command) == first_result
    assert get_file_mtimes(tmp_path) == mtimes


def test_named_query_writes_result_to_output_path(spark, run, small, tmp_path):
    assert (
        run("query", "payment_reconciliation", small, "--output", f"{tmp_path}/result")
        == []
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 7


def test_named_query_writes_tables_to_target_path(spark, run, small, tmp_path):
    assert len(run("query", "dim_seller", small, "--target", str(tmp_path))) == 4
    assert spark.read.parquet(f"{tmp_path}/dim_seller.parquet").count() == 4


@pytest.mark.parametrize("arguments", [["seller", "s9"], ["top", "--limit", "101"]])
def test_invalid_request_prints_error_and_exits_nonzero(staging, capsys, arguments):
    assert main([arguments[0], staging, *arguments[1:]]) == 1
    assert capsys.readouterr().err.startswith("sellerhouse: ")
