"""Tests for reading full extracts. All malformed input is synthetic."""

from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from sellerhouse.schemas import ddl
from sellerhouse.sources.extracts import infer_csv, read_csv, read_parquet, write_csv
from tests.odd_shop import generate_random_texts
from tests.support import assert_rows, frame, settings

COLUMNS = {"zip": "string", "price": "decimal(10,2)"}


@pytest.fixture(params=["128m", "4k"])
def read(request, spark):
    """Yield a CSV reader with splits larger or smaller than the files; results must match."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield partial(read_csv, spark)


@pytest.fixture
def folder_with(tmp_path):
    def write_files(*texts):
        directory = tmp_path / "an extract+1"
        directory.mkdir()
        for index, text in enumerate(texts):
            (directory / f"{index}.csv").write_bytes(text.encode())
        return str(directory)

    return write_files


def test_resolves_columns_by_name_and_keeps_extra_columns(read, folder_with):
    text = '\N{BYTE ORDER MARK}"a.note",price,zip\r\n"são\r\n""x"", \\",1.50,01037\r\n\r\n,,\r\n'
    df = read(folder_with(text), COLUMNS)
    assert df.dtypes == [*COLUMNS.items(), ("a.note", "string")]
    assert_rows(df, [("01037", Decimal("1.5"), 'são\r\n"x", \\'), (None, None, None)])


def test_csv_round_trip_preserves_rows(spark, read, tmp_path):
    texts = generate_random_texts(3000)
    timestamp = datetime(2017, 10, 15, 0, 30, 0, 1)
    rows = [
        (first, timestamp, last)
        for first, last in zip(texts, reversed(texts), strict=True)
    ]
    rows.append(("a text of many blocks\n" * 1000, timestamp, None))
    schema = {"first": "string", "at": "timestamp_ntz", "last": "string"}
    write_csv(frame(spark, ddl(schema), rows).coalesce(2), str(tmp_path))
    assert_rows(read(str(tmp_path), schema), rows)


def test_header_only_file_returns_empty_dataframe(read, folder_with):
    assert read(folder_with("zip,price"), COLUMNS).isEmpty()


@pytest.mark.parametrize("text", ["zip,cost\n1,2\n", "zip,price,price\n1,2,3\n", ""])
def test_invalid_header_fails_fast(read, folder_with, text):
    with pytest.raises(ValueError):
        read(folder_with(text), COLUMNS)


@pytest.mark.parametrize("price", ['"1,5"', "abc", "1.234", "123456789.12"])
def test_read_fails_on_invalid_decimal(read, folder_with, price):
    with pytest.raises(Exception, match="price must be decimal"):
        read(folder_with(f"zip,price\n1,{price}\n"), COLUMNS).collect()


@pytest.mark.parametrize("record", ["1", "1,2,3"])
def test_read_fails_on_wrong_field_count(read, folder_with, record):
    with pytest.raises(Exception, match="(?i)malformed"):
        read(folder_with(f"zip,price\n{record}\n"), COLUMNS).collect()


def test_files_with_different_headers_are_unioned_by_name(read, folder_with):
    directory = folder_with("zip,price\n1,2\n", "price,zip,new\r\n3,4,x\r\n", "")
    assert_rows(read(directory, COLUMNS), [("1", 2, None), ("4", 3, "x")])


@pytest.mark.parametrize(
    ("texts", "rows"),
    [
        (["a,b\na,b\n1,2\n"], [("a", "b"), ("1", "2")]),
        (['a,b\na,b\n1,"\n"\n'], [("a", "b"), ("1", "\n")]),
        (['a,b\n1,5" tv\n2,x\n'], [("1", '5" tv'), ("2", "x")]),
        (['a,b\n1,5" tv\n2,"\n"\n'], [("1", '5" tv'), ("2", "\n")]),
        (["a,b\r\n1,x\r\n", "a,b\n2,y\n"], [("1", "x"), ("2", "y")]),
        (["a,b\n1,x\n", 'a,b\r\n2,"y\r\nz"\r\n'], [("1", "x"), ("2", "y\r\nz")]),
    ],
)
def test_csv_edge_cases_do_not_drop_or_alter_rows(spark, folder_with, texts, rows):
    assert_rows(
        read_csv(spark, folder_with(*texts), {"a": "string", "b": "string"}), rows
    )


def test_file_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    texts = [
        text
        for text in generate_random_texts(9000)
        if not set(text) & set("\r\n\N{BYTE ORDER MARK}")
    ]
    rows = list(zip(texts, reversed(texts), strict=True))
    write_csv(frame(spark, "a string, b string", rows).coalesce(1), str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        df = read_csv(spark, str(tmp_path), {})
        assert_rows(df, rows)
        assert df.select(spark_partition_id()).distinct().count() > 5


def test_schema_inference_preserves_leading_zeros(spark, folder_with):
    text = "zip,n,price,at,none\n01037,1,2,2018-01-01 10:00:00,\n20040,-3,2.5,,\n"
    df = infer_csv(spark, folder_with(text))
    dtypes = [dtype for _, dtype in df.dtypes]
    assert dtypes == ["string", "bigint", "double", "timestamp_ntz", "string"]
    assert_rows(df.select("zip", "price"), [("01037", 2.0), ("20040", 2.5)])


def test_parquet_is_cast_to_declared_schema(spark, tmp_path):
    path = str(tmp_path / "prices")
    frame(spark, "price double, zip string", [(1.5, "01037")]).write.parquet(path)
    assert_rows(read_parquet(spark, path, COLUMNS), [("01037", Decimal("1.5"))])
    with pytest.raises(ValueError, match="weight"):
        read_parquet(spark, path, {"weight": "int"})
