"""Tests that applying a change batch does not shuffle or modify unaffected rows."""

import pytest
from pyspark.sql.functions import col, rpad, when

from sellerhouse.incremental.changes import build_change_feed, build_current_tables
from sellerhouse.model.tables import MART, open_tables
from sellerhouse.plans import changes
from sellerhouse.sources.versioned import VersionedTable
from tests.small_shop import SMALL_TABLES, order_delete
from tests.support import (
    assert_rows,
    get_compression_codecs,
    measure_shuffle_bytes,
    write_inputs,
)


@pytest.mark.usefixtures("as_if_large")
def test_read_after_merge_does_not_shuffle_base_rows(spark, tmp_path):
    base_df = spark.range(5000).withColumn("text", rpad("id", 1000, "x"))
    current_df = base_df.withColumn("text", when(col("id") != 7, col("text")))
    table = VersionedTable(spark, str(tmp_path), ["id"]).overwrite(base_df)
    table.merge(current_df.where("id = 7"))
    assert measure_shuffle_bytes(table.read()) < 5000 * 1000 / 100
    assert_rows(table.read(), current_df)
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_prefilter_false_positives_do_not_change_seller_kpis(
    spark, tmp_path, monkeypatch
):
    feeds = {"order_updates": [], "order_deletes": [order_delete(1, "03-01", "o2")]}
    tables = open_tables(spark, write_inputs(tmp_path / "inputs", SMALL_TABLES | feeds))
    monkeypatch.setattr(changes, "sieved", lambda df, *_: df)
    stored_tables = changes.ChangingTables(spark, str(tmp_path)).start(tables)
    stored_tables.apply(build_change_feed(tables), tables)
    assert_rows(stored_tables.read()[MART], build_current_tables(tables)[MART])
