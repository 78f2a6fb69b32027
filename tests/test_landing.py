"""Tests for landing CSV ingestion against Python's CSV reader. All malformed input is synthetic."""

import csv
import io
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from sellerhouse.plans import queries
from sellerhouse.schemas import EXTRACT_SCHEMAS
from sellerhouse.sources import landing
from sellerhouse.sources.parquet import read_table
from tests.brute_force import (
    parse_csv_rows,
    get_file_status,
    parse_landed_records,
    parse_field,
)
from tests.odd_shop import generate_random_texts
from tests.small_shop import at
from tests.support import assert_rows, frame, run_sql, write_inputs

TRANSLATIONS_FEED = "raw_category_translation"
HEADER = "product_category_name,product_category_name_english\n"


@pytest.fixture(params=["odd", "sample"])
def source(request):
    return request.getfixturevalue(request.param)


def read_landing_files(source):
    return run_sql(source, "FROM landing_files")


def expected_valid_rows(source, feed):
    return [
        row[:2] + row[3:]
        for row in parse_landed_records(read_landing_files(source), feed)
        if row[2] is None
    ]


def parse_text(spark, text):
    files_df = frame(
        spark, "landing_files", [(1, TRANSLATIONS_FEED, at("10-04"), text)]
    )
    return landing.cast_feed_records(
        landing.parse_files(files_df), TRANSLATIONS_FEED
    ).drop("file_id")


def is_time(value):
    try:
        return bool(parse_field(value, "timestamp_ntz"))
    except ValueError:
        return False


def test_audit_counts_valid_and_invalid_records(spark, source):
    valid_counts = Counter(
        row[0] for feed in EXTRACT_SCHEMAS for row in expected_valid_rows(source, feed)
    )
    expected = []
    for file_id, feed, _, text in read_landing_files(source):
        record_count = len(parse_csv_rows(text)[1:])
        counts = (
            record_count,
            valid_counts[file_id],
            record_count - valid_counts[file_id],
        )
        expected.append((file_id, feed, get_file_status(feed, text), *counts))
    assert_rows(queries.landing_file_audit(spark, source), expected)


def test_items_are_cast_or_quarantined(spark, source, tmp_path):
    feed = "raw_order_items"
    files = read_landing_files(source)
    records = list(parse_landed_records(files, feed))
    assert_rows(
        queries.landing_ingest_order_items(spark, source, str(tmp_path)), records
    )
    assert_rows(
        read_table(spark, f"{tmp_path}/raw", feed), expected_valid_rows(source, feed)
    )

    texts = {
        file_id: text for file_id, file_feed, _, text in files if file_feed == feed
    }
    bad_header_records = [
        (file_id, record_no, "bad_header")
        for file_id, text in texts.items()
        if get_file_status(feed, text) == "bad_header"
        for record_no in range(1, len(parse_csv_rows(text)))
    ]
    rejected_rows = read_table(
        spark, f"{tmp_path}/quarantine", "rejected_records"
    ).collect()
    assert_rows(
        [(row.file_id, row.record_no, row.reject_reason) for row in rejected_rows],
        [record[:3] for record in records if record[2]] + bad_header_records,
    )
    for row in rejected_rows:
        assert parse_csv_rows(row.record_text) == [
            parse_csv_rows(texts[row.file_id])[row.record_no]
        ]

    rejected_files_df = read_table(spark, f"{tmp_path}/quarantine", "refused_files")
    statuses = [
        (file_id, get_file_status(feed, text)) for file_id, text in texts.items()
    ]
    assert_rows(
        rejected_files_df.select("file_id", "reject_reason"),
        [s for s in statuses if s[1] != "ok"],
    )


def test_ingestion_preserves_review_text(spark, source):
    assert_rows(
        queries.landing_ingest_reviews(spark, source),
        expected_valid_rows(source, "raw_reviews"),
    )


def test_schema_inference_uses_all_values(spark, source):
    file_counts = Counter()
    values_by_column = defaultdict(list)
    for _, feed, _, text in read_landing_files(source):
        header, *records = parse_csv_rows(text) or [[]]
        for index, name in enumerate(header):
            file_counts[feed, name] += 1
            values_by_column[feed, name] += [
                r[index] for r in records if len(r) == len(header) and r[index]
            ]
    integer_pattern = "-?(0|[1-9][0-9]{0,17})"
    expected = []
    for column, values in values_by_column.items():
        match_counts = {
            "bigint": sum(
                bool(re.fullmatch(integer_pattern, value)) for value in values
            ),
            "double": sum(
                bool(re.fullmatch(rf"{integer_pattern}(\.[0-9]+)?", value))
                for value in values
            ),
            "timestamp": sum(map(is_time, values)),
        }
        dtype = next(
            (name for name, n in match_counts.items() if values and n == len(values)),
            "string",
        )
        expected.append(
            (*column, file_counts[column], len(values), *match_counts.values(), dtype)
        )
    assert_rows(queries.landing_schema_inference(spark, source), expected)


def test_multi_megabyte_field_is_not_truncated(spark):
    long_text = 'a "quoted",\r\n\r\nline ' * 100_000
    escaped_text = long_text.replace('"', '""')
    assert_rows(
        parse_text(spark, f'{HEADER}x,"{escaped_text}"'), [(1, None, "x", long_text)]
    )


def test_random_text_round_trips_through_csv_quoting(spark):
    texts = generate_random_texts(2000)
    buffer = io.StringIO()
    pairs = list(zip(texts, reversed(texts), strict=True))
    csv.writer(buffer).writerows(pairs)
    expected = [(record_no, None, *pair) for record_no, pair in enumerate(pairs, 1)]
    assert_rows(parse_text(spark, HEADER + buffer.getvalue()), expected)


def test_malformed_quoting_does_not_affect_other_records(spark):
    records_df = parse_text(spark, f'{HEADER}5" nails,a\nb,c\n"never closed,d\ne,f')
    assert_rows(
        records_df.where("record_no IN (2, 4)"),
        [(2, None, "b", "c"), (4, None, "e", "f")],
    )


def test_rejects_file_with_duplicate_required_column(spark):
    assert parse_text(spark, f"product_category_name,{HEADER}a,b,c").isEmpty()


def test_feed_is_derived_from_directory_name(spark, tmp_path):
    (tmp_path / TRANSLATIONS_FEED).mkdir()
    for name, text in [("first", f"{HEADER}a,b\r\n"), ("second", f'{HEADER}"c\r\n",d')]:
        (tmp_path / TRANSLATIONS_FEED / f"{name}.csv").write_bytes(text.encode())
    parsed = landing.parse_files(landing.read_landing_folder(spark, str(tmp_path)))
    valid_df = landing.good_records(parsed, TRANSLATIONS_FEED)
    assert_rows(valid_df.drop("file_id"), [(1, "a", "b"), (1, "c\r\n", "d")])


def test_refresh_builds_mart_from_valid_records_and_is_idempotent(spark, odd, tmp_path):
    valid_rows_by_feed = {
        feed: [row[2:] for row in expected_valid_rows(odd, feed)]
        for feed in EXTRACT_SCHEMAS
    }
    valid_source = write_inputs(tmp_path / "accepted", valid_rows_by_feed)
    loadable_kpis_sql = """-- uses: seller_kpis
        FROM seller_kpis WHERE (length(seller_id) > 64 OR length(seller_state) > 4
            OR length(seller_city) > 128 OR avg_review_score >= 100) IS NOT TRUE"""
    rounding_steps = [Decimal(step) for step in ("0.01", "0.0001", "0.01", "0.01")]
    expected = [
        (
            *row[:5],
            *(
                kpi and Decimal(str(kpi)).quantize(step, ROUND_HALF_UP)
                for kpi, step in zip(row[5:], rounding_steps)
            ),
        )
        for row in run_sql(valid_source, loadable_kpis_sql)
    ]
    row_count_diff_sql = """-- uses: warehouse_load
        SELECT table_name, -unfit_rows FROM warehouse_load WHERE table_name <> 'dim_date'"""
    for _ in range(2):
        assert_rows(
            queries.warehouse_refresh_from_csv(spark, odd, f"{tmp_path}/out"), expected
        )
        reconciliation_df = read_table(
            spark, f"{tmp_path}/out/audits", "reconciliation"
        )
        assert_rows(
            reconciliation_df.select("table_name", "difference"),
            run_sql(valid_source, row_count_diff_sql),
        )
