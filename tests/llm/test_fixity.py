"""Tests for WARC archives and fixity audits, using synthetic pages and simulated corruption."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest

from sellerhouse.llm import fixity
from sellerhouse.llm.corpus import TABLE_SCHEMAS
from sellerhouse.llm.fixity import MerkleTree, audit_replicas, locate_differences
from sellerhouse.llm.warc import scan_archive, build_warc_records, write_archive
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, frame, settings

EDGE_CASE_PAGES = [
    *((n, f"https://example.org/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None, "ends in a blank line\r\n\r\n"),
    (20, "https://example.org/a b\r\nContent-Length: 1", "speaks of WARC/1.1\r\n"),
    *[(21, "https://example.org/twice", "<p>twice</p>")] * 2,
]


def archive(spark, pages, output_dir, compress=False):
    """Write pages to a single WARC file and return its path."""
    records_df = build_warc_records(
        frame(spark, TABLE_SCHEMAS["pages"], pages).coalesce(1), "2024-01-01T00:00:00Z"
    )
    write_archive(records_df, str(output_dir), compress)
    [path] = output_dir.glob("[0-9]*")
    return path


def parse_archive_records(content):
    """Yield each record's offset, raw bytes and content block, based on its Content-Length."""
    offset = 0
    while offset < len(content):
        block_start = content.index(b"\r\n\r\n", offset) + 4
        end = block_start + int(
            re.search(rb"\nContent-Length: (\d+)", content[offset:])[1]
        )
        assert content.startswith(b"WARC/1.1\r\n", offset) and content.startswith(
            b"\r\n\r\n", end
        )
        yield offset, content[offset : end + 4], content[block_start:end]
        offset = end + 4


def build_merkle_tree(spark, base_dir: Path, files):
    for name, content in files.items():
        (base_dir / "archive" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "archive" / name).write_bytes(content)
    return MerkleTree.build(spark, f"{base_dir}/archive", f"{base_dir}/tree")


@pytest.fixture(scope="module")
def content(spark, tmp_path_factory):
    pages = [(n, f"https://example.org/{n}", generate_text(600, n)) for n in range(400)]
    return archive(
        spark, pages, tmp_path_factory.mktemp("pages") / "archive"
    ).read_bytes()


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    path = archive(spark, EDGE_CASE_PAGES, tmp_path / "an archive", compress)
    records = list(
        parse_archive_records(
            gzip.decompress(path.read_bytes()) if compress else path.read_bytes()
        )
    )
    assert [block.decode() for *_, block in records] == [
        html or "" for *_, html in EDGE_CASE_PAGES
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        scanned_df = scan_archive(spark, str(path.parent))
    assert_rows(
        scanned_df.select("file", "offset", "length", "sha256", "intact"),
        [
            (path.name, offset, len(r), hashlib.sha256(r).hexdigest(), True)
            for offset, r, _ in records
        ],
    )


def test_locates_corrupted_byte_by_expanding_one_range(
    spark, tmp_path, content, monkeypatch
):
    offset, record, _ = list(parse_archive_records(content))[250]
    corrupted = bytearray(content)
    corrupted[offset + 1000] ^= 0x80
    left_tree = build_merkle_tree(
        spark, tmp_path / "a", {"x/1.warc": content, "y/1.warc": content}
    )
    right_tree = build_merkle_tree(
        spark, tmp_path / "b" / "deeper", {"x/1.warc": content, "y/1.warc": corrupted}
    )
    child_counts = []
    original_children = MerkleTree.children

    def spy_children(*args):
        child_counts.append(original_children(*args).count())
        return original_children(*args)

    monkeypatch.setattr(MerkleTree, "children", spy_children)
    extent = offset, len(record)
    assert_rows(
        locate_differences(left_tree, right_tree).drop("record_id"),
        [
            (
                "y/1.warc",
                "altered",
                "https://example.org/250",
                *extent,
                True,
                *extent,
                False,
            )
        ],
    )
    assert max(child_counts) < 1.1 * fixity.RANGE_BYTES[-1] / len(record)
    child_counts.clear()
    assert locate_differences(left_tree, left_tree).isEmpty()
    assert not child_counts


def test_distinguishes_missing_extra_and_moved_records(spark, tmp_path, content):
    a, b, c = (record for _, record, _ in list(parse_archive_records(content))[:3])
    versions = {
        "cut.warc": (a + b + c, a + c),
        "grown.warc": (a + a, a + a + a),
        "marked.warc": (a, "\N{BYTE ORDER MARK}".encode() + a),
        "length.warc": (a + b, re.sub(rb"Length: \d", b"Length: 9", a) + b),
        "torn.warc.gz": (gzip.compress(a), gzip.compress(a)[:50]),
    }
    left_files, right_files = (
        {name: pair[side] for name, pair in versions.items()} for side in (0, 1)
    )
    left_files["lost.warc"] = b
    differences = locate_differences(
        build_merkle_tree(spark, tmp_path / "a", left_files),
        build_merkle_tree(spark, tmp_path / "b", right_files),
    ).collect()
    assert {row.file for row in differences if row.finding == "resized"} == set(
        left_files
    ) - {"length.warc"}
    assert_rows(
        [(row.file, row.finding, row.url[-1]) for row in differences if row.url],
        [
            ("cut.warc", "missing", "1"),
            ("cut.warc", "moved", "2"),
            ("grown.warc", "extra", "0"),
            ("length.warc", "altered", "0"),
            ("lost.warc", "missing", "1"),
            ("torn.warc.gz", "missing", "0"),
        ],
    )


def test_empty_archives_have_no_differences(spark, tmp_path):
    archive(spark, [], tmp_path / "a")
    (tmp_path / "b").mkdir()
    assert audit_replicas(spark, f"{tmp_path}/a", f"{tmp_path}/b").isEmpty()
