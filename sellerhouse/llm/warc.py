"""Write and scan web archives in the WARC 1.1 format (ISO 28500)."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    least,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    substr,
    substring_index,
    when,
)

from sellerhouse.llm.expressions import coalesce_empty
from sellerhouse.operators.ordered import group_sum, sum_before, with_running_aggregates
from sellerhouse.sources.files import resolve
from sellerhouse.sources.parquet import pin

_BLANK_LINE = "\r\n\r\n"
_MAGIC = "WARC/1."
# One record's trailer followed by the next record's magic prefix.
_RECORD_DELIMITER = _BLANK_LINE + _MAGIC


def build_warc_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """Build a resource ``record``, without its trailer, from ``page_id``, ``url`` and ``html``.

    ``captured_at`` is a timestamp such as 2024-01-31T12:00:00Z. The record ID is derived from the
    page ID and URL. Null HTML becomes an empty block, a null URL becomes about:blank, and
    whitespace in a URL is escaped so that it cannot break the header. Rows are not deduplicated.
    """
    block = coalesce_empty("html")
    id_hash = md5(concat_ws(" ", "page_id", "url"))
    uuid = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    header = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": format_string("<urn:uuid:%s>", uuid),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": regexp_replace(
            coalesce("url", lit("about:blank")), r"\s", "%20"
        ),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2(block, 256)),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(block),
    }
    header_lines = (concat_ws(": ", lit(name), value) for name, value in header.items())
    record = concat_ws("\r\n", lit(f"{_MAGIC}1"), *header_lines, lit(""), block)
    return pages.select(record.alias("record"))


def write_archive(records: DataFrame, archive_dir: str, compress: bool = True) -> None:
    """Write each partition's records, in order, as one numbered .warc or .warc.gz file.

    ``archive_dir`` must not already exist. Each compressed file is a single gzip stream.
    """
    options = {"lineSep": _BLANK_LINE, "zlib.compress.level": "BEST_SPEED"}
    writer = records.select("record").write.options(**options)
    writer.text(archive_dir, compression="gzip" if compress else "none")

    spark = records.sparkSession
    fs, root = resolve(spark, archive_dir)
    for status in fs.listStatus(root):
        if match := re.fullmatch(
            r"part-(\d+)-.*c(\d+)\.txt(.*)", status.getPath().getName()
        ):
            _, target_path = resolve(
                spark, f"{archive_dir}/{match[1]}-{match[2]}.warc{match[3]}"
            )
            if not fs.rename(status.getPath(), target_path):
                raise OSError(f"could not name {target_path}")


def scan_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return metadata for every record in the .warc and .warc.gz files under ``archive_dir``.

    Each row has the relative ``file`` path, the ``offset`` and ``length`` in uncompressed bytes,
    the ``record_id``, the ``url`` and the ``sha256`` of the record. ``intact`` indicates whether
    the block matches its declared SHA-256 digest, and is null if none is declared.

    Records are split on the delimiter rather than by declared length, so the scan recovers after
    corrupt data and an uncompressed file can be split across tasks. A block that contains the
    delimiter appears as two records. A compressed file is read up to the first decoding error.
    """
    fs, root = resolve(spark, archive_dir)
    root_depth = fs.makeQualified(root).depth()
    reader = spark.read.option("ignoreCorruptFiles", "true")
    raw_records = reader.text(
        archive_dir,
        lineSep=_RECORD_DELIMITER,
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    root_prefix_pattern = rf"^\w+:(//[^/]*)?(/[^/]+){{{root_depth}}}/"
    metadata = pin(
        raw_records.select(
            regexp_replace("_metadata.file_path", root_prefix_pattern, "").alias(
                "file"
            ),
            col("_metadata.file_size").alias("file_size"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            (octet_length("value") + len(_RECORD_DELIMITER)).alias("stride"),
            *_record_metadata_columns(col("value")),
        )
    )
    stride = col("stride")
    with_offsets = with_running_aggregates(
        metadata,
        ["file"],
        ["split", "place"],
        start=sum_before(stride),
        total=group_sum(stride),
    )
    offset = greatest(col("start") - len(_MAGIC), lit(0))
    end = least(
        col("start") + stride - len(_MAGIC), col("total") - len(_RECORD_DELIMITER)
    )
    byte_range = [offset.alias("offset"), (end - offset).alias("length")]
    return with_offsets.select(
        "file", "file_size", *byte_range, "record_id", "url", "sha256", "intact"
    )


def _record_metadata_columns(raw_record: Column) -> list[Column]:
    header = substring_index(raw_record, _BLANK_LINE, 1)

    def extract_field(name: str, pattern: str = r"[^\r\n]+") -> Column:
        return nullif(
            regexp_extract(header, rf"(?i)\n{name}: *({pattern})", 1), lit("")
        )

    content = raw_record.cast("binary")
    block_start = octet_length(header) + len(_BLANK_LINE)
    block_length = extract_field("Content-Length", r"\d{1,9}").cast("int")
    block = substr(content, block_start + 1, block_length)
    declared_digest = lower(extract_field("WARC-Block-Digest: *sha256", "[0-9a-f]{64}"))

    # After splitting, only a file's first record has its magic prefix and only the last its trailer.
    has_trailer = length(content).eqNullSafe(
        block_start + block_length + len(_BLANK_LINE)
    )
    prefix = when(raw_record.startswith(_MAGIC), "").otherwise(_MAGIC)
    full_record = concat(
        prefix, raw_record, when(has_trailer, "").otherwise(_BLANK_LINE)
    )
    return [
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Target-URI").alias("url"),
        sha2(full_record, 256).alias("sha256"),
        (sha2(block, 256) == declared_digest).alias("intact"),
    ]
