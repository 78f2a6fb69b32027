"""Appends and small-file compaction for the line fact table, partitioned by purchase month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lag,
    lit,
    pmod,
    some,
    xxhash64,
)

from sellerhouse.functions.dates import month_start
from sellerhouse.functions.measures import money_sum
from sellerhouse.operators.joins import spread_join
from sellerhouse.session import unique_name
from sellerhouse.sources.files import resolve
from sellerhouse.sources.journal import Journal
from sellerhouse.sources.parquet import pin

MONTH = "purchase_month"
TARGET_FILE_BYTES = 128 * 1024 * 1024


class MonthlyLines:
    """A table where each write adds one directory per month and a journal tracks the active ones.

    Files are immutable, so a failed write cannot lose or duplicate rows.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._folder = base_path
        self._journal = Journal(spark, f"{base_path}/_months")

    def read(self) -> DataFrame:
        """Read the stored order lines."""
        state = self._journal.latest()
        if state is None:
            raise LookupError(f"there is no line fact at {self._folder}")
        paths = (
            f"{self._folder}/{subdir}"
            for subdirs in state["months"].values()
            for subdir in subdirs
        )
        return self._spark.read.schema(state["schema"]).parquet(
            *paths, recursiveFileLookup=True
        )

    def append(self, lines: DataFrame) -> None:
        """Append order lines without a shuffle."""
        state = self._journal.latest() or {"schema": lines.schema.toDDL(), "months": {}}
        for month, subdir in self._write(
            lines.withColumn("month", _month_partition_value()), "month"
        ).items():
            state["months"].setdefault(month, []).append(subdir)
        self._journal.append(state)

    def health(self, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Return the ``files`` count, total ``bytes`` and ``is_compact`` flag for each month.

        A month is compact if every file is sorted by date, file date ranges overlap only at their
        boundaries, and it has either one file or an average file size of at least a quarter of
        ``file_bytes``. Only the date column is scanned.
        """
        file_stats = _get_file_stats(self.read())
        month_window = Window.partitionBy(MONTH).orderBy("first", "last")
        has_overlap = (col("first") < lag("last").over(month_window)).eqNullSafe(True)
        is_well_sized = (count("*") == 1) | (4 * avg("bytes") >= file_bytes)
        return pin(
            file_stats.withColumn("is_faulty", col("is_jumbled") | has_overlap)
            .groupBy(MONTH)
            .agg(
                count("*").alias("files"),
                F.sum("bytes").alias("bytes"),
                (is_well_sized & ~some("is_faulty")).alias("is_compact"),
            )
        )

    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES
    ) -> tuple[DataFrame, DataFrame]:
        """Rewrite the months that are not compact, and return the ``health`` before and after.

        If sorted rows compress into undersized files, the month is rewritten with fewer files.
        """
        if file_bytes < 1:
            raise ValueError("file_bytes must be positive")
        before = after = self.health(file_bytes)
        while not (fragmented := after.where("NOT is_compact")).isEmpty():
            target_file_count = ceil(col("bytes") / file_bytes).alias("files")
            self._rewrite(fragmented.select(MONTH, target_file_count))
            after = self.health(file_bytes)
        return before, after

    def _rewrite(self, target_file_counts: DataFrame) -> None:
        """Split each month into its target ``files`` by row number, so a skewed date spans several."""
        lines = self.read()
        month_window = Window.partitionBy(MONTH)
        daily_counts = lines.groupBy(
            "purchase_date", month_start("purchase_date").alias(MONTH)
        ).count()
        offsets = spread_join(
            daily_counts, target_file_counts, MONTH, nulls_match=True
        ).withColumns(
            {
                "earlier": F.sum("count").over(month_window.orderBy("purchase_date"))
                - col("count"),
                "per_file": F.sum("count").over(month_window) / col("files"),
            }
        )
        salted = lines.withColumn(
            "draw", xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        approx_row_number = col("earlier") + pmod("draw", "count")
        assigned_lines = spread_join(
            salted, pin(offsets), "purchase_date", nulls_match=True
        ).select(
            *lines.columns,
            _month_partition_value().alias("month"),
            floor(approx_row_number / col("per_file")).alias("file"),
        )
        sorted_lines = assigned_lines.repartition("month", "file").sortWithinPartitions(
            "month", "file", "purchase_date"
        )
        written_paths = self._write(sorted_lines, "month", "file")
        state = self._journal.latest()
        state["months"] |= {month: [subdir] for month, subdir in written_paths.items()}
        self._journal.append(state)

    def _write(self, df: DataFrame, *partition_cols: str) -> dict[str, str]:
        """Write to a new directory and return the relative path of each month partition."""
        dir_name = unique_name("lines")
        writer = df.write.option("maxRecordsPerFile", 0).partitionBy(*partition_cols)
        writer.parquet(f"{self._folder}/{dir_name}")
        fs, output_path = resolve(self._spark, f"{self._folder}/{dir_name}")
        entries = (status.getPath().getName() for status in fs.listStatus(output_path))
        return {
            month: f"{dir_name}/{month}"
            for month in entries
            if month.startswith("month=")
        }


def compact_and_report(
    table: MonthlyLines, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table and report each month's totals and its file counts before and after."""
    before, after = table.compact(file_bytes)
    lines_by_month = table.read().groupBy(month_start("purchase_date").alias(MONTH))
    report = lines_by_month.agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        money_sum("item_total").alias("revenue"),
    )
    is_rewritten = (~col("is_compact")).alias("rewritten")
    file_counts = spread_join(
        before,
        after.select(MONTH, col("files").alias("files_after")),
        MONTH,
        nulls_match=True,
    ).select(MONTH, col("files").alias("files_before"), "files_after", is_rewritten)
    return spread_join(report, file_counts, MONTH, nulls_match=True)


def _get_file_stats(lines: DataFrame) -> DataFrame:
    """Return each file's month, size, ``first`` and ``last`` date, and whether it is unsorted."""
    row_index = col("_metadata.row_index")
    daily_row_ranges = lines.groupBy(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("bytes"),
        "purchase_date",
    ).agg(F.min(row_index).alias("start"), F.max(row_index).alias("end"))
    is_unsorted = col("start") < lag("end").over(
        Window.partitionBy("file").orderBy("purchase_date")
    )
    return (
        daily_row_ranges.withColumn("falls", is_unsorted.eqNullSafe(True))
        .groupBy("file", "bytes", month_start("purchase_date").alias(MONTH))
        .agg(
            F.min("purchase_date").alias("first"),
            F.max("purchase_date").alias("last"),
            some("falls").alias("is_jumbled"),
        )
    )


def _month_partition_value() -> Column:
    return coalesce(month_start("purchase_date").cast("string"), lit("undated"))
