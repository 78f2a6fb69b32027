"""Row-level diffs between two warehouse loads, including changes that row counts would miss."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    greatest,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from sellerhouse.operators.joins import sieved
from sellerhouse.operators.rows import union_with_label
from sellerhouse.session import run_concurrently
from sellerhouse.sources.parquet import pin

_NUM_KEY_GROUPS = 4096


def compare_tables(
    old_tables: Mapping[str, DataFrame],
    new_tables: Mapping[str, DataFrame],
    likely_changed: Collection[str] = (),
) -> DataFrame:
    """Run ``compare_rows`` on every table and union the results, labeled by ``table_name``.

    Each diff runs as a separate query and is materialized in the scratch directory. Adaptive query
    execution replans after every stage, which is slow and memory-intensive for all tables at once.
    """

    def diff_table(name: str) -> DataFrame:
        return pin(
            compare_rows(old_tables[name], new_tables[name], name in likely_changed)
        )

    spark = next(iter(old_tables.values())).sparkSession
    return union_with_label(
        run_concurrently(spark, old_tables, diff_table), "table_name"
    )


def compare_rows(
    old_df: DataFrame, new_df: DataFrame, likely_changed: bool = False
) -> DataFrame:
    """Return one row per key (the first column) whose rows differ, using null-safe equality.

    Identical rows are matched one to one, so duplicates count. If a key has one row on each side,
    ``changed_columns`` lists the columns that differ. Checksums first prune unchanged keys, so
    their rows are never shuffled. The rest are compared by value, aggregating by full row and then
    by key, so partial aggregation reduces a skewed key within each task.

    ``likely_changed`` saves one scan of a heavily changed table and never affects the result.
    """
    combined_df = union_with_label({"old": old_df, "new": new_df}, "_side")
    candidates_df = _find_diff_candidates(combined_df, old_df.columns, likely_changed)
    row_counts_df = candidates_df.groupBy(*old_df.columns).agg(
        *(count_if(col("_side") == side).alias(f"_{side}") for side in ("old", "new"))
    )
    count_delta = col("_new") - col("_old")
    row_struct = struct(*old_df.columns)
    key_summary_df = row_counts_df.groupBy(
        col(old_df.columns[0]).cast("string").alias("row_key")
    ).agg(
        F.sum("_old").alias("rows_before"),
        F.sum("_new").alias("rows_after"),
        F.sum(greatest(-count_delta, lit(0))).alias("rows_removed"),
        F.sum(greatest(count_delta, lit(0))).alias("rows_added"),
        F.max(when(count_delta < 0, row_struct)).alias("was"),
        F.max(when(count_delta > 0, row_struct)).alias("now"),
    )
    old_row, new_row = col("was"), col("now")
    changed_cols = (
        when(~old_row[name].eqNullSafe(new_row[name]), name) for name in old_df.columns
    )
    is_one_to_one = (col("rows_before") == 1) & (col("rows_after") == 1)
    return (
        key_summary_df.where(col("rows_removed") + col("rows_added") > 0)
        .withColumn(
            "changed_columns", when(is_one_to_one, concat_ws(",", *changed_cols))
        )
        .drop("was", "now")
    )


def _find_diff_candidates(
    combined_df: DataFrame, columns: list[str], likely_changed: bool
) -> DataFrame:
    """Return all rows for keys whose old and new checksums differ, plus a few false positives.

    Keys are first checked in a fixed number of hash groups, so an unchanged table needs one scan.
    Widespread changes affect every group, so ``likely_changed`` skips to the per-key checksums.
    A checksum sums 64-bit row hashes, so the probability of missing a change is 1 in 2^64.
    """
    # xxhash64 skips nulls, so null flags are needed to detect a value moving into a null column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    hashed_df = combined_df.withColumns(
        {"_key": xxhash64(columns[0]), "_row": row_hash}
    )
    candidates_df = (
        hashed_df if likely_changed else _filter_mismatched_groups(hashed_df)
    )
    return sieved(
        hashed_df, _find_checksum_mismatches(candidates_df, "_key"), "_key"
    ).select(*combined_df.columns)


def _filter_mismatched_groups(hashed_df: DataFrame) -> DataFrame:
    """Keep rows in key groups whose checksums differ. If none do, Spark prunes the later steps."""
    with_group_df = hashed_df.withColumn("_group", pmod("_key", _NUM_KEY_GROUPS))
    group_ids = ", ".join(
        str(group)
        for (group,) in _find_checksum_mismatches(with_group_df, "_group").collect()
    )
    return (
        with_group_df.where(f"_group IN ({group_ids})")
        if group_ids
        else with_group_df.limit(0)
    )


def _find_checksum_mismatches(hashed_df: DataFrame, group_col: str) -> DataFrame:
    """Return the values of ``group_col`` whose old and new checksums differ."""

    def checksum_delta(hash_half: Column) -> Column:
        return F.sum(when(col("_side") == "old", -hash_half).otherwise(hash_half))

    # Sum the high and low 32 bits separately to avoid overflow.
    high_bits = shiftright("_row", 32)
    low_bits = shiftright(shiftleft("_row", 32), 32)
    is_mismatch = (checksum_delta(high_bits) != 0) | (checksum_delta(low_bits) != 0)
    return (
        hashed_df.groupBy(group_col)
        .agg(is_mismatch.alias("_differs"))
        .where("_differs")
        .select(group_col)
    )
