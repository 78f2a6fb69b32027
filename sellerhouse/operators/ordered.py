"""Running totals, ranks and exact quantiles over groups of any size.

A window function processes each group in one task, which becomes a straggler on skewed data.
These operators range-partition rows by (group, order) into evenly sized slices, so a large group
spans many slices. Windows run within each slice, and a small carry table propagates each slice's
aggregates to the others.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    greatest,
    grouping,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    when,
)

from sellerhouse.operators.joins import spread_join
from sellerhouse.sources.parquet import pin


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window ``frame``, by default all preceding rows in the group.

    ``combine`` merges the carry from other slices with the aggregate within the row's own slice.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int] = (Window.unboundedPreceding, -1)

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Apply the aggregate to ``value`` within an ordered window."""
        return self.aggregate(value).over(window.rowsBetween(*self.frame))


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over the group's preceding rows, or 0 for its first row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over the group's preceding rows, or null for its first row."""
    return RunningAggregate(value, F.max, greatest)


def group_sum(value: Column) -> RunningAggregate:
    """Return the sum over the whole group. Any carry already includes the current slice."""
    return RunningAggregate(
        value, F.sum, coalesce, (Window.unboundedPreceding, Window.unboundedFollowing)
    )


def next_value(value: Column) -> RunningAggregate:
    """Return the next row's value, or null for the last row. Values must ascend within the group."""
    return RunningAggregate(value, F.min, least, (1, 1))


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to every row, treating null as a regular key.

    ``order`` must be unique within each group. If ``keys`` is empty, all rows form one group.
    """
    # Range boundaries are sampled, so materialize the slices before two branches read them.
    sliced = pin(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    # Only groups that cross a slice boundary need a carry, so there are at most two rows per slice.
    carries = broadcast(_compute_slice_carries(sliced, keys, aggregates))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    result_cols = [
        agg.combine(col(f"_carry_{name}"), agg.over(agg.value, slice_window)).alias(
            name
        )
        for name, agg in aggregates.items()
    ]
    joined = spread_join(sliced, carries, [*keys, "_slice"], "left", nulls_match=True)
    return joined.select(*df.columns, *result_cols)


def _compute_slice_carries(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the carry into each slice from the others, for groups that span multiple slices."""
    partial_aggregates = sliced.groupBy(*keys, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    carry_cols = [
        agg.over(col(name), group_window.orderBy("_slice")).alias(f"_carry_{name}")
        for name, agg in aggregates.items()
    ]
    return (
        partial_aggregates.select(
            *keys, "_slice", count("*").over(group_window).alias("_parts"), *carry_cols
        )
        .where(col("_parts") > 1)
        .drop("_parts")
    )


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative frequency table of each group's distinct non-null values.

    ``copies`` is the value's frequency, ``below`` counts rows with a smaller value, and ``size`` is
    the group's non-null count. Group the result by ``keys`` and apply ``quantile`` or ``median``.
    """
    value_counts = (
        df.where(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    counts = col("copies")
    return with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        below=sum_before(counts),
        size=group_sum(counts),
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate ``value_positions`` output to the value at position ``ceil(probability * size)``."""
    cumulative_count = col("below") + col("copies")
    reaches_quantile = (
        cumulative_count * probability.denominator
        >= col("size") * probability.numerator
    )
    return F.min(when(reaches_quantile, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate ``value_positions`` output to the median, averaging the middle two for even sizes."""
    upper_median = F.max(when(col("below") * 2 <= col("size"), col(value_col)))
    return (quantile(value_col, Fraction(1, 2)) + upper_median) / 2


def with_ranks(df: DataFrame, keys: Sequence[str], **ranks: str) -> DataFrame:
    """Add a descending rank per named column: 1 plus the group's row count with a greater value.

    Nulls rank last. Ties are pre-aggregated, and all ranks are computed in one ordered pass.
    """
    value_cols = list(ranks.values())
    ranked_by = coalesce(
        *(when(grouping(column) == 0, column) for column in value_cols)
    )
    tie_counts = df.groupingSets(
        [[*keys, column] for column in value_cols], *keys, *value_cols
    ).agg(ranked_by.alias("_by"), count("*").alias("_tied"))
    order = [desc_nulls_last(column) for column in value_cols]
    rank_offsets = with_running_aggregates(
        tie_counts, [*keys, "_by"], order, _above=sum_before(col("_tied"))
    )
    for name, column in ranks.items():
        rank = (col("_above") + 1).alias(name)
        lookup = rank_offsets.where(col("_by") == column).select(*keys, column, rank)
        df = spread_join(df, lookup, [*keys, column], nulls_match=True)
    return df
