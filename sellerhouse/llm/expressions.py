"""Column expressions for per-row array operations."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark inlines projections into lambdas and does not eliminate common subexpressions there, so
    without this an array would be recomputed for each element that references it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of integers with an associative ``combine`` whose identity is 0.

    The stride doubles with each pass, giving O(n log n) work compared with O(n^2) for appending
    to an accumulator.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: combine(before(acc, i, stride), x))

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(passes, items.cast("array<int>"), scan_step)

    return let(values, scan)


def before(values: Column, index: Column, offset: Column | int = 1) -> Column:
    """Return the integer at ``index - offset``, or 0 if it is null or out of bounds."""
    return coalesce(get(values, index - offset), lit(0))


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array from a single string that the optimizer folds into a literal."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
