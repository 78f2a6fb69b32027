"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, dayofweek, month, to_date, trunc, year

SECONDS_PER_HOUR = 3600


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:00 to 01:00 the next morning is one day."""
    return datediff(to_date(end), to_date(start))


def hours_between(start: str, end: str) -> Column:
    """Return the signed wall-clock difference between two timestamp columns in fractional hours."""
    seconds = (col(end) - col(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_HOUR


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col)


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1
