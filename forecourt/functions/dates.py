"""Date and interval expressions for timezone-naive UTC timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_date, trunc


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return hours(24 * count)


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return expr(f"INTERVAL {count} HOURS")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing `timestamp`."""
    return trunc(to_date(timestamp), "week")
