"""Date arithmetic on TIMESTAMP_NTZ columns. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmill.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from `start` to `end` in fractional 24-hour days."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return seconds.cast("double") / SECONDS_PER_DAY


def elapsed_whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration in 24-hour days, rounded down. For example, 23:00 to 01:00 the next day gives 0."""
    return F.floor(elapsed_days(start, end)).cast("int")
