"""Calendar arithmetic on epoch seconds. It is all in UTC, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
FIRST_SUNDAY_EPOCH_SECONDS = 3 * SECONDS_PER_DAY


def nearest_week(ts: Column) -> Column:
    """The nearest Sunday 00:00, in epoch seconds. Wednesday noon goes to the later one."""
    shifted_ts = ts + SECONDS_PER_WEEK // 2
    return shifted_ts - F.pmod(
        shifted_ts - FIRST_SUNDAY_EPOCH_SECONDS, F.lit(SECONDS_PER_WEEK)
    )


def start_of_day(ts: Column) -> Column:
    """The midnight at or before a time, in epoch seconds."""
    return ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))


def utc_year(ts: Column) -> Column:
    """Return the calendar year of a timestamp."""
    return F.year(F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).cast("int")))
