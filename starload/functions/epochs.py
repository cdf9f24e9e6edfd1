"""Conversions for timestamps in Unix epoch milliseconds.

All functions use integer arithmetic, so results do not depend on the session time zone and
out-of-range timestamps cannot fail a job.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.values import as_column

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_MIN_EPOCH_DAY = (date.min - date(1970, 1, 1)).days
_MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    dividend = as_column(dividend)
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("bigint")


def to_epoch_day(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to days since 1970-01-01."""
    return floor_div(epoch_ms, DAY_MS)


def epoch_day_to_date(epoch_day: Column | str) -> Column:
    """Convert an epoch day to a date, or null if it is outside the years 1 to 9999."""
    epoch_day = as_column(epoch_day)
    return F.date_from_unix_date(
        F.when(epoch_day.between(_MIN_EPOCH_DAY, _MAX_EPOCH_DAY), epoch_day).cast("int")
    )


def utc_date(epoch_ms: Column | str) -> Column:
    return epoch_day_to_date(to_epoch_day(epoch_ms))


def hour_start(epoch_ms: Column | str) -> Column:
    return F.try_multiply(floor_div(epoch_ms, HOUR_MS), F.lit(HOUR_MS))
