"""Time keys of call detail records, computed in UTC.

The keys are derived from the instant's microseconds since the epoch with
integer arithmetic, so they are the same whatever the session time zone is
and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000
# 1970-01-01 was a Thursday: day 0 has weekday 4 when Sunday is 0.
_EPOCH_WEEKDAY = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts).cast("timestamp"))


def truncate_to_hour(ts: Column | str) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(_MICROS_PER_HOUR)))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of ``ts``."""
    return F.floor(_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts))


def day_of_week(ts: Column | str) -> Column:
    """Weekday in UTC: 0 for Sunday through 6 for Saturday."""
    return F.pmod(utc_day_number(ts) + F.lit(_EPOCH_WEEKDAY), F.lit(7)).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    """Hour of the day in UTC, 0 to 23."""
    m = _micros(ts)
    return F.floor(F.pmod(m, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def month_key(day_key: Column | str) -> Column:
    """First six characters of a ``yyyyMMdd`` day key."""
    return F.substring(_col(day_key), 1, 6)


def hour_key(ts: Column | str) -> Column:
    """UTC hour as two digits with a leading zero."""
    return F.lpad(hour_of_day(ts).cast("string"), 2, "0")


def call_time_keys(start: str = "start_datetime", day_key: str = "par_day") -> dict[str, Column]:
    """The five keys added to call records, by output column name."""
    return {
        "start_date_time": truncate_to_hour(start),
        "day_of_week": day_of_week(start),
        "hour": hour_of_day(start),
        "par_month": month_key(day_key),
        "par_hour": hour_key(start),
    }
