"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_index(
    timestamp: Column, duration: timedelta, start: datetime = EPOCH
) -> Column:
    """Return the index of the period containing `timestamp`. Period 0 begins at `start`; earlier ones are negative."""
    elapsed_micros = unix_micros(timestamp) - to_micros(start - EPOCH)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, period_micros), period_micros
    )


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def hour_start(timestamp: Column) -> Column:
    hour = timedelta(hours=1)
    return timestamp_micros(period_index(timestamp, hour) * to_micros(hour))
