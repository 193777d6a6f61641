"""Hourly folder names and time arithmetic on timezone-naive timestamps interpreted as UTC.

`date_format` and `timestampdiff` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. The functions in this module avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from enum import Enum

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from rowferry.functions.numbers import truncating_divide, floor_divide
from rowferry.functions.text import column

EPOCH = datetime(1970, 1, 1)
ONE_HOUR = timedelta(hours=1)
UNKNOWN_HOUR = "unknown"


class Layout(Enum):
    """Naming scheme for hourly folders. The value is the separator between date and hour."""

    FLAT = "--"
    NESTED = "/"


def to_naive_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to naive UTC. Naive inputs are assumed to be UTC."""
    dt = dt or datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(' ')}'")


def utc_timestamp_column(df: DataFrame, name: str) -> Column:
    """Convert any date or timestamp column to a TIMESTAMP_NTZ in UTC."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return from_epoch_micros(F.unix_micros(column(name)))
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return column(name).cast("timestamp_ntz")
    raise TypeError(f"{name} is {data_type.simpleString()}, not a date or timestamp")


def epoch_micros(timestamp: Column) -> Column:
    return truncating_divide(
        timestamp - timestamp_literal(EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def time_slot(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of `duration` containing `timestamp`."""
    return floor_divide(epoch_micros(timestamp), to_micros(duration))


def slot_start(slot: Column, duration: timedelta) -> Column:
    return from_epoch_micros(slot * to_micros(duration))


def hour_folder(timestamp: Column, layout: Layout) -> Column:
    """Return the hourly folder name: yyyy-MM-dd--HH or yyyy-MM-dd/HH, or 'unknown' for null."""
    day = timestamp.cast("date").cast("string")
    hour = F.lpad(F.hour(timestamp).cast("string"), 2, "0")
    return F.coalesce(F.concat(day, F.lit(layout.value), hour), F.lit(UNKNOWN_HOUR))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return time_slot(timestamp, ONE_HOUR)


def hour_folder_name(hour: int | None, layout: Layout) -> str:
    """Return the folder name for an `epoch_hour` value, in the same format as `hour_folder`."""
    if hour is None:
        return UNKNOWN_HOUR
    return str(np.datetime64(hour, "h")).replace("T", layout.value)


def run_folder(run_time: datetime | None = None, layout: Layout = Layout.FLAT) -> str:
    """Return the folder name for the UTC hour of `run_time` (default: now)."""
    return hour_folder_name((to_naive_utc(run_time) - EPOCH) // ONE_HOUR, layout)
