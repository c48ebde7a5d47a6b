"""UTC calendar arithmetic on epoch seconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    try_add,
    try_subtract,
    unix_date,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Upper bound on epoch seconds, to avoid overflowing the timestamp type.
MAX_EPOCH_SECONDS = 9_000_000_000_000


def floor_to(seconds: Column, interval: int) -> Column:
    return try_subtract(seconds, pmod(seconds, lit(interval)))


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range, so one bad message cannot fail a stream."""
    return when(
        epoch_seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        timestamp_seconds(epoch_seconds),
    )


def window_bounds(epoch_seconds: Column, minutes: int) -> dict[str, Column]:
    """Return the epoch-aligned tumbling window ``[window_start, window_end)`` containing ``epoch_seconds``."""
    if minutes <= 0:
        raise ValueError(f"a window must last at least a minute, not {minutes}")
    start = floor_to(epoch_seconds, minutes * SECONDS_PER_MINUTE)
    end = try_add(start, lit(minutes * SECONDS_PER_MINUTE))
    return {
        "window_start": epoch_to_timestamp(start),
        "window_end": epoch_to_timestamp(end),
    }


def hour_start(timestamp: Column) -> Column:
    return timestamp_seconds(floor_to(unix_seconds(timestamp), SECONDS_PER_HOUR))


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_to_epoch_seconds(date: Column) -> Column:
    """Return the epoch seconds at midnight UTC on ``date``."""
    return unix_date(date).cast("long") * SECONDS_PER_DAY
