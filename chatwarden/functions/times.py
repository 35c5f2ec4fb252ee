"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_ISO_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def timestamp_literal(iso_time: str) -> Column:
    """Build a timestamp literal from an ISO-8601 date or datetime, defaulting to UTC."""
    parsed = datetime.fromisoformat(iso_time)
    since_epoch = parsed.replace(tzinfo=parsed.tzinfo or UTC) - datetime.fromtimestamp(
        0, UTC
    )
    return F.timestamp_micros(F.lit(since_epoch // timedelta(microseconds=1)))


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds to `time`."""
    return F.timestamp_micros(F.unix_micros(time) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_time(time: Column | str, interval_micros: int) -> Column:
    """Round `time` down to a multiple of `interval_micros`."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, interval_micros))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / (DAY // SECOND)).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def iso_micros(time: Column | str) -> Column:
    """Format a timestamp in UTC with six decimals, such as `2026-03-02T08:00:00.250000Z`."""
    # `date_format` always uses the session time zone, whereas `to_csv` accepts an explicit one.
    return F.when(F.isnotnull(time), F.to_csv(F.struct(time), _ISO_OPTIONS))


def format_iso_timestamp(time: Column | str) -> Column:
    """Format a timestamp in UTC with the fewest decimals (0, 3 or 6) that preserve its value."""
    return F.regexp_replace(iso_micros(time), r"(\.000)?000Z", "Z")


def epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to epoch seconds as an exact decimal with scale 9."""
    return (F.unix_micros(time).cast("decimal(19,0)") * Decimal("0.000001")).cast(
        "decimal(22,9)"
    )
