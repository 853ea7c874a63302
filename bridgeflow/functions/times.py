"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timedelta

from bridgeflow.functions.literals import EPOCH, MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert a collected `unix_micros` value to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def time_bucket(timestamp: str, width: timedelta) -> str:
    """Return the bucket index: the number of whole `width` intervals since the epoch."""
    return f"floor(unix_seconds({timestamp}) / {int(width.total_seconds())})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return (
        f"date_from_unix_date(cast({time_bucket(timestamp, timedelta(days=1))} AS int))"
    )


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds({time_bucket(timestamp, timedelta(hours=1))} * 3600)"


def week_start(timestamp: str) -> str:
    """Return the Monday of a timestamp's UTC week."""
    return f"trunc({utc_day(timestamp)}, 'week')"


def seconds_between(start: str, end: str) -> str:
    """Return seconds from `start` to `end`, truncated toward zero; negative if `end` is earlier."""
    return f"((unix_micros({end}) - unix_micros({start})) DIV 1000000)"


def shift_timestamp(timestamp: str, offset: timedelta) -> str:
    """Shift a timestamp by an exact duration."""
    return f"timestamp_micros(unix_micros({timestamp}) + {offset // MICROSECOND})"


def latest_first(timestamp: str) -> str:
    """Build a sort key that puts later timestamps first when sorted ascending."""
    return f"-unix_micros({timestamp})"
