"""Helpers for timezone-naive timestamps.

Every timestamp in Frostline is a ``TIMESTAMP_NTZ`` in UTC. These helpers avoid Spark functions that depend on
the session time zone, so results are unaffected by that setting and by daylight saving time.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def parse_time(text: ColumnOrName, separator: str = " ") -> Column:
    """Parse a string in exactly the format ``yyyy-MM-dd<separator>HH:mm:ss``; null for anything else."""
    text = as_column(text)
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return as_column(timestamp).cast("string")


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return as_column(timestamp) + F.expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp's date."""
    return F.trunc(to_date(timestamp), "week")


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round down to a multiple of ``seconds`` after midnight."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return add_seconds(
        midnight, F.floor(seconds_between(midnight, timestamp) / seconds) * seconds
    )


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a whole-second ``TIMESTAMP``, the only type that watermarks accept."""
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_literal(EPOCH), floor_time(timestamp, 1))
    )


def to_timestamp_ntz(instant: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(instant)
