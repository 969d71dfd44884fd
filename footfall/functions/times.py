"""Helpers for timezone-naive timestamps. No expression here depends on the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, trunc, when

TimeLike = str | date | datetime

# Matches exactly 'Y-M-D h:m:s', with a four-digit year and one or two digits in the other fields.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"
STANDARD_TEXT_LENGTH = len("2025-09-03 07:05:09")
_EPOCH = "1970-01-01"


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp; null if it does not match ``TIME_PATTERN`` or is an invalid date."""
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(timestamp: Column) -> Column:
    """Format as zero-padded text with second precision. ``date_format`` would shift timestamps in a DST gap."""
    return timestamp.cast("string").substr(1, STANDARD_TEXT_LENGTH)


def time_literal(value: TimeLike) -> Column:
    """Return a timestamp literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def resolve_load_time(as_of: TimeLike | None = None) -> Column:
    """Return ``as_of`` or the current UTC second as a literal, so all Spark jobs in a run share one load time."""
    return time_literal(
        as_of or datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    )


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a signed number of seconds to ``timestamp``."""
    return timestamp + expr("INTERVAL 1 SECOND") * seconds


def to_epoch_seconds(timestamp: Column) -> Column:
    """Return the whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (timestamp - time_literal(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of ``to_epoch_seconds``."""
    return add_seconds(time_literal(_EPOCH), seconds)


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``day``."""
    return add_seconds(day.cast("date").cast("timestamp_ntz"), hour * 3600)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return at_hour(timestamp, F.hour(timestamp))


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return trunc(timestamp.cast("date"), "week")
