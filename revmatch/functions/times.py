"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`date_trunc` and similar functions convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_sub,
    expr,
    lit,
    regexp_extract,
    substring,
    weekday,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# No valid timestamp precedes the origin, so truncating the elapsed time always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# ISO 8601 as written by the exporters. The capture group is the timestamp without its UTC offset.
_ISO_TIME = (
    r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def day_of(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return col(timestamp_col).cast("date")


def week_of(date_col: str) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return date_sub(date_col, weekday(date_col))


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def slot_of(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the clock-aligned time bucket of size `width` containing a timestamp."""
    seconds = (col(timestamp_col) - expr(_ORIGIN)).cast("long")
    return call_function("div", seconds, lit(int(width.total_seconds())))


def slot_start(slot: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from `slot_of`."""
    return expr(_ORIGIN) + lit(width) * slot


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the signed number of minute boundaries crossed: 10:00:59 to 10:01:00 is 1."""
    return slot_of(end_col, MINUTE) - slot_of(start_col, MINUTE)


def parse_iso_time(text: Column) -> Column:
    """Parse `yyyy-mm-ddThh:mm:ss[.fraction][Z|+hh:mm]` to a UTC timestamp, or null if invalid."""
    local_time = regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    offset = substring(text, -6, 6)
    has_offset = offset.startswith("+") | offset.startswith("-")
    offset_interval = when(has_offset, offset.try_cast("interval hour to minute"))
    return local_time - coalesce(offset_interval, lit(timedelta()))
