"""Parsing, arithmetic and formatting for ``TIMESTAMP_NTZ`` values that represent UTC.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these values through the session time zone and
shift those that fall in a daylight-saving gap. The expressions here are independent of the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    hour,
    lit,
    make_dt_interval,
    substring,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

_DATE_TIME_SHAPE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(value: datetime | date) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. Dates map to midnight, and naive datetimes are treated as UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Build a day-time interval that can be added to a timestamp or compared with a timestamp difference."""
    return make_dt_interval(secs=lit(seconds))


def parse_time(text: Column) -> Column:
    """Parse a string strictly as ``yyyy-MM-dd HH:mm:ss``. Return null for other formats and invalid timestamps."""
    return when(text.rlike(_DATE_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(time_literal(_EPOCH), timestamp)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), time_literal(_EPOCH))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(timestamp.cast("date"), "week")


def format_time_labels(timestamp: Column) -> dict[str, Column]:
    """Format a timestamp as the strings used in reports, without fractional seconds."""
    text = timestamp.cast("string")
    date_text = substring(text, 1, 10)
    time_text = substring(text, 12, 8)
    return {
        "date_time_text": substring(text, 1, 19),
        "date_text": date_text,
        "time_text": time_text,
        "weekday_name": date_format(timestamp.cast("date"), "EEEE"),
        "run_stamp": concat(date_text, lit("T"), time_text, lit("+00:00")),
    }
