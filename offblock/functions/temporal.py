"""Strict parsers for ISO dates and timestamps. Invalid input returns null.

Spark's casts accept far more than these formats, for instance ``2026`` or ``2026-01-10 tbc``, so a
regex validates the format and the cast only checks that the date exists. Timestamps are wall-clock
values (``timestamp_ntz``), and nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lit,
    make_dt_interval,
    regexp_substr,
    trunc,
    unix_micros,
    when,
)

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_SECOND = ISO_DATE + r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def epoch() -> Column:
    """Return the Unix epoch as ``timestamp_ntz``."""
    return lit("1970-01-01").cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with no leading or trailing characters."""
    return when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def iso_wall_clock(text: Column) -> Column:
    """Parse an ISO timestamp with second to microsecond precision, ignoring any zone offset."""
    pattern = rf"\A{_ISO_SECOND}(?:\.\d{{1,6}})?(?=(?:Z|[+-]\d\d:\d\d)?\z)"
    return regexp_substr(text, lit(pattern)).try_cast("timestamp_ntz")


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return epoch() + unix_micros(instant) * expr("INTERVAL 1 MICROSECOND")


def iso_instant_in_utc(text: Column) -> Column:
    """Parse an ISO timestamp with an explicit zone offset and convert it to UTC."""
    pattern = rf"\A{_ISO_SECOND}(?:\.\d{{1,9}})?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
    return when(text.rlike(pattern), to_utc_ntz(text.try_cast("timestamp_ltz")))


def days_after_flight() -> Column:
    """Return the calendar days from service date to load time; negative if loaded in advance."""
    return datediff(col("created_at").cast("date"), "flight_date")


def month_start() -> Column:
    """Truncate the service date to the first of the month, aliased as ``month_start``."""
    return trunc("flight_date", "month").alias("month_start")


def week_start() -> Column:
    """Truncate the service date to the Monday of its week, aliased as ``week_start``."""
    return trunc("flight_date", "week").alias("week_start")
