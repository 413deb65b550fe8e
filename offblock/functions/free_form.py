"""Lenient parsers for the date and time formats used by people and SQL databases.

Numeric dates are parsed month first, and two-digit years map to 1970-2069. A time may omit its
seconds, use AM/PM, be ``24:00`` or be missing, which defaults to midnight. Weekday names and ``AD``
are ignored. Time zones are validated and then ignored. ``epoch`` and Julian days such as
``J2461056`` are valid dates. Values with no fixed date, such as ``today`` or ``infinity``, are
invalid, as are years outside 1-9999. Invalid input returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    date_add,
    date_from_unix_date,
    format_string,
    length,
    lit,
    lower,
    make_date,
    make_dt_interval,
    pmod,
    regexp_replace,
    split,
    substring,
    when,
)

from offblock.functions.evaluation import bind
from offblock.functions.temporal import iso_date, iso_wall_clock
from offblock.functions.zones import is_zone

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_FIRST_TWO_DIGIT_YEAR = 1970

# Julian day numbers of 0001-01-01, 1970-01-01 and 9999-12-31.
_FIRST_JULIAN_DAY = 1_721_426
_EPOCH_JULIAN_DAY = 2_440_588
_LAST_JULIAN_DAY = 5_373_484

_MONTH_NAME = (
    "(?<m>jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
_MONTH = r"(?<m>\d\d?)"
_DAY = r"(?<d>\d\d?)"
_YEAR = r"(?<y>\d{4}|\d\d)"
_FULL_YEAR = r"(?<y>\d{4})"
_SEPARATOR = r"(?:[-/.]| +)"

# Supported date formats, tried in order.
_DATE_PATTERNS = (
    f"{_FULL_YEAR}{_SEPARATOR}{_MONTH}{_SEPARATOR}{_DAY}",  # 2026-1-15, 2026/01/15
    f"{_MONTH}{_SEPARATOR}{_DAY}{_SEPARATOR}{_YEAR}",  # 01/15/2026, 1.15.26
    f"{_FULL_YEAR}{_SEPARATOR}?{_MONTH_NAME}{_SEPARATOR}?{_DAY}",  # 2026-Jan-15
    f"{_DAY}{_SEPARATOR}?{_MONTH_NAME}{_SEPARATOR}?{_YEAR}",  # 15-Jan-2026, 15jan26
    f"{_MONTH_NAME}{_SEPARATOR}{_DAY}{_SEPARATOR}{_YEAR}",  # January 15 2026
    rf"{_YEAR}(?<m>\d\d)(?<d>\d\d)",  # 20260115, 260115
    rf"{_FULL_YEAR}[-.](?<m>)(?<d>\d{{3}})",  # 2026.015, the fifteenth day of the year
    r"j(?<y>)(?<m>)(?<d>\d{7})",  # J2461056, a Julian day
)
_WEEKDAY = r"(?:(?:sun|mon|tues?|wed(?:s|nes)?|thu(?:rs?)?|fri|sat(?:ur)?)(?:day)? +)?"
_TIME_SUFFIX = r"(?:(?:t(?=\d)| +)(?<rest>[^|]*))?"

# Rewrites that normalize the input to date, time, zone order before parsing.
_REWRITES = {
    r"\Aepoch\z": "1970-01-01",
    r" +ad\b": "",
    r" allballs\b": " 00:00",
    r"\A([a-z ]+\d\d?|[a-z ]*\d\d? +[a-z]+)( +\d\d?:[\d:.]+)( +\d{4})\b": "$1$3$2",
}

_SECONDS = r"(?<s>\d\d?(?:\.\d*)?)"
_TIME_PATTERNS = (
    rf"(?<h>\d\d?):(?<min>\d\d?)(?::{_SECONDS})?",  # 08:05:03, 8:5
    rf"(?<h>\d\d)(?<min>\d\d)(?:(?=\d\d){_SECONDS})?",  # 080503, 0805
    "(?<h>)(?<min>)(?<s>)(?![ap]m\\b)",  # time omitted
)
_AM_PM = r"(?: *(?<half>[ap])m\b)?"
_ZONE = r" *(?<zone>[a-z+-][^|]*)?"


def free_form_date(text: Column) -> Column:
    """Parse a date in any supported format. A trailing time is validated and then ignored."""
    parsed = bind(
        _extract_date_parts(text),
        lambda parts: when(_parse_time_of_day(parts).isNotNull(), _build_date(parts)),
    )
    return coalesce(iso_date(text), parsed)


def free_form_wall_clock(text: Column) -> Column:
    """Parse a date and time in any supported format as ``timestamp_ntz``."""
    parsed = bind(
        _extract_date_parts(text),
        lambda parts: _build_date(parts).cast("timestamp_ntz")
        + _parse_time_of_day(parts),
    )
    # The strict parser is faster, but accepts any four digits as an offset.
    has_offset = text.rlike(r"[+-]\d\d:\d\d\z")
    return coalesce(when(~has_offset, iso_wall_clock(text)), parsed)


def _extract_first_match(
    text: Column, patterns: list[str], *group_names: str
) -> Column:
    """Return an array of the named groups from the first fully matching pattern, or null."""
    replacement = "|".join(f"${{{name}}}" for name in group_names)
    anchored = [rf"\A{pattern}\z" for pattern in patterns]
    matches = (
        when(text.rlike(regex), regexp_replace(text, regex, replacement))
        for regex in anchored
    )
    return split(coalesce(*matches), r"\|")


def _extract_date_parts(text: Column) -> Column:
    """Extract the year, month, day and remaining text as an array of strings."""
    text = lower(text)
    for pattern, replacement in _REWRITES.items():
        text = regexp_replace(text, pattern, replacement)
    patterns = [
        f"{_WEEKDAY}{date_pattern}{_TIME_SUFFIX}" for date_pattern in _DATE_PATTERNS
    ]
    return bind(
        text,
        lambda normalized: _extract_first_match(
            normalized, patterns, "y", "m", "d", "rest"
        ),
    )


def _build_date(parts: Column) -> Column:
    year_text = parts[0]
    month_text = parts[1]
    day = parts[2].cast("int")
    expanded_year = (
        pmod(year_text.cast("int") - _FIRST_TWO_DIGIT_YEAR, 100) + _FIRST_TWO_DIGIT_YEAR
    )
    year = when(length(year_text) == 2, expanded_year).when(
        year_text != "0000", year_text.cast("int")
    )
    month_from_name = array_position(lit(_MONTHS), substring(month_text, 1, 3)).cast(
        "int"
    )
    ordinal_date = date_add(make_date(year, lit(1), lit(1)), day - 1)
    month = when(month_from_name > 0, month_from_name).otherwise(
        month_text.try_cast("int")
    )
    is_valid_julian_day = day.between(_FIRST_JULIAN_DAY, _LAST_JULIAN_DAY)
    date_from_julian = when(
        is_valid_julian_day, date_from_unix_date(day - _EPOCH_JULIAN_DAY)
    )
    return (
        when(year_text == "", date_from_julian)
        .when(month_text == "", when(F.year(ordinal_date) == year, ordinal_date))
        .otherwise(format_string("%04d-%d-%d", year, month, day).try_cast("date"))
    )


def _parse_time_of_day(date_parts: Column) -> Column:
    """Parse the time that follows a date as an interval since midnight."""
    patterns = [time_pattern + _AM_PM + _ZONE for time_pattern in _TIME_PATTERNS]
    time_parts = _extract_first_match(
        date_parts[3], patterns, "h", "min", "s", "half", "zone"
    )
    return bind(time_parts, _interval_since_midnight)


def _interval_since_midnight(time_parts: Column) -> Column:
    hour, minute = (concat(lit("0"), time_parts[index]).cast("int") for index in (0, 1))
    am_pm, zone = time_parts[3], time_parts[4]
    second = concat(lit("0"), time_parts[2]).cast("decimal(18,6)")
    hour_of_day = when(am_pm == "", hour).when(
        hour <= 12, hour % 12 + when(am_pm == "p", 12).otherwise(0)
    )
    elapsed = make_dt_interval(hours=hour_of_day, mins=minute, secs=second)
    is_valid = (
        (minute < 60) & (second <= 60) & (elapsed <= make_dt_interval(days=lit(1)))
    )
    return when(is_valid & ((zone == "") | is_zone(zone)), elapsed)
