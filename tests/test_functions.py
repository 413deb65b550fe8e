"""Tests for row-level functions: delays, exact ratios, date/time parsing and text cleanup."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from offblock.functions.arithmetic import ratio
from offblock.functions.delays import is_on_time
from offblock.functions.free_form import free_form_date, free_form_wall_clock
from offblock.functions.temporal import iso_date, iso_instant_in_utc, iso_wall_clock
from offblock.functions.text import fit_varchar, plain_code, strip_line
from offblock.operators.facts import with_delays
from offblock.schemas import FLIGHT_LEGS
from tests.support import make_dataframe, leg

JAN_15_DATE_STRINGS = [
    "2026-01-15",
    "2026-1-15",
    "2026/01/15",
    "01/15/2026",
    "1.15.26",
    "20260115",
    "260115",
    "15-Jan-2026",
    "15JAN26",
    "2026-jan-15",
    "Jan-15-2026",
    "January  15 2026",
    "Thursday 15 January 2026",
    "2026.015",
]
INVALID_DATE_STRINGS = [
    "",
    "2026",
    "n/a",
    "today",
    "15/01/2026",
    "2026-02-30",
    "2026.366",
    "0000-01-01",
]


def apply_to_strings(spark, column_func, strings) -> dict:
    df = spark.createDataFrame(pa.table({"text": list(strings)}))
    return dict(df.select("text", column_func(col("text")).cast("string")).collect())


@pytest.mark.parametrize(
    ("scheduled", "actual", "delay", "on_time"),
    [
        ("2026-02-01 08:00", "2026-02-01 08:15:29.999999", 15, True),
        ("2026-02-01 08:00", "2026-02-01 08:15:30", 16, False),
        ("2026-02-01 08:00", "2026-02-01 08:00:30", 1, True),
        ("2026-02-01 08:00", "2026-02-01 07:57:30", -3, True),
        ("2026-02-01 08:00", "2026-02-01 07:59:30.000001", 0, True),
        ("2026-02-01 08:00:00.9", "2026-02-01 08:15:30.1", 15, True),
        ("2026-02-01 13:00", "2026-02-02 14:00", 1500, False),
        ("2026-03-08 01:50", "2026-03-08 03:10", 80, False),
        ("0001-01-01 00:00", "9999-12-31 00:00", 5258963520, False),
        ("2026-02-01 08:00", None, None, True),
        (None, "2026-02-01 08:00", None, True),
    ],
)
def test_delay_is_wall_clock_minutes_rounded_half_away_from_zero(
    spark, scheduled, actual, delay, on_time
):
    scheduled, actual = (
        text and datetime.fromisoformat(text) for text in (scheduled, actual)
    )
    legs = make_dataframe(
        spark, FLIGHT_LEGS, [leg(sched_dep_ts=scheduled, actual_dep_ts=actual)]
    )
    assert with_delays(legs).select("dep_delay_min", is_on_time()).first() == (
        delay,
        on_time,
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**13)), min_size=20
    )
)
@example(
    [(1, 201), (201, 200), (-201, 200), (1, 200), (-1, 200), (9 * 10**18, 10**12 - 1)]
)
def test_ratio_avoids_double_rounding(spark, fractions):
    totals, counts = zip(*fractions, strict=True)
    df = spark.createDataFrame(pa.table({"total": totals, "n": counts}))
    for total, count, actual in df.select("*", ratio(col("total"), col("n"))).collect():
        with localcontext(prec=60):
            assert actual == (Decimal(total) / count).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )


def test_iso_date_rejects_malformed_and_invalid_dates(spark):
    malformed = [
        "2026-1-15",
        " 2026-01-15",
        "2026-01-15\n",
        "2026-01-15 tbc",
        "２０２６-01-15",
    ]
    expected = {
        "2024-02-29": "2024-02-29",
        **dict.fromkeys(INVALID_DATE_STRINGS + malformed),
    }
    assert apply_to_strings(spark, iso_date, expected) == expected


def test_iso_wall_clock_ignores_offsets(spark):
    expected = {
        "2026-03-08 02:30:00": "2026-03-08 02:30:00",
        "2026-01-15T08:00:00.000001+05:00": "2026-01-15 08:00:00.000001",
        "2026-01-15T08:00:00Z": "2026-01-15 08:00:00",
        "2026-01-15 08:00": None,
        "2026-01-15 24:00:00": None,
        "2026-01-15 08:00:00.1234567": None,
        "2026-02-30 08:00:00": None,
    }
    assert apply_to_strings(spark, iso_wall_clock, expected) == expected


@pytest.mark.parametrize("default_type", ["TIMESTAMP_LTZ", "TIMESTAMP_NTZ"])
def test_iso_instant_is_converted_to_utc_using_its_offset(
    spark, configure, default_type
):
    configure("spark.sql.timestampType", default_type)
    expected = {
        "2026-03-08T04:30:00+0200": "2026-03-08 02:30:00",
        "2026-11-01T06:30:00.250Z": "2026-11-01 06:30:00.25",
        "2026-01-01T23:00:00-03:30": "2026-01-02 02:30:00",
        "2026-01-01T23:00:00": None,
        "2026-01-01T23:00:00+9900": None,
    }
    assert apply_to_strings(spark, iso_instant_in_utc, expected) == expected


def test_free_form_date_parsing(spark):
    expected = {
        **dict.fromkeys([*JAN_15_DATE_STRINGS, "2026-01-15 23:00"], "2026-01-15"),
        **dict.fromkeys(
            [
                *INVALID_DATE_STRINGS,
                "2026-01-15 tbc",
                "2026-01-15 25:00",
                "15-Janu-2026",
            ]
        ),
        "01/02/03": "2003-01-02",
        "12/31/69": "2069-12-31",
        "01/01/70": "1970-01-01",
        "2024.366": "2024-12-31",
    }
    assert apply_to_strings(spark, free_form_date, expected) == expected


def test_free_form_timestamp_parsing(spark):
    time_strings = [
        "16:05",
        "1605",
        "160500",
        "4:05 PM",
        "16:05:00-8",
        "16:05 CET",
        "16:05 Europe/Oslo",
    ]
    expected = {
        **{
            f"{date_str} 16:05": "2026-01-15 16:05:00"
            for date_str in JAN_15_DATE_STRINGS
        },
        **{
            f"01/15/2026 {time_str}": "2026-01-15 16:05:00" for time_str in time_strings
        },
        "20260115T160501.5Z": "2026-01-15 16:05:01.5",
        "15-Jan-2026": "2026-01-15 00:00:00",
        "2026-01-15 12:30am": "2026-01-15 00:30:00",
        "2026-01-15 24:00:00": "2026-01-16 00:00:00",
        "2026-01-15 08:00:00.1234567": "2026-01-15 08:00:00.123457",
        "3/8/2026 2:30": "2026-03-08 02:30:00",
        "3/8/2026 2:30 a" + "/a" * 50_000: None,
        **dict.fromkeys(
            [*INVALID_DATE_STRINGS, "NULL", "08:00:00", "2026-01-15 08:00:00 approx"]
        ),
        **dict.fromkeys(
            ["2026-01-15 24:01", "2026-01-15 13:00 pm", "2026-01-15 08:60"]
        ),
    }
    assert apply_to_strings(spark, free_form_wall_clock, expected) == expected


def test_free_form_parsing_handles_database_formats_and_time_zones(spark):
    eight_am_strings = [
        "Thu Jan 15 08:00:00 2026 PST",
        "Thu 15 Jan 08:00:00 2026",
        "J2461056 8:0",
    ]
    valid_suffixes = [
        "MSK",
        "GMT+2",
        "EST5EDT",
        "+15:59",
        "America/Argentina/Ushuaia",
        "AD",
    ]
    midnight_strings = [
        "2026-01-15 UTC",
        "2026-01-15 AD",
        "J2461056",
        "2026-01-15 allballs",
    ]
    invalid_suffixes = ["lost", "about", "n/a", "+99:99", "+16", "Europe/Nowhere", "BC"]
    expected = {
        **dict.fromkeys(eight_am_strings, "2026-01-15 08:00:00"),
        **{
            f"2026-01-15 08:00:00 {suffix}": "2026-01-15 08:00:00"
            for suffix in valid_suffixes
        },
        **dict.fromkeys(
            [*midnight_strings, "2026-01-15 America/Lima"], "2026-01-15 00:00:00"
        ),
        "2026-01-15 8:5:3": "2026-01-15 08:05:03",
        "epoch": "1970-01-01 00:00:00",
        **{f"2026-01-15 08:00:00 {suffix}": None for suffix in invalid_suffixes},
        **dict.fromkeys(
            ["2026-01-15 08:00:00+99:99", "2026-01-15 pm", "J9999999", "2026-01-15 8"]
        ),
    }
    assert apply_to_strings(spark, free_form_wall_clock, expected) == expected
    expected_dates = {
        text: timestamp and timestamp[:10] for text, timestamp in expected.items()
    }
    assert apply_to_strings(spark, free_form_date, expected_dates) == expected_dates


def test_strip_line_trims_only_ascii_spaces_and_control_characters(spark):
    expected = {
        "\x00\t a \tb\r\x1f": "a \tb",
        "\u00a0a\u2003": "\u00a0a\u2003",
        " \r": "",
    }
    assert apply_to_strings(spark, strip_line, expected) == expected


def test_fit_varchar_counts_code_points_and_truncates_only_trailing_spaces(spark):
    expected = {
        "😀😀😀": "😀😀😀",
        "ab    ": "ab ",
        "": "",
        "abcd": None,
        " abc": None,
        "abc\t": None,
    }
    assert (
        apply_to_strings(spark, lambda text: fit_varchar(text, 3), expected) == expected
    )


def test_plain_code_uppercases_only_ascii_letters(spark):
    expected = {' "ams" ': "AMS", "årø": "åRø", 'a "b': 'A "B'}
    assert apply_to_strings(spark, plain_code, expected) == expected
