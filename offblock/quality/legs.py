"""Detect data quality issues in the leg history that pass load validation but distort KPIs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnull,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from offblock.functions.arithmetic import percentage
from offblock.functions.delays import is_on_time
from offblock.functions.temporal import minutes
from offblock.functions.text import plain_code
from offblock.operators.sequences import Sequences
from offblock.schemas import LEG_KEY, TIME_COLUMNS
from offblock.scratch import materialize_join_side

DEPARTURE_KEY = ("flight_date", "airline", "flight_num", "origin")

# Maps each column to its code type.
CODE_KINDS = {
    "airline": "airline",
    "origin": "airport",
    "destination": "airport",
    "tail_num": "tail_num",
}


def find_delivery_gaps(legs: DataFrame) -> DataFrame:
    """Find missing date ranges between the first and last leg of each normalized carrier code."""
    carrier_dates = legs.select(
        plain_code(col("airline")).alias("carrier"), "flight_date"
    ).distinct()
    next_date = lead("flight_date").over(
        Window.partitionBy("carrier").orderBy("flight_date")
    )
    return carrier_dates.select(
        "carrier",
        date_add("flight_date", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "flight_date") - 1).alias("gap_days"),
    ).where("gap_days > 0 AND carrier != ''")


def reroutings(legs: DataFrame) -> DataFrame:
    """Find legs that share a departure key but have different destinations.

    A leg is ``superseded`` if it has no actual arrival and another leg with that key has one.
    """
    rerouted_departures = (
        legs.groupBy(*DEPARTURE_KEY)
        .agg(count("*").alias("destinations"), count("actual_arr_ts").alias("arrivals"))
        .where(col("destinations") > 1)
    )
    is_superseded = col("actual_arr_ts").isNull() & (col("arrivals") > 0)
    return legs.join(
        materialize_join_side(rerouted_departures, "reroutings"), list(DEPARTURE_KEY)
    ).select(*LEG_KEY, "destinations", is_superseded.alias("superseded"))


def find_time_anomalies(legs: DataFrame) -> DataFrame:
    """Return one row per leg and timestamp ``problem``. Comparisons with null are not flagged."""
    sched_dep, actual_dep, sched_arr, actual_arr = map(col, TIME_COLUMNS)
    conditions = {
        "scheduled_order": sched_arr <= sched_dep,
        "actual_order": actual_arr <= actual_dep,
        "arrival_without_departure": actual_arr.isNotNull() & actual_dep.isNull(),
        "off_service_date": F.abs(datediff(sched_dep.cast("date"), "flight_date")) >= 2,
        "departure_day_off": F.abs(actual_dep - sched_dep) >= minutes(24 * 60),
    }
    anomalies = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return legs.select(*LEG_KEY, explode(anomalies).alias("problem")).where(
        "problem IS NOT NULL"
    )


def find_double_bookings(legs: DataFrame) -> DataFrame:
    """Find legs that overlap an aircraft's earlier leg, implying a wrong tail number or timestamp.

    ``airborne_until`` is the latest arrival among the aircraft's legs that departed earlier.
    """
    departure = col("actual_dep_ts")
    arrival = col("actual_arr_ts")
    flown_legs = legs.where((col("tail_num") != "") & (arrival > departure))
    rotations = (
        Sequences.of(flown_legs, ["tail_num"], ["actual_dep_ts", *LEG_KEY])
        .with_previous("previous_arrival", arrival)
        .with_running_max("airborne_until", col("previous_arrival"))
    )
    overlapping_legs = rotations.rows.where(departure < col("airborne_until"))
    return overlapping_legs.select(*LEG_KEY, "tail_num", departure, "airborne_until")


def find_spelling_variants(legs: DataFrame) -> DataFrame:
    """Find codes that differ only in padding, quotes or case, and their most frequent spelling."""
    codes = [
        struct(lit(kind).alias("kind"), col(column).alias("spelling"))
        for column, kind in CODE_KINDS.items()
    ]
    spellings = (
        legs.select(inline(array(*codes)))
        .groupBy("kind", "spelling")
        .agg(plain_code(col("spelling")).alias("plain_form"), count("*").alias("uses"))
    )
    code_window = Window.partitionBy("kind", "plain_form")
    most_frequent = min_by("spelling", struct(-col("uses"), "spelling")).over(
        code_window
    )
    variant_count = count_if(col("plain_form") != "").over(code_window)
    return (
        spellings.withColumns(
            {"usual_spelling": most_frequent, "variants": variant_count}
        )
        .where(col("variants") > 1)
        .drop("variants")
    )


def measure_unknown_delay_bias(facts: DataFrame) -> DataFrame:
    """Compare on-time percentages with null delays counted as on time, excluded, or as late."""
    flight_count = count("*")
    unknown_count = count_if(isnull("dep_delay_min"))
    on_time_count = count_if(is_on_time())
    return (
        facts.groupBy("flight_date", col("origin").alias("airport"))
        .agg(
            flight_count.alias("flights"),
            unknown_count.alias("unknown_flights"),
            percentage(on_time_count, flight_count).alias("published_pct"),
            percentage(
                on_time_count - unknown_count, flight_count - unknown_count
            ).alias("known_only_pct"),
            percentage(on_time_count - unknown_count, flight_count).alias(
                "worst_case_pct"
            ),
        )
        .where(col("unknown_flights") > 0)
    )
