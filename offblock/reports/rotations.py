"""Aircraft rotation reports. Input legs must include the delay columns and ``tail_num``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from offblock.functions.arithmetic import ratio
from offblock.functions.delays import is_late, minutes_between
from offblock.operators.sequences import Sequences
from offblock.schemas import LEG_KEY
from offblock.scratch import materialize

_MINUTE_MICROS = 60_000_000
_DAY_MICROS = 1440 * _MINUTE_MICROS


def _build_rotations(legs: DataFrame) -> Sequences:
    """Sequence legs by tail number and scheduled departure, dropping legs that lack either."""
    valid_legs = legs.where((col("tail_num") != "") & isnotnull("sched_dep_ts"))
    return Sequences.of(valid_legs, ["tail_num"], ["sched_dep_ts", *LEG_KEY])


def compute_turnarounds(legs: DataFrame) -> DataFrame:
    """Compute the scheduled and actual ground time before each leg.

    ``same_airport`` flags whether the inbound leg's destination matches this leg's origin.
    """
    arrival = struct("destination", "sched_arr_ts", "actual_arr_ts")
    leg_pairs = (
        _build_rotations(legs)
        .with_previous("inbound", arrival)
        .rows.where("inbound IS NOT NULL")
    )
    sched_in = col("inbound.sched_arr_ts")
    actual_in = col("inbound.actual_arr_ts")
    return leg_pairs.select(
        *LEG_KEY,
        "tail_num",
        minutes_between(sched_in, col("sched_dep_ts")).alias("sched_ground_min"),
        minutes_between(actual_in, col("actual_dep_ts")).alias("actual_ground_min"),
        minutes_between(sched_in, actual_in).alias("inbound_delay_min"),
        (col("inbound.destination") == col("origin")).alias("same_airport"),
    )


def find_delay_chains(legs: DataFrame) -> DataFrame:
    """Find each aircraft's delay propagation chains of two or more legs, keyed by the first leg.

    A late leg continues a chain if the aircraft's previous leg departed late and arrived late at
    this leg's origin on the same service date.
    """
    late_arrival = when(
        is_late() & is_late("arr_delay_min"),
        struct("flight_date", col("destination").alias("origin")),
    )
    is_root = ~col("late_inbound").eqNullSafe(struct("flight_date", "origin"))
    chained_legs = (
        _build_rotations(legs)
        .with_previous("late_inbound", late_arrival)
        .where(is_late())
        .with_running_sum("chain", is_root.cast("int"))
    )
    return (
        chained_legs.rows.groupBy("tail_num", "chain")
        .agg(
            F.max(when(is_root, struct(*LEG_KEY))).alias("root"),
            count("*").alias("chain_legs"),
            F.sum(when(is_root, col("dep_delay_min"))).alias("root_delay_min"),
            F.sum(when(~is_root, col("dep_delay_min"))).alias("knock_on_min"),
        )
        .where(col("chain_legs") > 1)
        .select("root.*", "tail_num", "chain_legs", "root_delay_min", "knock_on_min")
    )


def compute_daily_utilization(legs: DataFrame) -> DataFrame:
    """Count active legs and minutes with at least one active leg, per aircraft and calendar day.

    Each leg is split at midnight and converted to +1 and -1 events, whose running sum is the number
    of active legs. Busy time is the sum of the times at which that number drops to 0, minus the sum
    of those at which it rises from 0, so overlapping intervals are counted once.
    """
    departure = col("actual_dep_ts")
    arrival = col("actual_arr_ts")
    day = col("busy_date")
    last_day = (arrival - expr("INTERVAL 1 MICROSECOND")).cast("date")
    day_offset = explode(sequence(lit(0), datediff(last_day, departure.cast("date"))))

    def to_event(timestamp: Column, delta: int) -> Column:
        since_midnight = (timestamp - day.cast("timestamp_ntz")).cast(
            "decimal(20,6)"
        ) * 10**6
        micros = least(greatest(since_midnight.cast("long"), lit(0)), lit(_DAY_MICROS))
        return struct(micros.alias("micros"), lit(delta).alias("change"))

    events = (
        legs.where((col("tail_num") != "") & (arrival > departure))
        .withColumn("days_later", day_offset)
        .withColumn("busy_date", date_add(departure.cast("date"), "days_later"))
        .select(
            "tail_num",
            day,
            inline(array(to_event(departure, 1), to_event(arrival, -1))),
        )
        .groupBy("tail_num", day, "micros")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("begun")
        )
    )
    daily_events = Sequences.of(
        materialize(events, "steps"), ["tail_num", "busy_date"], ["micros"]
    )
    legs_after = col("under_way")
    legs_before = col("under_way") - col("change")
    signed_micros = col("micros") * (
        (legs_before > 0).cast("int") - (legs_after > 0).cast("int")
    )
    busy_min = ratio(F.sum(signed_micros), lit(_MINUTE_MICROS)).cast("decimal(6,2)")
    return (
        daily_events.with_running_sum("under_way", col("change"))
        .rows.groupBy("tail_num", day)
        .agg(F.sum("begun").alias("flights"), busy_min.alias("busy_min"))
    )
