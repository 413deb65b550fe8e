"""Airport backlogs and wait times, computed with a sweep-line algorithm to avoid range joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from offblock.functions.delays import is_cancelled, minutes_between
from offblock.functions.temporal import epoch
from offblock.operators.sequences import Sequences
from offblock.schemas import LEG_KEY, ROUTE


def compute_peak_backlogs(legs: DataFrame) -> DataFrame:
    """Compute the peak departure backlog and when it first occurred, per service date and airport.

    A leg is in the backlog from its scheduled departure until its actual departure. At equal
    timestamps, decrements are applied before increments.
    """
    leg_events = array(
        struct(col("sched_dep_ts").alias("moment"), lit(1).alias("change")),
        struct(col("actual_dep_ts").alias("moment"), lit(-1).alias("change")),
    )
    events = legs.where(col("actual_dep_ts") > col("sched_dep_ts")).select(
        "flight_date",
        col("origin").alias("airport"),
        xxhash64(*LEG_KEY).alias("tie_break"),
        inline(leg_events),
    )
    keys = ["flight_date", "airport"]
    ordered_events = Sequences.of(events, keys, ["moment", "change", "tie_break"])
    return (
        ordered_events.with_running_sum("backlog", col("change"))
        .rows.where(col("change") > 0)
        .groupBy(keys)
        .agg(
            count("*").alias("overdue_flights"),
            F.max("backlog").alias("peak_backlog"),
            min_by("moment", struct(-col("backlog"), "moment")).alias("peak_at"),
        )
    )


def compute_waits_after_cancellation(legs: DataFrame) -> DataFrame:
    """Compute the wait from each cancelled leg to its route's next actual departure on any airline.

    Each route is scanned in reverse time order with a running minimum of the departure time.
    """
    events = legs.where(is_cancelled() | isnotnull("actual_dep_ts")).select(
        *ROUTE,
        "actual_dep_ts",
        (epoch() - coalesce("actual_dep_ts", "sched_dep_ts")).alias("countdown"),
        when(is_cancelled(), struct(*LEG_KEY, "sched_dep_ts")).alias("cancelled"),
        xxhash64(*LEG_KEY).alias("tie_break"),
    )
    # Nulls sort first, so a departure at a cancelled leg's exact scheduled time counts as its next.
    ordered_events = Sequences.of(
        events, ROUTE, ["countdown", "cancelled", "tie_break"]
    )
    with_next_dep = ordered_events.with_running_min(
        "next_dep_ts", col("actual_dep_ts")
    ).rows
    return (
        with_next_dep.where("cancelled IS NOT NULL")
        .select("cancelled.*", "next_dep_ts")
        .withColumn(
            "wait_min", minutes_between(col("sched_dep_ts"), col("next_dep_ts"))
        )
        .drop("sched_dep_ts")
    )
