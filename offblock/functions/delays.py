"""Delay and on-time metrics for flight legs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull, lit

from offblock.functions.arithmetic import percentage, ratio, divide_half_up

# Maximum delay in minutes (inclusive) for a leg to count as on time.
ON_TIME_LIMIT_MIN = 15


def minutes_between(start: Column, end: Column) -> Column:
    """Return the wall-clock minutes from ``start`` to ``end``, rounded half away from zero.

    Truncating to seconds first is safe because rounding boundaries fall on whole seconds.
    """
    return divide_half_up((end - start).cast("bigint"), 60)


def departure_delay() -> Column:
    """Return actual minus scheduled departure in minutes; null if either is null."""
    return minutes_between(col("sched_dep_ts"), col("actual_dep_ts"))


def arrival_delay() -> Column:
    """Return actual minus scheduled arrival in minutes; null if either is null."""
    return minutes_between(col("sched_arr_ts"), col("actual_arr_ts"))


def delay_or_zero(delay_col: str = "dep_delay_min") -> Column:
    """Return the delay with nulls coalesced to 0, as used in the KPIs."""
    return coalesce(col(delay_col).cast("bigint"), lit(0))


def is_on_time(delay_col: str = "dep_delay_min") -> Column:
    """Return whether the delay is null or within the on-time threshold; never null."""
    return delay_or_zero(delay_col) <= ON_TIME_LIMIT_MIN


def is_late(delay_col: str = "dep_delay_min") -> Column:
    """Return whether the delay is non-null and exceeds the on-time threshold; never null."""
    return ~is_on_time(delay_col)


def is_cancelled() -> Column:
    """Return whether a leg has a scheduled departure but no actual timestamps; never null."""
    return isnotnull("sched_dep_ts") & isnull("actual_dep_ts") & isnull("actual_arr_ts")


def mean_delay() -> Column:
    """Compute the mean departure delay per group, to two decimal places."""
    return ratio(F.sum(delay_or_zero()), count("*"))


def on_time_pct() -> Column:
    """Compute the percentage of on-time departures per group, to two decimal places."""
    return percentage(count_if(is_on_time()), count("*"))
