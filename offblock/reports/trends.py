"""Punctuality trends over time.

Legs are first aggregated by day, week or month. Window partitions then hold one row per period,
so their size is bounded by the date range regardless of airport or route traffic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from offblock.functions.arithmetic import percentage
from offblock.functions.delays import delay_or_zero, is_late, is_on_time
from offblock.functions.temporal import month_start, week_start
from offblock.operators.distribution import summarize_distribution
from offblock.operators.kpis import departure_delay_stats, on_time_by_airport_day
from offblock.operators.ranking import with_rank
from offblock.schemas import ROUTE
from offblock.scratch import materialize_measuring

RECURRING_FLIGHT_KEY = ("airline", "flight_num", *ROUTE)

# Target number of histogram rows that a task groups and sorts, after exploding into windows.
WINDOW_ROWS_PER_TASK = 200_000
# Each airport's dates are bucketed into periods of this many window lengths to spread hubs across
# tasks. Shorter periods reduce skew, but more days then fall in two periods and are shuffled twice.
WINDOWS_PER_PERIOD = 2


def compute_weekly_route_kpis(facts: DataFrame) -> DataFrame:
    """Compute weekly route KPIs and the change in mean delay from the previous calendar week."""
    weekly_stats = departure_delay_stats(
        facts.select("*", week_start()), ["week_start", *ROUTE]
    )
    previous_avg = _lag_by_days("avg_dep_delay_min", 7, ROUTE, "week_start")
    change = (col("avg_dep_delay_min") - previous_avg).cast("decimal(18,2)")
    return weekly_stats.withColumn("avg_change_min", change)


def compute_rank_changes(facts: DataFrame) -> DataFrame:
    """Rank airports daily by on-time percentage and compute the day-over-day rank gain."""
    ranked = with_rank(on_time_by_airport_day(facts), ["flight_date"], "on_time_pct")
    rank_gain = _lag_by_days("place", 1, ["airport"], "flight_date") - col("place")
    return ranked.drop("flights").withColumn("places_gained", rank_gain)


def compute_rolling_airport_kpis(facts: DataFrame, days: int = 7) -> DataFrame:
    """Compute each airport's on-time percentage and p90 delay over the trailing ``days`` days.

    Daily delay histograms, rather than individual legs, are exploded into the rolling windows.
    Legs with a null date or origin are excluded.
    """
    keys = ["flight_date", "airport"]
    histograms = facts.groupBy(
        col("flight_date").alias("day"), col("origin").alias("airport"), "dep_delay_min"
    ).count()
    exploded = _explode_into_windows(histograms.dropna(subset=["day", "airport"]), days)
    count_conditions = {"met": is_on_time(), "on_last_day": col("age") == 0}
    stats = summarize_distribution(
        exploded, [*keys, "period"], delay_or_zero(), col("count"), count_conditions
    )

    window = Window.partitionBy("airport").orderBy(unix_date("flight_date"))
    return stats.where(col("on_last_day") > 0).select(
        *keys,
        count("*")
        .over(window.rangeBetween(1 - days, 0))
        .cast("int")
        .alias("active_days"),
        col("count").alias("flights"),
        percentage(col("met"), col("count")).alias("on_time_pct"),
        col("p90").alias("p90_dep_delay_min"),
    )


def find_disruption_periods(facts: DataFrame, min_excess_pct: int = 15) -> DataFrame:
    """Find each airport's periods of consecutive disrupted days.

    A day is disrupted if its late departure rate is at least ``min_excess_pct`` percentage points
    above the airport's overall rate.
    """
    window = Window.partitionBy("airport")
    daily_counts = (
        facts.groupBy(col("origin").alias("airport"), "flight_date")
        .agg(count("*").alias("legs"), count_if(is_late()).alias("late"))
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(window).cast("decimal(18,0)")
                for name in ("legs", "late")
            }
        )
    )
    # Cross-multiply the two rates instead of dividing to keep the comparison exact.
    excess = col("late") * col("all_legs") - col("all_late") * col("legs")
    disrupted = daily_counts.where(
        excess * 100 >= col("legs") * col("all_legs") * min_excess_pct
    )
    streak_id = date_sub(
        "flight_date", row_number().over(window.orderBy("flight_date"))
    )
    return (
        disrupted.withColumn("spell", streak_id)
        .groupBy("airport", "spell")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            count("*").cast("int").alias("spell_days"),
            F.sum("legs").alias("flights"),
            F.sum("late").alias("late_flights"),
        )
        .drop("spell")
    )


def find_chronically_late_flights(facts: DataFrame, min_flights: int = 10) -> DataFrame:
    """Find the months when a recurring flight was mostly late, with the running streak length."""
    late_months = (
        facts.groupBy(month_start(), *RECURRING_FLIGHT_KEY)
        .agg(count("*").alias("flights"), count_if(is_late()).alias("late_flights"))
        .where(
            (col("flights") >= min_flights) & (col("late_flights") * 2 > col("flights"))
        )
    )
    row_num = row_number().over(
        Window.partitionBy(*RECURRING_FLIGHT_KEY).orderBy("month_start")
    )
    streak_window = Window.partitionBy(*RECURRING_FLIGHT_KEY, "run").orderBy(
        "month_start"
    )
    return (
        late_months.withColumn("run", add_months("month_start", -row_num))
        .withColumn("months_running", row_number().over(streak_window))
        .drop("run")
    )


def _explode_into_windows(histograms: DataFrame, days: int) -> DataFrame:
    """Replicate the rows of each ``day`` for every ``flight_date`` whose window contains it.

    Rows are shuffled before replication, once for each ``period`` in which such a window ends.
    Grouping the result by keys that include airport and period then needs no further shuffle.
    """

    def get_period(date: Column | str) -> Column:
        return floor(unix_date(date) / (days * WINDOWS_PER_PERIOD))

    histograms, row_count = materialize_measuring(histograms, "histograms", count("*"))
    # Set the partition count explicitly, as AQE would size partitions before the explode.
    parallelism = histograms.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(row_count * days // WINDOW_ROWS_PER_TASK + 1, parallelism)
    periods = sequence(get_period("day"), get_period(date_add("day", days - 1)))
    return (
        histograms.withColumn("period", explode(periods))
        .repartition(num_partitions, "airport", "period")
        .withColumn("age", explode(lit(list(range(days)))))
        .withColumn("flight_date", date_add("day", "age"))
        .where(get_period("flight_date") == col("period"))
    )


def _lag_by_days(
    column: str, days: int, partition_cols: Sequence[str], date_col: str
) -> Column:
    """Return ``column`` from the partition's previous row if exactly ``days`` older, else null."""
    window = Window.partitionBy(*partition_cols).orderBy(date_col)
    return when(
        datediff(date_col, lag(date_col).over(window)) == days, lag(column).over(window)
    )
