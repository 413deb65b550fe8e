"""Punctuality by airport, airline, route and time of the week.

Like the daily KPIs, these reports treat a null delay as 0 unless stated otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping_id,
    hour,
    isnotnull,
    isnull,
    weekday,
    when,
)

from offblock.functions.arithmetic import percentage, ratio
from offblock.functions.delays import (
    delay_or_zero,
    is_cancelled,
    is_late,
    is_on_time,
    mean_delay,
    on_time_pct,
)
from offblock.functions.temporal import month_start
from offblock.operators.distribution import summarize_distribution
from offblock.schemas import ROUTE, Table

ARRIVAL_KPI = Table(
    "kpi_arrivals_by_airport_day",
    {
        "flight_date": "date",
        "airport": "string",
        "flights": "bigint",
        "avg_arr_delay_min": "decimal(18,2)",
        "p90_arr_delay_min": "decimal(18,2)",
        "on_time_pct": "decimal(5,2)",
    },
    key=("flight_date", "airport"),
    partition_by="flight_date",
)

# Delay histogram bands, mapped to their inclusive upper bounds in minutes.
DELAY_BANDS = {"early": -1, "0-15": 15, "16-30": 30, "31-60": 60, "61-180": 180}


def arrivals_by_airport_day(facts: DataFrame) -> DataFrame:
    """Compute mean and p90 arrival delay and on-time percentage per date and destination."""
    stats = summarize_distribution(
        facts.withColumnRenamed("destination", "airport"),
        ARRIVAL_KPI.key,
        delay_or_zero("arr_delay_min"),
        tallies={"on_time": is_on_time("arr_delay_min")},
    )
    return stats.select(
        *ARRIVAL_KPI.key,
        col("count").alias("flights"),
        col("mean").alias("avg_arr_delay_min"),
        col("p90").alias("p90_arr_delay_min"),
        percentage(col("on_time"), col("count")).alias("on_time_pct"),
    )


def cube(facts: DataFrame) -> DataFrame:
    """Aggregate departure punctuality by month, airline and origin, with all subtotals.

    ``grain`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for airline, 1 for origin.
    Legs are pre-aggregated at the finest grain so the cube does not expand each leg eightfold.
    """
    dimensions = ["month_start", "airline", "origin"]
    pre_aggregated = facts.groupBy(month_start(), "airline", "origin").agg(
        count("*").alias("legs"),
        F.sum(delay_or_zero()).alias("delay"),
        count_if(is_on_time()).alias("on_time"),
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grain"),
        F.sum("legs").alias("flights"),
        ratio(F.sum("delay"), F.sum("legs")).alias("avg_dep_delay_min"),
        percentage(F.sum("on_time"), F.sum("legs")).alias("on_time_pct"),
    )
    return totals.select(
        "grain", *dimensions, "flights", "avg_dep_delay_min", "on_time_pct"
    )


def rank_worst_routes(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` routes by mean departure delay, including ties.

    Spark applies the limit within each partition first, so no task collects all of a day's routes.
    """
    routes = facts.groupBy("flight_date", *ROUTE).agg(
        count("*").alias("flights"), mean_delay().alias("avg_dep_delay_min")
    )
    rank = F.rank().over(
        Window.partitionBy("flight_date").orderBy(desc("avg_dep_delay_min"))
    )
    return routes.withColumn("place", rank).where(col("place") <= top_n)


def count_by_delay_band(facts: DataFrame) -> DataFrame:
    """Count each airline's legs by departure delay band. Null delays go in the ``unknown`` band."""
    delay = col("dep_delay_min")
    band = when(delay.isNull(), "unknown")
    for name, upper_bound in DELAY_BANDS.items():
        band = band.when(delay <= upper_bound, name)
    band_counts = facts.groupBy(
        "airline", band.otherwise("over_180").alias("band")
    ).agg(count("*").alias("flights"), F.sum(delay).alias("delay_minutes"))
    total_flights = F.sum("flights").over(Window.partitionBy("airline"))
    return band_counts.withColumn(
        "share_pct", percentage(col("flights"), total_flights)
    )


def punctuality_by_hour_of_week(facts: DataFrame) -> DataFrame:
    """Compute each airport's punctuality by scheduled departure weekday (1 is Monday) and hour."""
    sched_dep = col("sched_dep_ts")
    return (
        facts.where(sched_dep.isNotNull())
        .groupBy(
            col("origin").alias("airport"),
            (weekday(sched_dep.cast("date")) + 1).alias("day_of_week"),
            hour(sched_dep).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("flights"),
            mean_delay().alias("avg_dep_delay_min"),
            on_time_pct().alias("on_time_pct"),
        )
    )


def compute_time_recovery(facts: DataFrame) -> DataFrame:
    """Compute in-flight delay recovery per airline and route, for legs with both delays known."""
    recovered_min = delay_or_zero() - delay_or_zero("arr_delay_min")
    return (
        facts.where(isnotnull("dep_delay_min") & isnotnull("arr_delay_min"))
        .groupBy("airline", *ROUTE)
        .agg(
            count("*").alias("flights"),
            ratio(F.sum(recovered_min), count("*")).alias("avg_recovered_min"),
            count_if(is_late()).alias("late_departures"),
            count_if(is_late() & is_on_time("arr_delay_min")).alias(
                "recovered_flights"
            ),
        )
    )


def compute_completion(legs: DataFrame) -> DataFrame:
    """Compute each airline's daily cancellation count and completion rate.

    This complements the on-time percentage, which counts cancelled legs as on time.
    """
    flight_count = count("*")
    cancelled_count = count_if(is_cancelled())
    is_missing_arrival = isnotnull("actual_dep_ts") & isnull("actual_arr_ts")
    return legs.groupBy("flight_date", "airline").agg(
        flight_count.alias("flights"),
        cancelled_count.alias("cancelled_flights"),
        count_if(is_missing_arrival).alias("without_arrival"),
        percentage(flight_count - cancelled_count, flight_count).alias(
            "completion_pct"
        ),
    )
