"""Approximate aggregates over the full history, with stated error and small, mergeable state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
)

from offblock.functions.arithmetic import deterministic_uniform
from offblock.functions.delays import delay_or_zero, is_late, is_on_time
from offblock.functions.temporal import month_start
from offblock.schemas import FACTS, LEG_KEY, ROUTE, Table

QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}

AIRCRAFT_SKETCHES = Table(
    "aircraft_by_airport_day",
    {
        "flight_date": "date",
        "airport": "string",
        "flights": "bigint",
        "aircraft": "binary",
    },
    key=("flight_date", "airport"),
)
AUDIT_SAMPLE = Table(
    "audit_sample", {**FACTS.columns, "airport_flights": "bigint"}, key=LEG_KEY
)


def estimate_route_delay_quantiles(
    facts: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each route's p50, p90 and p99 departure delay to within ``rank_error`` in rank."""
    accuracy = round(1 / rank_error)
    estimates = percentile_approx(delay_or_zero(), list(QUANTILES.values()), accuracy)
    return facts.groupBy(*ROUTE).agg(
        count("*").alias("flights"),
        *(
            estimates[index].cast("double").alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )


def build_daily_aircraft_sketches(
    legs: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of departing aircraft per airport and day.

    With 14 bits a sketch takes at most 16 kB, and estimates have a standard error of 0.8%.
    """
    return (
        legs.where(col("tail_num") != "")
        .groupBy("flight_date", col("origin").alias("airport"))
        .agg(
            count("*").alias("flights"),
            hll_sketch_agg("tail_num", precision_bits).alias("aircraft"),
        )
    )


def estimate_monthly_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate each airport's distinct aircraft per month from its daily sketches."""
    return sketches.groupBy(month_start(), "airport").agg(
        F.sum("flights").alias("flights"),
        hll_sketch_estimate(hll_union_agg("aircraft")).alias("aircraft"),
    )


def find_frequent_late_routes(facts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find routes that account for at least ``min_share`` of all late departures.

    The counts are exact: one counter per route merges across tasks as cheaply as a sketch.
    """
    route_counts = (
        facts.where(is_late()).groupBy(*ROUTE).agg(count("*").alias("late_flights"))
    )
    total = route_counts.agg(F.sum("late_flights")).scalar()
    return route_counts.withColumn("all_late_flights", total).where(
        col("late_flights") >= col("all_late_flights") * min_share
    )


def draw_audit_sample(facts: DataFrame, size: int = 400, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` legs per origin, deterministically for a given ``seed``.

    The legs with the lowest random keys are selected. For a ``size`` of up to 1,000, Spark applies
    the limit in each task before the shuffle, so no single task receives all of a hub's legs.
    """
    airport_counts = facts.groupBy("origin").agg(count("*").alias("airport_flights"))
    random_key = deterministic_uniform(lit(seed), *LEG_KEY)
    position = row_number().over(
        Window.partitionBy("origin").orderBy(random_key, *LEG_KEY)
    )
    sample = facts.withColumn("position", position).where(col("position") <= size)
    return sample.join(airport_counts, "origin").select(*AUDIT_SAMPLE.columns)


def estimate_on_time_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate each airport's on-time percentage from its audit sample."""
    return sample.groupBy(col("origin").alias("airport")).agg(
        F.max("airport_flights").alias("flights"),
        count("*").alias("sampled_flights"),
        (count_if(is_on_time()) * 100 / count("*")).alias("on_time_pct"),
    )
