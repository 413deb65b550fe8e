"""Day-ahead forecasts of each airport's on-time percentage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    when,
)

from offblock.functions.arithmetic import clamp, percentage
from offblock.functions.delays import is_on_time
from offblock.models.backtest import Backtest, Quality, record_backtest, split_by_date
from offblock.scratch import materialize_join_side, materialize
from offblock.sources.warehouse import Warehouse

# On-time rate assumed when there is no history yet.
PRIOR_ON_TIME_RATE = 0.8
# Leg count at which an airport's own history and the network baseline have equal weight.
NETWORK_WEIGHT_LEGS = 10
# Fraction of a residual carried into the next day, and the leg count at which it is shrunk by half.
RESIDUAL_CARRYOVER = 0.3
RESIDUAL_WEIGHT_LEGS = 5


def day_ahead_forecasts(facts: DataFrame) -> DataFrame:
    """Return the on-time percentage per date and airport, with a forecast from prior dates only.

    The forecast is the airport's baseline rate, shrunk towards the network's when history is
    sparse, plus a fraction of the previous day's residual, because disruptions persist.
    ``network_pct`` is the naive forecast: the rate over all prior legs at all airports.
    """
    daily_counts = materialize(
        facts.groupBy("flight_date", col("origin").alias("airport")).agg(
            count("*").alias("flights"), count_if(is_on_time()).alias("on_time")
        ),
        "airport-days",
    )
    airport_window = Window.partitionBy("airport").orderBy("flight_date")
    prior_on_time, prior_flights = (
        F.sum(name).over(airport_window) - col(name) for name in ("on_time", "flights")
    )
    baseline_rate = (prior_on_time + NETWORK_WEIGHT_LEGS * col("network")) / (
        prior_flights + NETWORK_WEIGHT_LEGS
    )
    residual = (col("on_time") - col("flights") * col("usual")) / (
        col("flights") + RESIDUAL_WEIGHT_LEGS
    )
    has_previous_day = (
        datediff("flight_date", lag("flight_date").over(airport_window)) == 1
    )
    carryover = when(
        has_previous_day, RESIDUAL_CARRYOVER * lag(residual).over(airport_window)
    ).otherwise(0)
    forecast = clamp(col("usual") + carryover, 0, 1)
    return (
        daily_counts.join(
            materialize_join_side(_network_baselines(daily_counts), "network-levels"),
            "flight_date",
        )
        .withColumn("usual", baseline_rate)
        .select(
            "flight_date",
            "airport",
            "flights",
            percentage(col("on_time"), col("flights")).alias("on_time_pct"),
            (100 * forecast).alias("forecast_pct"),
            (100 * col("network")).alias("network_pct"),
        )
    )


def backtest_forecasts(
    warehouse: Warehouse, facts: DataFrame, first_scored_date: str
) -> Backtest:
    """Record forecasts from ``first_scored_date`` onwards, with model and naive forecast errors."""
    _, scored = split_by_date(day_ahead_forecasts(facts), first_scored_date)
    return record_backtest(warehouse, "airport_forecast", scored, _evaluate_forecasts)


def _network_baselines(daily_counts: DataFrame) -> DataFrame:
    """Return each date's on-time rate over all prior dates. The window holds one row per date."""
    prior_window = Window.orderBy("flight_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    on_time_rate = F.sum(F.sum("on_time")).over(prior_window) / F.sum(
        F.sum("flights")
    ).over(prior_window)
    baseline_rate = coalesce(on_time_rate, lit(PRIOR_ON_TIME_RATE))
    return daily_counts.groupBy("flight_date").agg(baseline_rate.alias("network"))


def _evaluate_forecasts(forecasts: DataFrame) -> Quality:
    errors = (
        (
            F.sum(F.abs(col(forecast_col) - col("on_time_pct")) * col("flights"))
            / F.sum("flights")
        )
        for forecast_col in ("forecast_pct", "network_pct")
    )
    metrics = forecasts.agg(F.sum("flights"), *errors).first()
    return dict(
        zip(("legs", "model_error_pct", "simple_error_pct"), metrics, strict=True)
    )
