"""Models for a leg's late departure probability and, once it has departed, its arrival delay."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    hour,
    isnotnull,
    weekday,
    when,
)

from offblock.functions.arithmetic import clamp
from offblock.functions.delays import delay_or_zero, is_late
from offblock.functions.text import route_label
from offblock.models.backtest import Backtest, Quality, record_backtest, split_by_date
from offblock.models.effects import EffectsModel
from offblock.schemas import LEG_KEY
from offblock.sources.warehouse import Warehouse

# Cap on each leg's contribution, in minutes, because some reported times are off by days.
ERROR_CAP_MIN = 60


def _schedule_factors() -> dict[str, Column]:
    return {
        "weekday": weekday("flight_date"),
        "hour": hour("sched_dep_ts"),
        "airline": col("airline"),
        "origin": col("origin"),
        "flight": concat_ws(",", "airline", "flight_num"),
    }


def _en_route_factors() -> dict[str, Column]:
    return {
        "destination": col("destination"),
        "airline": col("airline"),
        "route": route_label(),
    }


LATE_DEPARTURE_MODEL = EffectsModel(
    "late_departure", _schedule_factors, shrinkage=10, default=0.2
)
EN_ROUTE_DELAY_MODEL = EffectsModel("minutes_lost", _en_route_factors, shrinkage=10)


def train_late_departure(warehouse: Warehouse, facts: DataFrame) -> None:
    """Train the late departure model on the schedule features of legs with a known delay."""
    LATE_DEPARTURE_MODEL.train(
        warehouse, facts.where(isnotnull("dep_delay_min")), is_late().cast("int")
    )


def score_late_departure(warehouse: Warehouse, legs: DataFrame) -> DataFrame:
    """Add ``late_probability`` from the stored model, which uses no actual times as features."""
    probability = clamp(col("prediction"), 0.005, 0.995).alias("late_probability")
    return LATE_DEPARTURE_MODEL.predict(warehouse, legs).select(
        *legs.columns, probability
    )


def backtest_lateness(
    warehouse: Warehouse, facts: DataFrame, first_scored_date: str
) -> Backtest:
    """Train and store the model on legs before ``first_scored_date``, then score the rest."""
    train_df, test_df = split_by_date(facts, first_scored_date)
    train_late_departure(warehouse, train_df)
    was_late = when(isnotnull("dep_delay_min"), is_late()).alias("was_late")
    scored = score_late_departure(warehouse, test_df).select(
        *LEG_KEY, was_late, "late_probability"
    )
    return record_backtest(
        warehouse, "late_departure", scored, _evaluate_late_departure
    )


def train_arrival_delay(warehouse: Warehouse, facts: DataFrame) -> None:
    """Train the en-route delay model on minutes lost or gained between departure and arrival."""
    completed_legs = facts.where(
        isnotnull("dep_delay_min") & isnotnull("arr_delay_min")
    )
    EN_ROUTE_DELAY_MODEL.train(
        warehouse,
        completed_legs,
        _clamp_minutes(delay_or_zero("arr_delay_min") - delay_or_zero()),
    )


def score_arrival_delay(warehouse: Warehouse, departed_legs: DataFrame) -> DataFrame:
    """Add the stored model's ``predicted_arr_delay_min`` to legs with a known departure delay."""
    predicted_delay = (col("dep_delay_min") + col("prediction")).alias(
        "predicted_arr_delay_min"
    )
    return EN_ROUTE_DELAY_MODEL.predict(warehouse, departed_legs).select(
        *departed_legs.columns, predicted_delay
    )


def backtest_arrival_delay(
    warehouse: Warehouse, facts: DataFrame, first_scored_date: str
) -> Backtest:
    """Split by date, train and store the model, then score the departed legs in the test set."""
    train_df, test_df = split_by_date(facts, first_scored_date)
    train_arrival_delay(warehouse, train_df)
    scored = score_arrival_delay(
        warehouse, test_df.where(isnotnull("dep_delay_min"))
    ).select(
        *LEG_KEY,
        "dep_delay_min",
        col("arr_delay_min").cast("int"),
        "predicted_arr_delay_min"
    )
    return record_backtest(warehouse, "arrival_delay", scored, _evaluate_arrival_delay)


def _clamp_minutes(minutes: Column) -> Column:
    return clamp(minutes, -ERROR_CAP_MIN, ERROR_CAP_MIN)


def _evaluate_late_departure(scored: DataFrame) -> Quality:
    labelled = scored.withColumn("label", col("was_late").cast("double")).dropna(
        subset="label"
    )
    leg_count, late_rate, mean_probability = labelled.agg(
        count("*"), avg("label"), avg("late_probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability")
    return {
        "labelled_legs": leg_count,
        "late_share": late_rate,
        "mean_probability": mean_probability,
        "area_under_roc": (
            evaluator.evaluate(labelled) if leg_count and 0 < late_rate < 1 else None
        ),
    }


def _evaluate_arrival_delay(scored: DataFrame) -> Quality:
    """Return the capped mean absolute error of the model and of a departure-delay baseline."""
    actual = col("arr_delay_min").cast("double")
    metrics = scored.where(actual.isNotNull()).agg(
        count("*").alias("labelled_legs"),
        avg(F.abs(_clamp_minutes(col("predicted_arr_delay_min") - actual))).alias(
            "model_error_min"
        ),
        avg(F.abs(_clamp_minutes(col("dep_delay_min") - actual))).alias(
            "simple_error_min"
        ),
    )
    return metrics.first().asDict()
