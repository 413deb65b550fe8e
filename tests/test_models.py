"""Tests for model accuracy on held-out data and for target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, struct, when

from offblock.functions.sql import LEGS, airport_kpi
from offblock.models import airline_effects, queries
from offblock.models.airport_clusters import (
    AIRPORT_CLUSTERS,
    CLUSTER_PROFILES,
    SHARES,
    store_clusters,
)
from offblock.models.backtest import MODEL_QUALITY
from offblock.models.forecast import backtest_forecasts, day_ahead_forecasts
from offblock.models.leg_delays import (
    backtest_arrival_delay,
    backtest_lateness,
    score_late_departure,
)
from offblock.operators.facts import with_delays
from offblock.schemas import FLIGHT_LEGS, LEG_KEY
from offblock.sources.datasets import read_legs
from tests.support import assert_same_rows, make_dataframe, leg, run_sql

CUTOFF_DATE = "2026-03-01"
DEPARTED_FILTER = "dep_delay_min IS NOT NULL"


def replace_delays_from_cutoff(legs, *delay_columns: str):
    """Set the given delay columns to 500 minutes for legs on or after the cutoff date."""
    replacement = when(col("flight_date") >= CUTOFF_DATE, 500)
    return legs.withColumns(
        {name: replacement.otherwise(col(name)) for name in delay_columns}
    )


def test_lateness_model_meets_auc_and_calibration_thresholds(
    spark, warehouse, medium_dataset
):
    backtest = backtest_lateness(
        warehouse, read_legs(spark, medium_dataset), CUTOFF_DATE
    )

    scored = backtest.predictions.dropna().toPandas()
    n_late = scored.was_late.sum()
    ranks = scored.late_probability.rank()
    auc = (
        (ranks[scored.was_late].sum() - n_late * (n_late + 1) / 2)
        / n_late
        / (len(scored) - n_late)
    )
    assert auc > 0.62
    assert scored.late_probability.mean() == pytest.approx(
        scored.was_late.mean(), abs=0.03
    )
    stored_metrics = dict(
        warehouse.read(MODEL_QUALITY).select("measure", "value").collect()
    )
    assert stored_metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_arrival_model_outperforms_departure_delay_baseline(
    spark, warehouse, medium_dataset
):
    backtest = backtest_arrival_delay(
        warehouse, read_legs(spark, medium_dataset), CUTOFF_DATE
    )

    scored = backtest.predictions.dropna().toPandas()
    model_error, baseline_error = (
        (scored[name] - scored.arr_delay_min).abs().clip(upper=60).mean()
        for name in ("predicted_arr_delay_min", "dep_delay_min")
    )
    assert model_error < 0.7 * baseline_error
    expected = {
        "labelled_legs": len(scored),
        "model_error_min": model_error,
        "simple_error_min": baseline_error,
    }
    assert backtest.quality == pytest.approx(expected)


@pytest.mark.parametrize(
    ("backtest", "prediction", "hidden", "condition"),
    [
        (
            backtest_lateness,
            "late_probability",
            ["dep_delay_min", "arr_delay_min"],
            "true",
        ),
        (
            backtest_arrival_delay,
            "predicted_arr_delay_min",
            ["arr_delay_min"],
            DEPARTED_FILTER,
        ),
    ],
)
def test_every_leg_is_scored_without_target_leakage(
    spark, warehouse, awkward_dataset, backtest, prediction, hidden, condition
):
    def collect_predictions(legs):
        scored = backtest(
            warehouse, legs.drop("actual_dep_ts", "actual_arr_ts"), CUTOFF_DATE
        ).predictions
        return dict(scored.select(struct(*LEG_KEY), prediction).dropna().collect())

    legs = read_legs(spark, awkward_dataset)
    original = collect_predictions(legs)
    assert (
        len(original)
        == legs.where(f"flight_date >= '{CUTOFF_DATE}' AND {condition}").count()
    )
    assert collect_predictions(
        replace_delays_from_cutoff(legs, *hidden)
    ) == pytest.approx(original)


def test_model_without_training_data_predicts_default(spark, warehouse):
    legs = with_delays(
        make_dataframe(spark, FLIGHT_LEGS, [leg(day=CUTOFF_DATE, sched_dep_ts=None)])
    )
    with pytest.raises(LookupError):
        score_late_departure(warehouse, legs)
    (scored,) = backtest_lateness(warehouse, legs, CUTOFF_DATE).predictions.collect()
    assert (scored.was_late, scored.late_probability) == (None, 0.2)


def test_forecasts_outperform_network_average_baseline(spark, warehouse, large_dataset):
    backtest = backtest_forecasts(
        warehouse, read_legs(spark, large_dataset), CUTOFF_DATE
    )

    legs = run_sql(
        f"SELECT flight_date, delay <= 15 AS met FROM {LEGS}", large_dataset
    ).to_pandas()
    prior_totals = (
        legs.groupby("flight_date").met.agg(["sum", "count"]).cumsum().shift()
    )
    scored = backtest.predictions.toPandas()
    model_error, baseline_error = (
        np.average(
            (forecast - scored.on_time_pct.astype(float)).abs(), weights=scored.flights
        )
        for forecast in (
            scored.forecast_pct,
            scored.flight_date.map(prior_totals.eval("100 * sum / count")),
        )
    )
    assert model_error < 0.95 * baseline_error
    expected = {
        "legs": scored.flights.sum(),
        "model_error_pct": model_error,
        "simple_error_pct": baseline_error,
    }
    assert backtest.quality == pytest.approx(expected)


def test_forecasts_cover_every_airport_day_without_target_leakage(
    spark, awkward_dataset
):
    result = queries.forecast_airport_on_time(spark, awkward_dataset, "2026-01-01")
    kpis = run_sql(f"SELECT * FROM {airport_kpi(LEGS)}", awkward_dataset)
    in_range = result.where(col("forecast_pct").between(0, 100)).drop("forecast_pct")
    assert_same_rows(in_range.withColumn("flights", col("flights").cast("int")), kpis)

    legs = read_legs(spark, awkward_dataset)
    perturbed = day_ahead_forecasts(replace_delays_from_cutoff(legs, "dep_delay_min"))
    assert_same_rows(
        perturbed.drop("on_time_pct"), day_ahead_forecasts(legs).drop("on_time_pct")
    )


def test_clusters_explain_most_of_the_variance(spark, warehouse, medium_dataset):
    store_clusters(warehouse, read_legs(spark, medium_dataset))

    legs = run_sql(
        f"SELECT origin, dep_delay_min FROM {LEGS}", medium_dataset
    ).to_pandas()
    counts = pd.crosstab(
        legs.origin, pd.cut(legs.dep_delay_min, [-np.inf, -1, 15, 60, np.inf])
    )
    counts = counts[counts.sum(axis=1) >= 30]
    assignments = (
        warehouse.read(AIRPORT_CLUSTERS).toPandas().set_index("airport").sort_index()
    )
    profiles = assignments[list(SHARES)]
    np.testing.assert_allclose(profiles, counts.div(counts.sum(axis=1), axis=0))

    clusters = profiles.groupby(assignments.cluster_no)
    assert (
        profiles - clusters.transform("mean")
    ).var().sum() < 0.5 * profiles.var().sum()
    stored_profiles = (
        warehouse.read(CLUSTER_PROFILES).toPandas().set_index("cluster_no").sort_index()
    )
    assert list(stored_profiles.index) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        stored_profiles, clusters.mean().assign(airports=clusters.size())
    )


def test_identical_profiles_are_assigned_to_same_cluster(spark, warehouse):
    legs = [
        leg(flight_num, origin=origin)
        for origin in ("AMS", "DUB")
        for flight_num in range(30)
    ]
    store_clusters(warehouse, with_delays(make_dataframe(spark, FLIGHT_LEGS, legs)))
    assert warehouse.read(CLUSTER_PROFILES).select("airports").collect() == [(2,)]


@pytest.mark.parametrize("dataset", ["awkward_dataset", "medium_dataset"])
def test_adjusted_percentages_match_closed_form_ridge_regression(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    legs = run_sql(f"SELECT * FROM {LEGS}", data_dir).to_pandas()
    airline_dummies, *other_dummies = (
        pd.get_dummies(legs[name]) * 1.0 for name in airline_effects.FACTORS
    )
    design = np.hstack([airline_dummies, *other_dummies])
    target = 100.0 * (legs.delay <= 15).to_numpy()
    regularized_gram = design.T @ design + 10 * np.eye(design.shape[1])
    coefs = np.linalg.solve(regularized_gram, design.T @ (target - target.mean()))
    airline_coefs, other_coefs = np.split(coefs, [airline_dummies.shape[1]])
    expected_pct = (
        target.mean() + airline_coefs + (np.hstack(other_dummies) @ other_coefs).mean()
    )

    result = (
        queries.adjusted_airline_on_time(spark, data_dir)
        .toPandas()
        .sort_values("airline")
    )

    assert list(result.airline) == list(airline_dummies.columns)
    assert list(result.flights) == list(airline_dummies.sum())
    np.testing.assert_allclose(
        result.raw_pct, airline_dummies.T @ target / airline_dummies.sum()
    )
    np.testing.assert_allclose(result.adjusted_pct, expected_pct, rtol=0, atol=1e-5)


def test_adjusted_percentage_is_100_when_all_flights_are_on_time(spark):
    legs = with_delays(make_dataframe(spark, FLIGHT_LEGS, [leg(), leg(airline="YY")]))
    assert {
        row.adjusted_pct for row in airline_effects.adjusted_on_time(legs).collect()
    } == {100}
