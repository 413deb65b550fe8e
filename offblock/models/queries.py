"""Queries that train and test the models on the historical legs in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from offblock.models.airline_effects import adjusted_on_time
from offblock.models.airport_clusters import AIRPORT_CLUSTERS, store_clusters
from offblock.models.forecast import backtest_forecasts
from offblock.models.leg_delays import backtest_arrival_delay, backtest_lateness
from offblock.sources.datasets import read_legs
from offblock.sources.warehouse import Warehouse

FIRST_SCORED_DATE = "2026-03-01"


def predict_late_departure(
    spark: SparkSession, data_dir: str, first_scored_date: str = FIRST_SCORED_DATE
) -> DataFrame:
    """Return each test leg's schedule-based late departure probability and actual outcome."""
    warehouse = Warehouse.scratch(spark)
    legs = read_legs(spark, data_dir)
    return backtest_lateness(warehouse, legs, first_scored_date).predictions


def predict_arrival_delay(
    spark: SparkSession, data_dir: str, first_scored_date: str = FIRST_SCORED_DATE
) -> DataFrame:
    """Return each test leg's arrival delay as predicted at departure, and its actual delay."""
    warehouse = Warehouse.scratch(spark)
    legs = read_legs(spark, data_dir)
    backtest = backtest_arrival_delay(warehouse, legs, first_scored_date)
    return backtest.predictions.drop("dep_delay_min")


def forecast_airport_on_time(
    spark: SparkSession, data_dir: str, first_scored_date: str = FIRST_SCORED_DATE
) -> DataFrame:
    """Return each airport's on-time percentage and day-ahead forecast for the test dates."""
    warehouse = Warehouse.scratch(spark)
    legs = read_legs(spark, data_dir)
    return backtest_forecasts(warehouse, legs, first_scored_date).predictions.drop(
        "network_pct"
    )


def cluster_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by departure delay profile."""
    warehouse = Warehouse.scratch(spark)
    store_clusters(warehouse, read_legs(spark, data_dir))
    return warehouse.read(AIRPORT_CLUSTERS)


def adjusted_airline_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's on-time percentage, raw and adjusted for airport and day effects."""
    return adjusted_on_time(read_legs(spark, data_dir))
