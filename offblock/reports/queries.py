"""Entry points that run each report on the flight leg history in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from offblock.reports import (
    connections,
    estimates,
    network,
    punctuality,
    rotations,
    trends,
    waiting,
)
from offblock.sources.datasets import read_legs
from offblock.sources.warehouse import round_trip_table


def arrival_kpi_by_airport_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily arrival KPIs per destination and return the stored table."""
    kpis = punctuality.arrivals_by_airport_day(read_legs(spark, data_dir))
    return round_trip_table(punctuality.ARRIVAL_KPI, kpis)


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure punctuality by month, airline and airport, with all subtotals."""
    return punctuality.cube(read_legs(spark, data_dir))


def worst_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten routes by mean departure delay."""
    return punctuality.rank_worst_routes(read_legs(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's departure delay histogram, from early to over three hours late."""
    return punctuality.count_by_delay_band(read_legs(spark, data_dir))


def delay_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's departure delay by scheduled weekday and hour."""
    return punctuality.punctuality_by_hour_of_week(read_legs(spark, data_dir))


def route_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure delay recovered in flight per airline and route."""
    return punctuality.compute_time_recovery(read_legs(spark, data_dir))


def airline_completion_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each airline's daily flights that were not cancelled."""
    return punctuality.compute_completion(read_legs(spark, data_dir))


def route_delay_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly route KPIs with the week-over-week change in mean delay."""
    return trends.compute_weekly_route_kpis(read_legs(spark, data_dir))


def airport_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's punctuality over a rolling window of seven calendar days."""
    return trends.compute_rolling_airport_kpis(read_legs(spark, data_dir))


def airport_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily airport ranking with day-over-day rank changes."""
    return trends.compute_rank_changes(read_legs(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive days when an airport's punctuality was far below baseline."""
    return trends.find_disruption_periods(read_legs(spark, data_dir))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring flights that were mostly late in a month, with the streak in months."""
    return trends.find_chronically_late_flights(read_legs(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled and actual ground time between consecutive legs of each aircraft."""
    return rotations.compute_turnarounds(read_legs(spark, data_dir))


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's utilization in minutes per calendar day."""
    return rotations.compute_daily_utilization(read_legs(spark, data_dir))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's chains of late departures, with their total propagated delay."""
    return rotations.find_delay_chains(read_legs(spark, data_dir))


def airport_departure_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently overdue departures per airport and day."""
    return waiting.compute_peak_backlogs(read_legs(spark, data_dir))


def wait_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time from each cancelled leg to the next departure on its route."""
    return waiting.compute_waits_after_cancellation(read_legs(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled same-airline connections per airport, and those missed due to delays."""
    return connections.count_connections(read_legs(spark, data_dir))


def airport_delay_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's centrality, based on direct and indirect inbound late traffic."""
    return network.compute_delay_centrality(read_legs(spark, data_dir))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each airline's route network."""
    return network.find_airline_components(read_legs(spark, data_dir))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest possible arrival at each airport from the busiest origin, per day."""
    legs = read_legs(spark, data_dir)
    return network.find_earliest_arrivals(legs, network.find_busiest_origin(legs))


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's median, p90 and p99 departure delay over the full history."""
    return estimates.estimate_route_delay_quantiles(read_legs(spark, data_dir))


def approx_frequent_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all late departures."""
    return estimates.find_frequent_late_routes(read_legs(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct aircraft count per airport and month from stored daily sketches."""
    sketches = estimates.build_daily_aircraft_sketches(read_legs(spark, data_dir))
    return estimates.estimate_monthly_aircraft(
        round_trip_table(estimates.AIRCRAFT_SKETCHES, sketches)
    )


def sampled_on_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate on-time percentage from a stored audit sample of 400 legs per airport."""
    sample = estimates.draw_audit_sample(read_legs(spark, data_dir))
    return estimates.estimate_on_time_from_sample(
        round_trip_table(estimates.AUDIT_SAMPLE, sample)
    )
