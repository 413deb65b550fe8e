"""Entry points that run the data quality audits on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.constraints import refused_batches
from offblock.quality import archive, batches, legs, uploads
from offblock.schemas import (
    FLIGHT_UPLOADS,
    LEG_KEY,
    STAGED_BATCHES,
    STAGING,
    UPLOAD_LINES,
)
from offblock.sources.datasets import read_legs, read_table
from offblock.sources.warehouse import round_trip_table


def csv_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invalid upload line and its failing field so that the sender can fix it."""
    return uploads.find_line_errors(read_table(spark, data_dir, UPLOAD_LINES))


def csv_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty, invalid and distinct values per upload and field."""
    return uploads.profile_fields(read_table(spark, data_dir, UPLOAD_LINES))


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate uploads, which would overwrite corrections made since the original."""
    upload_metadata = read_table(spark, data_dir, FLIGHT_UPLOADS)
    return uploads.find_duplicate_uploads(
        upload_metadata, read_table(spark, data_dir, UPLOAD_LINES)
    )


def check_unique_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate leg keys within each archived batch, which cause its upsert to fail."""
    return batches.find_duplicate_legs(read_table(spark, data_dir, STAGED_BATCHES))


def check_kpi_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport pairs in the history or archive whose route labels collide on a date."""
    archived_keys = read_table(spark, data_dir, STAGED_BATCHES).select(*LEG_KEY)
    return batches.find_route_key_collisions(
        read_legs(spark, data_dir).select(*LEG_KEY).union(archived_keys)
    )


def check_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived records with out-of-range delays, usually caused by a mistyped year."""
    return batches.find_out_of_range_delays(read_table(spark, data_dir, STAGED_BATCHES))


def check_archived_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived batches the fact table rejects, with the reason and invalid leg count."""
    return refused_batches(read_table(spark, data_dir, STAGED_BATCHES), "batch_id")


def transform_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in the three published tables for the staged batch."""
    return batches.dry_run(
        read_legs(spark, data_dir), read_table(spark, data_dir, STAGING)
    )


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each staged row would change the fact table."""
    return batches.preview_upsert(
        read_legs(spark, data_dir), read_table(spark, data_dir, STAGING)
    )


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published airport KPIs that the staged batch would change."""
    staged = read_table(spark, data_dir, STAGING)
    return batches.preview_restatements(read_legs(spark, data_dir), staged)


def reconcile_archive_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history with each leg's latest archived record, summarized by date."""
    records = read_table(spark, data_dir, STAGED_BATCHES)
    return archive.reconcile(read_legs(spark, data_dir), records)


def leg_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each leg to a table and read it back."""
    versions = archive.leg_versions(read_table(spark, data_dir, STAGED_BATCHES))
    return round_trip_table(archive.LEG_VERSIONS, versions)


def kpi_as_of_day_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's daily KPI as of midnight with its final value."""
    return archive.compare_day_end_and_final_kpis(
        read_table(spark, data_dir, STAGED_BATCHES)
    )


def late_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each airline's ingestion lag in days to show when KPIs stabilize."""
    return archive.profile_late_data(read_table(spark, data_dir, STAGED_BATCHES))


def missing_airline_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges for which a carrier delivered no data."""
    return legs.find_delivery_gaps(read_legs(spark, data_dir))


def rerouted_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rerouted departures, which are counted once per recorded destination."""
    return legs.reroutings(read_legs(spark, data_dir))


def leg_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs whose timestamps are inconsistent with each other or with the service date."""
    return legs.find_time_anomalies(read_legs(spark, data_dir))


def aircraft_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs that departed while their aircraft was recorded as flying another leg."""
    return legs.find_double_bookings(read_legs(spark, data_dir))


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with inconsistent spellings, which split their KPI groups."""
    return legs.find_spelling_variants(read_legs(spark, data_dir))


def unknown_delay_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much counting null delays as on time inflates each airport's daily KPI."""
    return legs.measure_unknown_delay_bias(read_legs(spark, data_dir))
