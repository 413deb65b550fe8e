"""Run the streaming jobs by replaying archived data from a dataset directory.

Each function delivers its input in several batches. The job stops after each batch and resumes
from its checkpoint for the next. The result is the final state of the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.receipts import upload_order
from offblock.plans.lookups import get_all_lookup_results
from offblock.schemas import (
    FLIGHT_UPLOADS,
    REQUEST_LOGS,
    STAGED_BATCHES,
    UPLOAD_LINES,
    Table,
)
from offblock.sources.datasets import read_legs, read_table
from offblock.sources.warehouse import Warehouse
from offblock.streaming import facts, intake, monitors
from offblock.streaming.feeds import deliver_uploads, replay_records
from offblock.streaming.jobs import StreamJob
from offblock.streaming.service import UploadService


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads from a landing directory and return the facts with their upload IDs."""
    warehouse = Warehouse.scratch(spark)
    uploads_df = read_table(spark, data_dir, FLIGHT_UPLOADS)
    lines_df = read_table(spark, data_dir, UPLOAD_LINES)
    for landing_dir in deliver_uploads(uploads_df.orderBy("upload_id"), lines_df):
        intake.UploadIntake(warehouse, uploads_df).catch_up(landing_dir)
    return intake.UPLOADED_FACTS.current(warehouse).drop("received_at")


def stream_uploads_to_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all uploads through the service and return both lookups' results for every date."""
    warehouse = Warehouse.scratch(spark)
    uploads_df = read_table(spark, data_dir, FLIGHT_UPLOADS)
    lines_df = read_table(spark, data_dir, UPLOAD_LINES)
    for landing_dir in deliver_uploads(uploads_df.orderBy(upload_order()), lines_df):
        UploadService(warehouse, uploads_df).catch_up(landing_dir)
    return get_all_lookup_results(warehouse)


def stream_upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed records into the history and return the facts with their source IDs."""
    warehouse = Warehouse.scratch(spark)
    facts.load_live_history(warehouse, read_legs(spark, data_dir))
    records_df = read_table(spark, data_dir, STAGED_BATCHES)
    replay_records(facts.live_facts_job(), warehouse, STAGED_BATCHES, records_df)
    return facts.LIVE_FACTS.current(warehouse)


def stream_route_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily route KPIs from the latest record for each leg."""
    job = facts.live_facts_job(facts.update_route_kpi)
    return facts.LIVE_ROUTE_KPI.current(_replay_into_warehouse(spark, data_dir, job))


def stream_airport_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily airport KPIs from the latest record for each leg."""
    job = facts.live_facts_job(facts.update_airport_kpi)
    return facts.LIVE_AIRPORT_KPI.current(
        _replay_into_warehouse(spark, data_dir, job)
    ).drop("on_time")


def stream_departure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late departures per airport in one-hour windows sliding every 30 minutes."""
    job = facts.live_facts_job(facts.update_departure_board)
    return facts.DEPARTURE_BOARD.current(
        _replay_into_warehouse(spark, data_dir, job)
    ).drop("window_date")


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate leg records, regardless of how often or how late they are resent."""
    return _replay_into_warehouse(spark, data_dir, intake.DEDUPLICATION_JOB).read(
        intake.DISTINCT_RECORDS
    )


def stream_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per leg ever reported late, withdrawn if its latest record is not late."""
    return monitors.LATE_ALERTS.current(
        _replay_into_warehouse(spark, data_dir, monitors.LATE_ALERTS_JOB)
    )


def stream_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, incomplete, and late-arriving records per airline and six-hour load window."""
    return monitors.LOAD_VOLUME.current(
        _replay_into_warehouse(spark, data_dir, monitors.LOAD_VOLUME_JOB)
    )


def stream_request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the start and end of each logged request, flagging requests that never finished."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, monitors.REQUEST_PAIRS_JOB, REQUEST_LOGS
    )
    return monitors.REQUEST_PAIRS.current(warehouse)


def _replay_into_warehouse(
    spark: SparkSession, data_dir: str, job: StreamJob, table: Table = STAGED_BATCHES
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay_records(job, warehouse, table, read_table(spark, data_dir, table))
    return warehouse
