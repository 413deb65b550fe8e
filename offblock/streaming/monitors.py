"""Streaming monitors for late legs, load volume, and incomplete requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when, window

from offblock.functions.delays import is_late
from offblock.functions.temporal import days_after_flight
from offblock.monitoring.requests import parse_request_events
from offblock.operators.facts import with_delays
from offblock.schemas import KEY_COLUMNS, LEG_KEY, ROUTE, Table
from offblock.sources.warehouse import Draft
from offblock.streaming.jobs import StreamJob
from offblock.streaming.tables import ChangeLog

LOAD_WINDOW = "6 hours"
# Records loaded at least this many days after their service date count as late-arriving.
LATE_RECORD_DAYS = 2

_ALERT_COLUMNS = {**KEY_COLUMNS, "first_late_id": "bigint", "worst_delay_min": "bigint"}
LEG_LATENESS = ChangeLog(
    Table(
        "leg_lateness",
        {**_ALERT_COLUMNS, "last_late_id": "bigint", "last_id": "bigint"},
        key=LEG_KEY,
        partition_by="flight_date",
        sort_by=ROUTE,
    )
)
LATE_ALERTS = ChangeLog(
    Table(
        "late_alerts",
        {**_ALERT_COLUMNS, "withdrawn": "boolean"},
        LEG_KEY,
        "flight_date",
    )
)
LOAD_VOLUME = ChangeLog(
    Table(
        "load_volume",
        {
            "window_start": "timestamp_ntz",
            "airline": "string",
            "records": "bigint",
            "without_departure": "bigint",
            "late_records": "bigint",
        },
        key=("window_start", "airline"),
    )
)
REQUEST_PAIRS = ChangeLog(
    Table(
        "request_pairs",
        {
            "request_key": "string",
            "started_at": "timestamp_ntz",
            "ended_at": "timestamp_ntz",
            "pairing": "string",
        },
        key=("request_key",),
    )
)


def _update_late_alerts(draft: Draft, records: DataFrame) -> None:
    """Merge records into the per-leg lateness state and append only new or changed alerts."""
    late_id = when(is_late(), col("id"))
    updates_df = with_delays(records).select(
        *LEG_KEY,
        late_id.alias("first_late_id"),
        when(is_late(), col("dep_delay_min")).alias("worst_delay_min"),
        late_id.alias("last_late_id"),
        col("id").alias("last_id"),
    )
    changes_df = LEG_LATENESS.merge(draft, updates_df, _merge_lateness_column).signed
    withdrawn = (col("last_id") > col("last_late_id")).alias("withdrawn")
    # The before and after signs of an unchanged alert sum to zero, so it is filtered out.
    alerts = changes_df.where(isnotnull("first_late_id")).groupBy(
        *_ALERT_COLUMNS, withdrawn
    )
    LATE_ALERTS.record(
        draft, alerts.agg(F.sum("sign").alias("balance")).where("balance > 0")
    )


def _merge_lateness_column(column: str) -> Column:
    return F.min(column) if column == "first_late_id" else F.max(column)


def count_load_volume(records: DataFrame) -> DataFrame:
    """Count total, incomplete, and late-arriving records per airline and load time window."""
    return (
        records.groupBy(window("created_at", LOAD_WINDOW), "airline")
        .agg(
            count("*").alias("records"),
            count_if(isnull("actual_dep_ts")).alias("without_departure"),
            count_if(days_after_flight() >= LATE_RECORD_DAYS).alias("late_records"),
        )
        .withColumn("window_start", col("window.start"))
        .select(*LOAD_VOLUME.table.columns)
    )


def pair_requests(log_lines: DataFrame) -> DataFrame:
    """Return each request's earliest start and end timestamps, flagging whichever is missing.

    Unlike a stream-stream join, an aggregation emits an unmatched event immediately and still
    completes the pair if the matching event arrives days later.
    """
    is_start = col("message").startswith("request_start")
    is_end = col("message").startswith("request_end")
    pairing_status = (
        when(isnull("ended_at"), "no_end")
        .when(isnull("started_at"), "no_start")
        .otherwise("complete")
    )
    return (
        parse_request_events(log_lines)
        .where(isnotnull("requestId") & (is_start | is_end))
        .groupBy(col("requestId").alias("request_key"))
        .agg(
            F.min(when(is_start, col("logged_at"))).alias("started_at"),
            F.min(when(is_end, col("logged_at"))).alias("ended_at"),
        )
        .withColumn("pairing", pairing_status)
    )


LATE_ALERTS_JOB = StreamJob(LATE_ALERTS.table.name, _update_late_alerts)
LOAD_VOLUME_JOB = StreamJob(
    LOAD_VOLUME.table.name, LOAD_VOLUME.record, count_load_volume
)
REQUEST_PAIRS_JOB = StreamJob(
    REQUEST_PAIRS.table.name, REQUEST_PAIRS.record, pair_requests
)
