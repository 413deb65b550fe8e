"""Derive each upload's status from the upload service and transform logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from offblock.functions.temporal import iso_instant_in_utc
from offblock.monitoring.log_lines import parse_log
from offblock.monitoring.requests import parse_request_events
from offblock.monitoring.transform_runs import LOG_MEMBERS
from offblock.operators.sequences import Sequences
from offblock.scratch import materialize

UPLOAD_PATH = "/ingest/flights"


def classify_uploads(request_lines: DataFrame, transform_lines: DataFrame) -> DataFrame:
    """Classify each accepted upload as ``published``, ``waiting`` or ``overwritten``.

    Staging holds one upload at a time, so a run reads the last one loaded before it starts. Uploads
    and runs are unioned into a single timeline, and the latest upload is forward-filled.
    """
    uploads = _accepted_uploads(request_lines).select(
        col("loaded_at").alias("at"), struct("loaded_at", "request_key").alias("upload")
    )
    runs = _successful_runs(transform_lines).select(
        col("read_at").alias("at"), struct("published_at", "job_run_id").alias("run")
    )
    events = uploads.unionByName(runs, allowMissingColumns=True).withColumn(
        "timeline", lit(0)
    )
    events = materialize(events, "timeline")
    # On timestamp ties, uploads sort first because their ``run`` is null.
    timeline = Sequences.of(events, ["timeline"], ["at", "run", "upload"])

    upload_status = (
        when(isnotnull("run"), "published")
        .when(col("staged") == events.agg(F.max("upload")).scalar(), "waiting")
        .otherwise("overwritten")
    )
    return (
        timeline.with_running_max("staged", col("upload"))
        .rows.where(isnotnull("staged"))
        .groupBy("staged")
        .agg(F.min("run").alias("run"))
        .select(
            "staged.request_key",
            "staged.loaded_at",
            upload_status.alias("fate"),
            "run.*",
        )
    )


def _accepted_uploads(lines: DataFrame) -> DataFrame:
    is_upload = (col("path") == UPLOAD_PATH) & (col("httpMethod") == "POST")
    return (
        parse_request_events(lines)
        .where(is_upload & col("message").startswith("request_end status=200 "))
        .where(isnotnull("requestId"))
        .groupBy(col("requestId").alias("request_key"))
        .agg(F.min("logged_at").alias("loaded_at"))
    )


def _successful_runs(lines: DataFrame) -> DataFrame:
    """Return each run's first success time and staging read time (its latest start up to then)."""
    event_time = col("at")
    is_start = col("message") == "transform_start"
    first_success = F.min(when(~is_start, event_time)).over(
        Window.partitionBy("job_run_id")
    )
    logged_at = iso_instant_in_utc(col("timestamp")).alias("at")
    return (
        parse_log(lines, LOG_MEMBERS)
        .where(is_start | (col("message") == "transform_success"))
        .select(col("jobRunId").alias("job_run_id"), "message", logged_at)
        .dropna()
        .distinct()
        .withColumn("published_at", first_success)
        .where(is_start & (event_time <= col("published_at")))
        .groupBy("job_run_id", "published_at")
        .agg(F.max(event_time).alias("read_at"))
    )
