"""Step metrics and run outcomes from the transform log.

Both jobs accept any lines in the log's format: collected container output, or ``read_run_log``.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

from offblock.functions.temporal import iso_instant_in_utc
from offblock.monitoring.log_lines import distinct_lines, json_integer, parse_log
from offblock.plans.transform import STEPS
from offblock.schemas import Table
from offblock.scratch import cached
from offblock.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOG_MEMBERS = (
    "timestamp string, message string, jobRunId string, step string, "
    "rows variant, durationMs variant"
)
STEP_METRICS = Table(
    "step_metrics",
    {
        "job_run_id": "string",
        "step": "string",
        "ended_at": "timestamp_ntz",
        "rows_written": "bigint",
        "duration_ms": "bigint",
    },
)


def store_step_metrics(warehouse: Warehouse, lines: DataFrame) -> int:
    """Store each completed step's row count and duration, and return the malformed line count.

    Duplicate lines are dropped, but step retries are kept. Negative logged values mean unknown.
    """
    row_count = json_integer("rows")
    duration = json_integer("durationMs")
    metrics = struct(
        col("jobRunId").alias("job_run_id"),
        "step",
        iso_instant_in_utc(col("timestamp")).alias("ended_at"),
        when(row_count >= 0, row_count).alias("rows_written"),
        when(duration >= 0, duration).alias("duration_ms"),
    )
    is_step_end = (
        (col("message") == "step_end") & isnotnull("jobRunId") & isnotnull("step")
    )
    # All other lines fall into one null group, so a single pass yields both results.
    grouped_metrics = (
        parse_log(lines, LOG_MEMBERS)
        .groupBy(when(is_step_end, metrics).alias("metrics"))
        .agg(count_if(~col("is_readable")).alias("unreadable"))
    )
    with cached(grouped_metrics):
        warehouse.store(
            STEP_METRICS,
            grouped_metrics.where("metrics IS NOT NULL").select("metrics.*"),
        )
        malformed_count = grouped_metrics.agg(F.sum("unreadable")).first()[0] or 0
    level = logging.WARNING if malformed_count else logging.INFO
    logger.log(level, "Unreadable lines in the transform log: %d", malformed_count)
    return malformed_count


def run_outcomes(lines: DataFrame) -> DataFrame:
    """Return each run's attempts, outcome (succeeded, failed or unfinished) and furthest step."""
    events = parse_log(lines, LOG_MEMBERS).where(isnotnull("jobRunId"))
    duration = json_integer("durationMs").alias("duration_ms")
    message = col("message")
    steps = lit(list(STEPS))
    outcome = (
        when(bool_or(message == "transform_success"), "succeeded")
        .when(bool_or(message == "transform_failed"), "failed")
        .otherwise("unfinished")
    )
    max_step_position = F.max(array_position(steps, col("step"))).cast("int")
    return (
        distinct_lines(events, "jobRunId", "message", "step", duration)
        .groupBy(col("jobRunId").alias("job_run_id"))
        .agg(
            count_if(message == "transform_start").alias("attempts"),
            outcome.alias("outcome"),
            get(steps, max_step_position - 1).alias("furthest_step"),
            F.sum(when(message == "transform_end", col("duration_ms"))).alias(
                "total_ms"
            ),
        )
    )
