"""Request metrics and traces from the upload and lookup service logs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
)

from offblock.functions.evaluation import with_pushdown_barrier
from offblock.functions.temporal import iso_instant_in_utc
from offblock.monitoring.log_lines import distinct_lines, parse_log
from offblock.operators.distribution import summarize_distribution

LOG_MEMBERS = (
    "`@timestamp` string, message string, correlationId string, requestId string, path string, "
    "httpMethod string"
)

# Matches the message logged when a request completes.
_END_MESSAGE = r"\Arequest_end status=(\d+) durationMs=(\d+)\z"
_STATUS, _DURATION = 1, 2

# Decimal precision for exact duration sums: five digits more than a 64-bit clock can produce.
_EXACT_DIGITS = 24


def parse_request_events(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of a batch or stream, adding the UTC timestamp ``logged_at``."""
    events = parse_log(lines, LOG_MEMBERS)
    timestamped = events.select(
        "*", with_pushdown_barrier(logged_at=iso_instant_in_utc(col("@timestamp")))
    )
    return timestamped.where(isnotnull("logged_at"))


def daily_latency(lines: DataFrame) -> DataFrame:
    """Aggregate completed requests, errors, and mean and p90 latency per UTC day and endpoint.

    Every ``request_end`` line is counted, however large its numbers. A mean or p90 that overflows
    its column is null. The mean is also null if any duration is too large to sum exactly.
    """
    end_events = parse_request_events(lines).where(
        isnotnull("path") & col("message").rlike(_END_MESSAGE)
    )
    requests = distinct_lines(
        end_events,
        col("logged_at").cast("date").alias("log_date"),
        col("path").alias("endpoint"),
        _extract_request_end_number(_STATUS, "double").alias("status"),
        _extract_request_end_number(_DURATION, f"decimal({_EXACT_DIGITS},0)").alias(
            "duration_ms"
        ),
    )
    error_conditions = {
        "client_errors": col("status").between(400, 499),
        "server_errors": col("status").between(500, 599),
    }
    duration = coalesce("duration_ms", lit(Decimal(10**_EXACT_DIGITS)))
    count_conditions = {**error_conditions, "inexact": isnull("duration_ms")}
    stats = summarize_distribution(
        requests, ["log_date", "endpoint"], duration, tallies=count_conditions
    )
    return stats.select(
        "log_date",
        "endpoint",
        col("count").alias("requests"),
        *error_conditions,
        when(col("inexact") == 0, col("mean")).alias("avg_ms"),
        col("p90").alias("p90_ms"),
    )


def build_traces(lines: DataFrame) -> DataFrame:
    """Summarize request counts, outcomes and time range per correlation ID across services."""
    requests = (
        parse_request_events(lines)
        .where(isnotnull("correlationId") & isnotnull("requestId"))
        .groupBy(col("correlationId").alias("correlation_id"), "requestId")
        .agg(
            F.max(_extract_request_end_number(_STATUS, "double")).alias("status"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
    return requests.groupBy("correlation_id").agg(
        count("*").alias("requests"),
        count_if(col("status") >= 400).alias("failed_requests"),
        count_if(isnull("status")).alias("unfinished_requests"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def _extract_request_end_number(group_index: int, data_type: str) -> Column:
    """Extract a number from a ``request_end`` message, or null. Any digit string casts to double."""
    return regexp_extract("message", _END_MESSAGE, group_index).try_cast(data_type)
