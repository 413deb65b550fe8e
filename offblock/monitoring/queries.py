"""Log analysis queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from offblock.monitoring.requests import daily_latency, build_traces
from offblock.monitoring.transform_runs import (
    STEP_METRICS,
    run_outcomes,
    store_step_metrics,
)
from offblock.monitoring.upload_fates import classify_uploads
from offblock.schemas import REQUEST_LOGS, TRANSFORM_LOGS
from offblock.sources.datasets import read_table
from offblock.sources.warehouse import Warehouse


def step_metrics_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rows written and duration per transform run and step."""
    warehouse = Warehouse.scratch(spark)
    store_step_metrics(warehouse, read_table(spark, data_dir, TRANSFORM_LOGS))
    return warehouse.read(STEP_METRICS)


def transform_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transform run as succeeded, failed or unfinished."""
    return run_outcomes(read_table(spark, data_dir, TRANSFORM_LOGS))


def request_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts, error counts and latency per endpoint and day."""
    return daily_latency(read_table(spark, data_dir, REQUEST_LOGS))


def request_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, failed and unfinished request counts per correlation ID."""
    return build_traces(read_table(spark, data_dir, REQUEST_LOGS))


def overwritten_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which accepted uploads were published and which the next upload overwrote first."""
    request_lines = read_table(spark, data_dir, REQUEST_LOGS)
    return classify_uploads(request_lines, read_table(spark, data_dir, TRANSFORM_LOGS))
