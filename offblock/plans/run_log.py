"""Event log for transform runs, stored alongside the tables whether or not a run publishes.

Events are JSON lines in the format that ``offblock.monitoring`` reads. Each is written immediately
to its own file, so a killed run still leaves a record of its progress.
"""

import json
import logging
import time
import traceback
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    from_json,
    json_object_keys,
    row_number,
)

from offblock.sources.filesystem import Folder
from offblock.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOGGER_NAME = "transform-service"


@dataclass(frozen=True)
class Run:
    """Run metadata included in every log event."""

    run_id: str = field(default_factory=lambda: str(uuid4()))
    service: str = LOGGER_NAME
    env: str = "local"


class Stopped(BaseException):
    """Raised to simulate a killed run: nothing is published and no further events are logged."""


def _log_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.location}/run_log")


class RunLog:
    """Event logger for one run. As a context manager, it logs the start, outcome and end."""

    def __init__(self, warehouse: Warehouse, run: Run):
        self.rows_written: dict[str, int] = {}
        self.open_step: str | None = None
        self._run = run
        self._folder = _log_folder(warehouse)
        self._started = time.monotonic()
        attempt_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        self._file_names = (
            f"{attempt_id}-{event_number:04d}.json" for event_number in count(1)
        )

    def __enter__(self) -> "RunLog":
        self._record("transform_start")
        return self

    def __exit__(self, _exc_type, error, _traceback) -> None:
        if isinstance(error, Stopped):
            return
        if error is None:
            self._record("transform_success")
        else:
            stack_trace = "".join(traceback.format_exception(error))
            cause = f"{self.open_step or 'publishing'} failed: {error}\n{stack_trace}"
            self._record("transform_failed", logging.ERROR, error=cause)
        self._record("transform_end", durationMs=_milliseconds_since(self._started))

    def step(self, name: str, step_fn: Callable[[], int]) -> None:
        """Run ``step_fn``, which returns the number of rows written, and log it as a step."""
        self.open_step, start_time = name, time.monotonic()
        self._record("step_start", step=name)
        self.rows_written[name] = row_count = step_fn()
        self._record(
            "step_end",
            step=name,
            rows=row_count,
            durationMs=_milliseconds_since(start_time),
        )
        self.open_step = None

    def _record(self, message: str, level: int = logging.INFO, **details) -> None:
        event = {
            "timestamp": f"{datetime.now().astimezone():%Y-%m-%dT%H:%M:%S%z}",
            "level": logging.getLevelName(level),
            "logger": LOGGER_NAME,
            "message": message,
            "service": self._run.service,
            "env": self._run.env,
            "jobRunId": self._run.run_id,
        }
        line = json.dumps(event | details)
        logger.log(level, line)
        self._folder.write_text(next(self._file_names), line + "\n")


def _milliseconds_since(start_time: float) -> int:
    return round((time.monotonic() - start_time) * 1000)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the raw events of all runs as ``line_text``. Sort by ``file_name`` for event order."""
    folder = _log_folder(warehouse)
    lines = warehouse.spark.read.text([folder.location] if folder.names() else [])
    return lines.select(col("value").alias("line_text"), "_metadata.file_name")


def run_log_events(warehouse: Warehouse) -> DataFrame:
    """Parse the run log into events numbered per run, with their JSON keys in ``members``."""
    string_fields = ("level", "logger", "message", "service", "env", "step")
    event_schema = ", ".join(
        [*(f"{name} string" for name in ("jobRunId", *string_fields)), "rows bigint"]
    )
    events = read_run_log(warehouse).withColumn(
        "event", from_json("line_text", event_schema)
    )
    run_window = Window.partitionBy("event.jobRunId").orderBy("file_name")
    return events.select(
        col("event.jobRunId").alias("job_run_id"),
        row_number().over(run_window).alias("line_no"),
        *(f"event.{name}" for name in string_fields),
        col("event.rows").alias("rows_written"),
        array_join(json_object_keys("line_text"), ",").alias("members"),
    )
