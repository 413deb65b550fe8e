"""Scratch storage for intermediate results that must survive executor loss.

Everything is written under the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from offblock.session import use_default_settings

# Lookup rows hold only a few codes and numbers, so this limit amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


@cache
def _create_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="offblock-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _create_local_temp_folder().name


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/offblock-{spark.sparkContext.applicationId}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the application's folder."""
    folder = f"{get_application_folder(spark)}/{label}-{uuid4().hex[:12]}"
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the block."""
    created_folders: list[str] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_folders):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage."""
    return _write_and_read_back(rows, new_folder(rows.sparkSession, label))


def materialize_steps(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, cleaning up intermediate tables and shuffle files."""
    folder = new_folder(spark, label)
    cleanup_settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with temporary_scratch(spark), use_default_settings(spark, cleanup_settings):
        return _write_and_read_back(build(), folder)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_measuring(
    rows: DataFrame, label: str, measure: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and evaluate the aggregate ``measure`` on them in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, measure.alias("measure")), label
    )
    return materialized, observation.get["measure"]


def can_broadcast(count: int) -> bool:
    """Return whether a join side of ``count`` rows is small enough to broadcast."""
    return count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``count`` is within the broadcast row limit."""
    return broadcast(rows) if can_broadcast(count) else rows


def materialize_join_side(rows: DataFrame, label: str) -> DataFrame:
    """Materialize and count a derived join side, and broadcast it if it is small enough.

    Otherwise, Spark learns an aggregate's size only after it has started shuffling the other side.
    """
    return broadcast_if_small(*materialize_measuring(rows, label, F.count("*")))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, letting AQE size the cached partitions."""
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with use_default_settings(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
