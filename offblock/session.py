"""Helpers to create a Spark session and read or temporarily override its settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # The UI is disabled, so skip generating a verbose description of every adaptive plan.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs reuse more plan fragments than fit the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("offblock")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply ``settings`` within the block, skipping keys already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return changed_settings(spark, defaults)


def tune_partition_discovery(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune partition discovery within the block.

    Up to a few months of daily partitions are listed on the driver. Larger listings run in
    parallel with one task per core.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    return use_default_settings(
        spark, {f"{prefix}.threshold": "128", f"{prefix}.parallelism": cores}
    )
