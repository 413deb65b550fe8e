"""Utilities for running NumPy and Arrow code in Spark tasks with bounded batch sizes."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from offblock.scratch import get_application_folder
from offblock.sources.filesystem import Folder

Batches = Iterable[pa.RecordBatch]

_PACKAGE = "offblock"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to executors and limit the Arrow batch size unless already configured.

    Token lists and hashes use several times the memory of a batch, so Spark's default is too large.
    """
    _ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


@cache
def _ship_library(sc: SparkContext) -> None:
    def add_to_archive(entry: Traversable, path: str) -> None:
        if entry.is_dir():
            for child in entry.iterdir():
                add_to_archive(child, f"{path}/{child.name}")
        elif path.endswith(".py"):
            archive.writestr(path, entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        add_to_archive(resources.files(_PACKAGE), _PACKAGE)
    spark = SparkSession.active()
    folder = Folder(spark, get_application_folder(spark))
    filename = f"{_PACKAGE}-tasks.zip"
    # The archive already exists if this module was reloaded, e.g. in a notebook.
    if filename not in folder.names():
        folder.write_bytes(filename, buffer.getvalue())
    sc.addPyFile(f"{folder.location}/{filename}")


@lru_cache(maxsize=4)
def broadcast_once(sc: SparkContext, value: Hashable) -> Broadcast:
    """Return a cached broadcast of ``value``, shared by all steps that use it.

    A worker alternates between the steps of a stage, and would reload the value on every switch if
    each step had its own broadcast.
    """
    return sc.broadcast(value)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` to the ``inputs`` columns as an Arrow UDF.

    The UDF is marked nondeterministic only to stop the optimizer from evaluating it twice.
    """
    prepare_workers(SparkSession.active())
    return arrow_udf(func, return_type).asNondeterministic()(*inputs)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    spark_schema = (
        from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )
    return df.mapInArrow(func, spark_schema)


def rebatch(
    batches: Batches, num_rows: int, keys: Sequence[str] = ()
) -> Iterator[pa.RecordBatch]:
    """Rebatch into blocks of about ``num_rows`` rows without splitting runs of equal ``keys``."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        if count >= num_rows:
            block = pa.concat_batches(buffer)
            split_at = (
                run_starts(*(block[key].to_numpy() for key in keys))[-1]
                if keys
                else count
            )
            if split_at:
                yield block.slice(0, split_at)
            buffer = [block.slice(split_at)]
            count = count - split_at
    if count:
        yield pa.concat_batches(buffer)


def run_ids(*keys: np.ndarray) -> np.ndarray:
    """Return the zero-based ID of each element's run of consecutive equal ``keys``."""
    ids = np.zeros(len(keys[0]), np.int64)
    np.cumsum(np.logical_or.reduce([key[1:] != key[:-1] for key in keys]), out=ids[1:])
    return ids


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    return np.flatnonzero(np.diff(run_ids(*keys), prepend=-1))


def offsets_in_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run of equal ``keys``."""
    return np.arange(len(keys[0])) - run_starts(*keys)[run_ids(*keys)]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an Arrow array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``unpack_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
