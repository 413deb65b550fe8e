"""File stream sources, and helpers for replaying archived data through a streaming job."""

from collections.abc import Iterator, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from offblock.schemas import Table
from offblock.scratch import new_folder
from offblock.sources.filesystem import Folder
from offblock.sources.uploads import scan_lines, write_upload_files
from offblock.sources.warehouse import Warehouse
from offblock.streaming.jobs import StreamJob

DEFAULT_DELIVERY_COUNT = 3

# By default, Spark silently skips files more than a week older than the newest one it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def read_record_stream(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``inbox``, using the table's schema."""
    reader = spark.readStream.schema(table.ddl).options(
        **_NO_FILE_AGE_LIMIT, recursiveFileLookup="true"
    )
    return reader.parquet(inbox)


def read_upload_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the lines of the CSV files that arrive anywhere under ``inbox``."""
    return scan_lines(spark.readStream.options(**_NO_FILE_AGE_LIMIT), inbox)


def replay_records(
    job: StreamJob,
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    num_batches: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay the rows of an archived ``table`` through a job that has not run on the warehouse yet.

    Rows are hash-partitioned into batches, so they reach the job out of order.
    """
    feed = Folder(warehouse.spark, new_folder(warehouse.spark, "feed"))
    batched_df = df.withColumn(
        "delivery", pmod(xxhash64(*table.columns), lit(num_batches))
    )
    batched_df.write.partitionBy("delivery").parquet(f"{feed.location}/outbox")
    for inbox in _deliver(
        feed, [name for name in feed.names("outbox") if "=" in name], num_batches
    ):
        job.catch_up(read_record_stream(warehouse.spark, inbox, table), warehouse)


def deliver_uploads(
    register: DataFrame,
    upload_lines: DataFrame,
    num_batches: int = DEFAULT_DELIVERY_COUNT,
) -> Iterator[str]:
    """Deliver archived uploads to a new directory in batches, yielding its path after each batch.

    Uploads arrive in ``register`` order. An upload with no lines is delivered as an empty file.
    """
    feed = Folder(register.sparkSession, new_folder(register.sparkSession, "feed"))
    write_upload_files(upload_lines, f"{feed.location}/outbox")
    upload_dirs = [
        f"upload_id={row.upload_id}" for row in register.select("upload_id").collect()
    ]
    for upload_dir in set(upload_dirs).difference(feed.names("outbox")):
        feed.create(f"outbox/{upload_dir}")
        feed.write_text(f"outbox/{upload_dir}/empty.csv", "")
    return _deliver(feed, upload_dirs, num_batches)


def _deliver(feed: Folder, dir_names: Sequence[str], num_batches: int) -> Iterator[str]:
    """Move directories from outbox to inbox in batches, yielding the inbox path after each."""
    feed.create("inbox")
    batch_size = ceil(len(dir_names) / num_batches)
    for batch_index in range(num_batches):
        for dir_name in dir_names[batch_index * batch_size :][:batch_size]:
            feed.move(f"outbox/{dir_name}", f"inbox/{dir_name}")
        yield f"{feed.location}/inbox"
