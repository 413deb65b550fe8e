"""Write a stream to a warehouse, applying each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.scratch import temporary_scratch
from offblock.session import use_default_settings
from offblock.sources.warehouse import Draft, Warehouse

# Late records are always accepted, so state is never evicted and must be stored off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job.

    Attributes:
        name: identifies the job's checkpoint and progress within a warehouse.
        apply: applies one micro-batch to a draft.
        prepare: an optional streaming transformation, possibly stateful, run before ``apply``.
    """

    name: str
    apply: Callable[[Draft, DataFrame], object]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self, stream: DataFrame, warehouse: Warehouse, **trigger
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. ``trigger`` is passed on to Spark."""
        writer = (
            (self.prepare(stream) if self.prepare else stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.location}/_streams/{self.name}")
            .foreachBatch(partial(self.apply_once, warehouse.location))
        )
        with use_default_settings(stream.sparkSession, _STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame, warehouse: Warehouse) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, warehouse, availableNow=True).awaitTermination()

    def apply_once(self, location: str, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and publish a micro-batch idempotently.

        Spark replays a batch after a crash. The batch ID is committed in the same release as its
        changes, so the two stay consistent. The batch's scratch tables are deleted afterwards.
        """
        draft = Warehouse(batch_df.sparkSession, location).draft()
        if batch_id == draft.stream_batches.get(self.name):
            # A replayed batch must still run so that Spark commits the stream's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id < draft.stream_batches.get(self.name, 0):
            raise RuntimeError(
                f"The checkpoint of {self.name} is behind its tables at {location}"
            )
        with temporary_scratch(batch_df.sparkSession):
            self.apply(draft, batch_df)
        draft.stream_batches[self.name] = batch_id
        draft.publish()
