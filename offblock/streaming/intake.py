"""Streaming ingestion: load CSV files as they arrive and deduplicate resent records."""

from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by

from offblock.operators.constraints import refused_batches
from offblock.operators.facts import with_delays
from offblock.operators.receipts import (
    RECEIPTS,
    Uploads,
    get_accepted_rows,
    build_receipts,
    upload_order,
)
from offblock.plans.ingest import record_receipts
from offblock.schemas import FACTS, FLIGHT_COLUMNS, ROUTE, Table
from offblock.scratch import temporary_scratch
from offblock.sources.uploads import parse_files, read_unprocessed_uploads
from offblock.sources.warehouse import Draft, Warehouse
from offblock.streaming.feeds import read_upload_stream
from offblock.streaming.jobs import StreamJob
from offblock.streaming.tables import Batch, ChangeSet, ChangeLog

UPLOADED_FACTS = ChangeLog(
    replace(
        FACTS,
        name="uploaded_flight_leg",
        columns={
            **FACTS.columns,
            "upload_id": "bigint",
            "received_at": "timestamp_ntz",
        },
    )
)
DISTINCT_RECORDS = Table(
    "distinct_leg_records", FLIGHT_COLUMNS, partition_by="flight_date", sort_by=ROUTE
)


@dataclass(frozen=True)
class UploadIntake:
    """Validates files arriving in a directory and upserts the accepted ones into the fact table.

    Every file gets a receipt. A file is rejected if it has a bad line, a duplicate leg or a delay
    that overflows int. Each fact stores when its file was received, taken from ``register`` or else
    the file's modification time, so a file discovered late cannot overwrite newer data. Files and
    multi-part directories must be fully written before they are moved into the inbox.
    """

    warehouse: Warehouse
    register: DataFrame | None = None

    name: ClassVar[str] = UPLOADED_FACTS.table.name

    def catch_up(self, inbox: str) -> None:
        """Process every file that has arrived anywhere under ``inbox`` since the last call."""
        spark = self.warehouse.spark
        job = StreamJob(
            self.name, lambda draft, lines: self._load(draft, parse_files(lines))
        )
        job.catch_up(read_upload_stream(spark, inbox), self.warehouse)

        # Spark's file stream skips empty files, hidden files and paths it has already seen.
        with temporary_scratch(spark):
            draft = self.warehouse.draft()
            if skipped_uploads := read_unprocessed_uploads(
                spark, inbox, draft.read(RECEIPTS)
            ):
                self._load(draft, skipped_uploads)
                draft.publish()

    def judge(self, draft: Draft, uploads: Uploads) -> DataFrame:
        """Validate new uploads and return their receipts."""
        return build_receipts(uploads, refused_batches(uploads.lines, "upload_id"))

    def follow(self, change: ChangeSet) -> None:
        """Hook for subclasses to update tables derived from the facts in the same release."""

    def _load(self, draft: Draft, uploads: Uploads) -> None:
        unprocessed = uploads.register.join(
            draft.read(RECEIPTS), "upload_id", "left_anti"
        )
        uploads = replace(uploads, register=unprocessed)
        if self.register is not None:
            uploads = uploads.registered_as(
                self.register.join(unprocessed, "upload_id", "left_semi")
            )
        receipts, accepted = record_receipts(draft, self.judge(draft, uploads))
        if accepted:
            facts = with_delays(get_accepted_rows(uploads, receipts))
            self.follow(UPLOADED_FACTS.merge(draft, facts, _latest_upload_value))


def _latest_upload_value(column: str) -> Column:
    return max_by(column, upload_order())


def _append_new_records(draft: Draft, records: DataFrame) -> None:
    batch = Batch.of(DISTINCT_RECORDS, records.select(*FLIGHT_COLUMNS).distinct())
    existing_records = batch.matches(draft, DISTINCT_RECORDS, list(FLIGHT_COLUMNS))
    draft.append(DISTINCT_RECORDS, batch.rows.subtract(existing_records))
    draft.compact(DISTINCT_RECORDS)


DEDUPLICATION_JOB = StreamJob(DISTINCT_RECORDS.name, _append_new_records)
