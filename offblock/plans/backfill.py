"""Backfill multiple uploads or batches in one pass.

An upsert replaces whole rows, so applying batches sequentially leaves each leg with the record from
its last accepted batch. These jobs select that record directly instead of running one transform per
batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offblock.operators.constraints import refused_batches
from offblock.operators.facts import get_latest_records, with_delays
from offblock.operators.receipts import (
    get_accepted_rows,
    build_receipts,
    deduplicate_by_latest_upload,
)
from offblock.plans.ingest import with_staging_columns, record_receipts
from offblock.plans.transform import TransformResult, transform
from offblock.schemas import FACTS, LEG_COLUMNS, LEG_KEY, ROUTE, STAGING, Table
from offblock.scratch import broadcast_if_small
from offblock.sources.uploads import read_uploads
from offblock.sources.warehouse import Warehouse

REPLAYED_FACTS = Table(
    "replayed_flight_leg",
    {**FACTS.columns, "batch_id": "bigint"},
    key=LEG_KEY,
    partition_by="flight_date",
    sort_by=ROUTE,
)
REJECTED_BATCHES = Table(
    "refused_batches",
    {"batch_id": "bigint", "reason": "string", "faulty_legs": "bigint"},
    key=("batch_id",),
)


def load_backlog(
    warehouse: Warehouse, paths: str | Sequence[str], register: DataFrame | None = None
) -> TransformResult:
    """Stage a backlog of CSV uploads, upsert it into the fact table and publish the KPIs.

    A file with an invalid line or a duplicate leg is skipped, with the reason in ``load_receipts``.
    Legs are deduplicated across files, keeping the most recently received. Arrival times come from
    ``register`` if given, and otherwise from the files' modification times. If no file is accepted,
    staging is unchanged, no run starts, and a failed result is returned.
    """
    uploads = read_uploads(warehouse.spark, paths).registered_as(register)
    rejections = refused_batches(uploads.lines, "upload_id").where(
        col("reason") == "repeated_key"
    )
    draft = warehouse.draft()
    receipts, accepted_count = record_receipts(
        draft, build_receipts(uploads, rejections)
    )
    if accepted_count:
        draft.replace(
            STAGING,
            with_staging_columns(
                deduplicate_by_latest_upload(get_accepted_rows(uploads, receipts))
            ),
        )
    draft.publish()
    if not accepted_count:
        return TransformResult(
            None, cause="No upload was accepted; load_receipts says why."
        )
    return transform(warehouse, incremental=True)


def replay_archive(warehouse: Warehouse, staged_batches: DataFrame) -> None:
    """Rebuild the facts from archived batches, as if each were upserted in ``batch_id`` order.

    Publishes ``replayed_flight_leg``, which records each fact's source batch, together with the
    list of rejected batches. After review, use ``load_history`` to promote the result.
    """
    draft = warehouse.draft()
    rejected_count = draft.replace(
        REJECTED_BATCHES, refused_batches(staged_batches, "batch_id")
    )
    rejected = broadcast_if_small(draft.read(REJECTED_BATCHES), rejected_count)
    records = staged_batches.join(rejected, "batch_id", "left_anti").select(
        "batch_id", *LEG_COLUMNS
    )
    draft.replace(REPLAYED_FACTS, with_delays(get_latest_records(records, "batch_id")))
    draft.publish()
