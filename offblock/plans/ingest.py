"""Load uploaded flight CSV files into the staging table.

Each job validates before writing and publishes its tables atomically, so staging never holds a
partially written file. Staging holds one load at a time; the transform upserts it into the facts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnull,
    localtimestamp,
    monotonically_increasing_id,
)

from offblock.operators.csv_lines import STRICT, LineFormat
from offblock.operators.receipts import (
    RECEIPTS,
    Uploads,
    accepted,
    get_accepted_rows,
    count_lines,
    build_receipts,
)
from offblock.schemas import FLIGHT_COLUMNS, STAGING, Table
from offblock.scratch import broadcast_if_small
from offblock.sources.uploads import read_uploads
from offblock.sources.warehouse import Draft, Warehouse

VALID_LINES = Table("stg_usable_lines", {"upload_id": "bigint", **FLIGHT_COLUMNS})
QUARANTINE = Table(
    "quarantined_lines",
    {
        "upload_id": "bigint",
        "line_text": "string",
        "reason": "string",
        "field_no": "int",
    },
)
QUARANTINE_COUNTS = Table(
    "quarantine_counts",
    {
        "upload_id": "bigint",
        "file_name": "string",
        "loaded": "bigint",
        "quarantined": "bigint",
    },
)


def with_staging_columns(flights: DataFrame) -> DataFrame:
    """Add an ``id`` that is unique within the load, and the load timestamp."""
    audit_cols = {
        "id": monotonically_increasing_id() + 1,
        "created_at": localtimestamp(),
    }
    return flights.withColumns(audit_cols).select(*STAGING.columns)


def record_receipts(draft: Draft, receipts: DataFrame) -> tuple[DataFrame, int]:
    """Append to the receipts table, and return the stored receipts and accepted upload count."""
    draft.compact(RECEIPTS)
    observation = Observation()
    observed = receipts.observe(
        observation, count_if(isnull("reason")).alias("accepted")
    )
    row_count = draft.append(RECEIPTS, observed)
    stored = draft.warehouse.spark.read.schema(RECEIPTS.ddl).parquet(
        draft.folders(RECEIPTS)[-1]
    )
    return broadcast_if_small(stored, row_count), observation.get["accepted"]


def ingest_files(
    warehouse: Warehouse, paths: str | Sequence[str], line_format: LineFormat = STRICT
) -> DataFrame:
    """Overwrite staging with the valid CSV files in ``paths``, and return a receipt per file."""
    return stage_uploads(warehouse, read_uploads(warehouse.spark, paths, line_format))


def stage_uploads(warehouse: Warehouse, uploads: Uploads) -> DataFrame:
    """Overwrite staging with all accepted uploads as one batch, and return the receipts.

    Staging is unchanged if no upload is accepted. The receipts are also appended to their table.
    """
    draft = warehouse.draft()
    receipts, accepted_count = record_receipts(draft, build_receipts(uploads))
    if accepted_count:
        draft.replace(
            STAGING, with_staging_columns(get_accepted_rows(uploads, receipts))
        )
    draft.publish()
    return receipts


def stage_uploads_in_turn(warehouse: Warehouse, uploads: Uploads) -> DataFrame:
    """Stage uploads as if loaded sequentially in arrival order, and return the receipts.

    Each accepted upload would overwrite the previous one, so only the latest is written.
    """
    draft = warehouse.draft()
    receipts, _ = record_receipts(draft, build_receipts(uploads))
    latest = accepted(receipts).orderBy(desc("received_at"), desc("upload_id")).first()
    if latest is not None:
        draft.replace(
            STAGING,
            with_staging_columns(
                uploads.lines.where(col("upload_id") == latest.upload_id)
            ),
        )
    draft.publish()
    return receipts


def stage_valid_lines(warehouse: Warehouse, uploads: Uploads) -> DataFrame:
    """Stage valid lines, quarantine invalid ones, and return both counts per upload.

    Valid lines are also stored with their ``upload_id``, so that each line of the load can be
    traced to its upload in exactly one of ``stg_usable_lines`` and ``quarantined_lines``.
    """
    lines = uploads.lines.withColumnRenamed("error", "reason")
    counts = count_lines(uploads).fillna(0, ["data_lines", "bad_lines"])
    counts = counts.withColumns(
        {
            "loaded": col("data_lines") - col("bad_lines"),
            "quarantined": col("bad_lines"),
        }
    )
    draft = warehouse.draft()
    if draft.replace(VALID_LINES, lines.where(col("reason").isNull())):
        draft.replace(STAGING, with_staging_columns(draft.read(VALID_LINES)))
    draft.replace(QUARANTINE, lines.where(col("reason").isNotNull()))
    draft.replace(QUARANTINE_COUNTS, counts)
    draft.publish()
    return draft.read(QUARANTINE_COUNTS)
