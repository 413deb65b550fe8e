"""Validate uploads, accepting or rejecting each file as a whole."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from offblock.operators.facts import get_latest_records
from offblock.schemas import FLIGHT_COLUMNS, FLIGHT_UPLOADS, Table

ACCEPTED = "OK"
REJECTED = "REJECTED"

RECEIPTS = Table(
    "load_receipts",
    {
        **FLIGHT_UPLOADS.columns,
        "status": "string",
        "reason": "string",
        "rows_loaded": "bigint",
    },
)


@dataclass(frozen=True)
class Uploads:
    """A set of uploads with their parsed data lines.

    Attributes:
        register: ``upload_id``, ``file_name`` and ``received_at`` of each upload to validate.
        tallies: partial ``data_lines`` and ``bad_lines`` counts, to be summed by ``upload_id``.
            An empty upload, without even a header, has no rows here.
        lines: the data lines, with ``upload_id`` and the columns that ``parse_lines`` adds.
        skips_hidden: whether the reader skipped files whose names start with ``_`` or ``.``.
    """

    register: DataFrame
    tallies: DataFrame
    lines: DataFrame
    skips_hidden: bool = False

    def registered_as(self, register: DataFrame | None) -> "Uploads":
        """Override the upload IDs, file names and arrival times with ``register``, if given."""
        return self if register is None else Uploads(register, self.tallies, self.lines)


def count_lines(uploads: Uploads) -> DataFrame:
    """Add ``data_lines`` and ``bad_lines`` to each registered upload; null for an empty file."""
    totals = (F.sum(name).alias(name) for name in ("data_lines", "bad_lines"))
    counts = uploads.tallies.groupBy("upload_id").agg(*totals)
    return uploads.register.join(counts, "upload_id", "left")


def build_receipts(uploads: Uploads, rejections: DataFrame | None = None) -> DataFrame:
    """Build a receipt per registered upload, rejecting any with no data or an invalid line.

    ``rejections`` lists additional uploads to reject, one ``upload_id`` and ``reason`` row each.
    """
    upload_stats = count_lines(uploads)
    is_hidden = col("file_name").rlike("^[_.]") & lit(uploads.skips_hidden)
    reason = (
        when(col("data_lines").isNull() & is_hidden, "hidden_name")
        .when(col("data_lines").isNull(), "empty_file")
        .when(col("data_lines") == 0, "no_data_rows")
        .when(col("bad_lines") > 0, "bad_line")
    )
    if rejections is not None:
        upload_stats = upload_stats.join(rejections, "upload_id", "left")
        reason = reason.otherwise(col("reason"))
    return _with_status(upload_stats, reason, col("data_lines"))


def reject_uploads(receipts: DataFrame, reasons: Mapping[int, str]) -> DataFrame:
    """Mark additional uploads as rejected, using ``reasons`` keyed by ``upload_id``."""
    new_reasons = (
        when(col("upload_id") == id_, reason) for id_, reason in reasons.items()
    )
    return _with_status(receipts, coalesce("reason", *new_reasons), col("rows_loaded"))


def _with_status(uploads: DataFrame, reason: Column, row_count: Column) -> DataFrame:
    return uploads.select(
        *FLIGHT_UPLOADS.columns,
        when(reason.isNull(), ACCEPTED).otherwise(REJECTED).alias("status"),
        when(reason.isNull(), row_count).otherwise(0).alias("rows_loaded"),
        reason.alias("reason"),
    )


def accepted(receipts: DataFrame) -> DataFrame:
    """Filter receipts to the accepted uploads."""
    return receipts.where(col("status") == ACCEPTED)


def get_accepted_rows(uploads: Uploads, receipts: DataFrame) -> DataFrame:
    """Return the flights from accepted uploads, with their ``upload_id`` and ``received_at``."""
    metadata = accepted(receipts).select("upload_id", "received_at")
    return uploads.lines.join(metadata, "upload_id").select(
        *metadata.columns, *FLIGHT_COLUMNS
    )


def upload_order() -> Column:
    """Return a sort key that orders uploads by arrival time, breaking ties by ID."""
    return struct("received_at", "upload_id")


def deduplicate_by_latest_upload(df: DataFrame) -> DataFrame:
    """Keep the row from the most recently received upload for each leg."""
    return get_latest_records(df, upload_order())
