"""Audits of uploaded files, to be run before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    count,
    get,
    length,
    min_by,
    posexplode,
    sha2,
    struct,
    substring,
    when,
)

from offblock.functions.text import is_empty
from offblock.operators.csv_lines import STRICT, data_lines, parse_lines, split_fields
from offblock.schemas import FLIGHT_COLUMNS
from offblock.scratch import materialize

# Two chunks of this many hex digits (120 bits in total) of each line's SHA-256 digest are summed.
_DIGEST_CHUNK_LENGTH = 15


def find_line_errors(upload_lines: DataFrame) -> DataFrame:
    """Return each line that fails its upload, with the first invalid field and the error."""
    parsed_lines = parse_lines(data_lines(upload_lines))
    invalid_lines = parsed_lines.where(col("error").isNotNull())
    return invalid_lines.select(
        "upload_id", "line_no", "field_count", "field_no", "error"
    )


def profile_fields(upload_lines: DataFrame) -> DataFrame:
    """Compute missing, empty, invalid and distinct counts and max length per upload and field."""
    lines = data_lines(upload_lines).withColumn(
        "fields", split_fields(col("line_text"))
    )
    expected_fields = array(
        *(get("fields", index) for index in range(len(FLIGHT_COLUMNS)))
    )
    value_counts = (
        lines.select("upload_id", posexplode(expected_fields).alias("index", "text"))
        .groupBy("upload_id", (col("index") + 1).alias("field_no"), "text")
        .count()
    )

    text = col("text")
    is_unparseable = coalesce(
        *(
            when(col("field_no") == field_no, STRICT.value(column, text).isNull())
            for field_no, column in enumerate(FLIGHT_COLUMNS, start=1)
        )
    )
    conditions = {
        "missing_values": text.isNull(),
        "empty_values": is_empty(text),
        "invalid_values": ~is_empty(text) & is_unparseable,
    }
    return value_counts.groupBy("upload_id", "field_no").agg(
        F.sum("count").alias("data_lines"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        count(text).alias("distinct_values"),
        F.max(length(text)).alias("max_length"),
    )


def find_duplicate_uploads(
    upload_metadata: DataFrame, upload_lines: DataFrame
) -> DataFrame:
    """Match each upload to the earliest one received with the same data lines, in any order.

    Uploads are compared by line count and the sum of their line digests. The sum is independent
    of order, reflects duplicate lines and supports partial aggregation, so no file has to be
    sorted or collected.
    """
    digests = data_lines(upload_lines).withColumn("digest", sha2("line_text", 256))
    chunks = (
        substring("digest", start, _DIGEST_CHUNK_LENGTH)
        for start in (1, _DIGEST_CHUNK_LENGTH + 1)
    )
    chunk_sums = (
        F.sum(conv(chunk, 16, 10).cast("bigint").cast("decimal(28,0)"))
        for chunk in chunks
    )
    fingerprints = digests.groupBy("upload_id").agg(
        count("*").alias("data_lines"), array(*chunk_sums).alias("fingerprint")
    )
    uploads = materialize(
        upload_metadata.join(fingerprints, "upload_id"), "upload-contents"
    )

    content_key = ["data_lines", "fingerprint"]
    first_uploads = uploads.groupBy(content_key).agg(
        min_by("upload_id", struct("received_at", "upload_id")).alias("first_upload_id")
    )
    return uploads.join(first_uploads, content_key).select(
        "upload_id",
        "data_lines",
        "first_upload_id",
        (col("first_upload_id") != col("upload_id")).alias("is_resend"),
    )
