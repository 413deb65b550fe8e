"""Parse JSON log lines with a fixed schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    sha2,
    unhex,
    when,
    xxhash64,
)

from offblock.functions.evaluation import with_pushdown_barrier

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_log(lines: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse ``line_text`` into the columns in ``schema_ddl`` and add an ``is_readable`` flag.

    A line is readable if it is exactly one complete JSON object; otherwise its fields are null.
    ``from_json`` ignores trailing text, so the line is parsed as the first element of an array.
    It is valid only if the second parsed element is a sentinel holding the line's hash, which
    the line itself cannot contain.
    """
    line_hash = xxhash64("line_text")
    wrapped_json = concat(
        lit("["), "line_text", lit(',{"_seal":"'), line_hash, lit('"}]')
    )
    parsed_array = from_json(
        wrapped_json, f"array<struct<{schema_ddl}, _seal string>>", _STRICT_JSON
    )
    has_sentinel = get("values", 1)["_seal"] == line_hash.cast("string")
    event = when(has_sentinel, get("values", 0).dropFields("_seal"))
    return (
        lines.withColumn("values", parsed_array)
        .select("line_text", with_pushdown_barrier(event=event))
        .select("line_text", isnotnull("event").alias("is_readable"), "event.*")
    )


def json_integer(field_name: str) -> Column:
    """Cast a ``variant`` field to bigint, or return null if it is not a JSON integer."""
    return when(
        schema_of_variant(field_name) == "BIGINT", col(field_name).try_cast("bigint")
    )


def distinct_lines(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate lines and select ``columns``, shuffling SHA-256 digests instead of line text."""
    digest = unhex(sha2("line_text", 256)).alias("digest")
    return events.select(*columns, digest).distinct().drop("digest")
