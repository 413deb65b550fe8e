"""Parse and validate the lines of flight CSV files.

The format has no quoting: every comma is a delimiter, and quotes are literal. The first ten fields
map to the flight columns by position; extra fields are ignored. Text keeps its case and spaces.
Spark's CSV reader would interpret quotes, read empty strings as null and not report which field
was invalid, so raw lines are split here instead.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, size, split, trim, when

from offblock.functions.evaluation import with_pushdown_barrier
from offblock.functions.free_form import free_form_date, free_form_wall_clock
from offblock.functions.temporal import iso_date, iso_wall_clock
from offblock.functions.text import fit_varchar, is_empty, strip_line
from offblock.schemas import FLIGHT_COLUMNS, MAX_TEXT_LENGTHS, TIME_COLUMNS
from offblock.scratch import materialize_join_side

_ERROR_BY_TYPE = {"date": "bad_date", "timestamp_ntz": "bad_time", "string": "too_long"}


@dataclass(frozen=True)
class LineFormat:
    """Date and timestamp parsers for a CSV format, and whether empty timestamps are allowed."""

    read_date: Callable[[Column], Column] = iso_date
    read_time: Callable[[Column], Column] = iso_wall_clock
    empty_time_is_unknown: bool = False

    def value(self, column: str, field: Column) -> Column:
        """Parse a raw field as the given flight ``column``, returning null if it is invalid."""
        if column in MAX_TEXT_LENGTHS:
            return fit_varchar(field, MAX_TEXT_LENGTHS[column])
        parser = self.read_time if column in TIME_COLUMNS else self.read_date
        return parser(trim(field))


STRICT = LineFormat()
EMPTY_TIMES_ALLOWED = LineFormat(empty_time_is_unknown=True)
FREE_FORM = LineFormat(free_form_date, free_form_wall_clock)


def split_fields(line: Column) -> Column:
    """Split a line on commas, preserving trailing empty fields."""
    return split(line, ",", -1)


def find_headers(upload_lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` of each upload's first line, which is always treated as the header."""
    first_lines = upload_lines.groupBy("upload_id").agg(
        F.min("line_no").alias("line_no")
    )
    return materialize_join_side(first_lines, "headers")


def data_lines(upload_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Return the stripped upload lines, excluding headers and blank lines."""
    headers = find_headers(upload_lines) if headers is None else headers
    return (
        upload_lines.join(headers, ["upload_id", "line_no"], "left_anti")
        .withColumn("line_text", strip_line(col("line_text")))
        .where(col("line_text") != "")
    )


def parse_lines(lines: DataFrame, line_format: LineFormat = STRICT) -> DataFrame:
    """Parse each stripped ``line_text`` into the ten flight columns and flag validation errors.

    ``error`` is null for a valid line. Otherwise it is ``too_few_fields``, or it describes the
    first invalid field, whose 1-based position is in ``field_no``.
    """
    raw_fields = {
        name: get("fields", index) for index, name in enumerate(FLIGHT_COLUMNS)
    }
    parsed_fields = {
        name: line_format.value(name, field) for name, field in raw_fields.items()
    }
    split_df = lines.withColumn("fields", split_fields(col("line_text")))
    parsed_df = split_df.select("*", with_pushdown_barrier(**parsed_fields))

    error_positions = []
    for position, (name, field) in enumerate(raw_fields.items(), start=1):
        is_invalid = col(name).isNull()
        if name in TIME_COLUMNS and line_format.empty_time_is_unknown:
            is_invalid &= ~is_empty(field)
        error_positions.append(when(is_invalid, position))
    has_all_fields = size("fields") >= len(FLIGHT_COLUMNS)
    validated_df = parsed_df.withColumns(
        {
            "field_count": size("fields"),
            "field_no": when(has_all_fields, coalesce(*error_positions)),
        }
    )

    error_codes = lit(
        [_ERROR_BY_TYPE[data_type] for data_type in FLIGHT_COLUMNS.values()]
    )
    error = (
        when(~has_all_fields, "too_few_fields")
        .when(is_empty(get("fields", col("field_no") - 1)), "empty_value")
        .otherwise(get(error_codes, col("field_no") - 1))
    )
    return validated_df.withColumn("error", error).drop("fields")
