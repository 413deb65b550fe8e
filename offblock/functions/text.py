"""String expressions for lines, codes and route labels."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    rtrim,
    substring,
    translate,
    trim,
    when,
)

ROUTE_SEPARATOR = "-"

# ASCII 0x00-0x20: control characters and the space.
_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def strip_line(line: Column) -> Column:
    """Trim spaces, tabs, carriage returns and other control characters from both ends."""
    return btrim(line, lit(_TRIM_CHARS))


def is_empty(text: Column) -> Column:
    """Return whether a string is empty or contains only spaces."""
    return trim(text) == ""


def fit_varchar(text: Column, max_length: int) -> Column:
    """Truncate trailing spaces beyond ``max_length``; null if the value is still too long."""
    return when(length(rtrim(text)) <= max_length, substring(text, 1, max_length))


def plain_code(code: Column) -> Column:
    """Normalize a code by trimming spaces and quotes and uppercasing ASCII letters."""
    return translate(btrim(code, lit(' "')), ascii_lowercase, ascii_uppercase)


def route_label() -> Column:
    """Build the origin-destination route label, such as ``AMS-BCN``."""
    return concat("origin", lit(ROUTE_SEPARATOR), "destination")
