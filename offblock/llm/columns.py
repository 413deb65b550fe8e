"""Column expressions shared by the text operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract,
    translate,
    xxhash64,
)

# Words are delimited by ASCII whitespace, as in Python's ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str) -> Column:
    """Cast ``text`` to UTF-8 bytes, treating null as an empty string."""
    return or_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(or_empty(text), lit(WORD)).cast("long")


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with null or duplicate IDs."""
    return xxhash64("doc_id", or_empty("text"))


def url_host(url: Column | str) -> Column:
    """Extract the URL host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(or_empty(url), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query and fragment. Empty if the URL has no ``://``."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
