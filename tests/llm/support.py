"""Helpers for building small text tables. All content is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00\x00 nul \x00",
    "no break spaces\x85\x1c here",
    "ÉCOLE Straße İstanbul 東京 🙂🙂 é",
    "line\n\nline\n \nline\r\nline",
    "it's <|endoftext|> 12345 they'll  \n\n  #*$%&|<>",
]

# Names of the operators' intermediate and output columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "_cell _content _copy _counts _cutoffs _drawn _features _found _grams _identity _template "
    "bytes count counts doc_key features key label prediction quality row salt stratum a.b"
).split()


def make_text(num_words: int, seed: object) -> str:
    """Generate text from random pseudo-words, with no long repeated passages."""
    rng = random.Random(str(seed))
    syllables = "ba ce di fo gu ha je ki lo mu na pé qi ro ßu ta".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts (auto-numbered) or tuples of the leading columns."""
    partial_rows = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    full_rows = [
        (*row, *(None, None, "en", "web", len(row[1] or ""))[len(row) :])
        for row in partial_rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("untouched") for name in COLLIDING_COLUMNS})


def assert_colliding_columns_unchanged(rows: list) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"untouched"}


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
