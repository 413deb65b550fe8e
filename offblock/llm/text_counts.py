"""Word, line and character counts used as text quality features."""

from collections import Counter
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit

from offblock import scratch
from offblock.llm.columns import utf8
from offblock.llm.sampling import hash_sample
from offblock.llm.workers import apply_arrow_udf

REPEAT_WINDOW_WORDS = 5

_SPACE = b" \t\n\v\f\r"
_NON_ASCII_STARTS = bytes(range(0xC0, 0x100))

# Characters are counted by their leading UTF-8 byte. All non-ASCII characters count as letters.
_CHAR_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, _SPACE) + _NON_ASCII_STARTS,
    "n_symbols": b"#*$%&|<>",
    "n_letters": ascii_letters.encode() + _NON_ASCII_STARTS,
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
_CHAR_CLASS_MATRIX = np.array(
    [[int(byte in chars) for byte in range(256)] for chars in _CHAR_CLASSES.values()]
)

COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHAR_CLASSES,
)


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNTS`` for the full text, all 0 if it is null or empty.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_top_word`` is the count of
    the most frequent word, ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.
    """

    def compute_batch_counts(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_compute_counts(text) for text in texts.to_pylist()], np.int64
        )
        return pa.StructArray.from_arrays(
            list(counts.reshape(-1, len(COUNTS)).T), COUNTS
        )

    return apply_arrow_udf(
        compute_batch_counts, ", ".join(f"{name} long" for name in COUNTS), utf8(text)
    )


def ratio(counts: Column, numerator: str, denominator: str) -> Column:
    """Return the ratio of two ``counts`` fields, or 0 for a text without words."""
    return counts[numerator] / greatest(counts[denominator], lit(1))


def labelled_counts(
    documents: DataFrame,
    labels: DataFrame,
    *extra_cols: Column,
    max_labels: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``is_good``, ``counts`` and ``extra_cols`` for labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null and invalid labels are
    ignored, documents with conflicting labels are excluded, and rows are deduplicated. All labels
    are used unless there are more than ``max_labels``, in which case they are sampled.

    Text is never shuffled: small label sets are broadcast, and large ones are joined to the counts.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("least"), F.max("quality").alias("most"))
        .where("least = most")
        .select("doc_id", (col("most") == 1).alias("is_good"))
    )
    valid_labels, n_labels = scratch.materialize_measuring(
        valid_labels, "labels", count("*")
    )
    if max_labels is not None and n_labels > max_labels:
        valid_labels = hash_sample(valid_labels, n_labels, max_labels, "doc_id")
        n_labels = max_labels

    def replace_text_with_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("counts", text_counts("text")).drop("text")

    texts = documents.select("doc_id", "text", *extra_cols)
    if n_labels <= scratch.MAX_BROADCAST_ROWS:
        return replace_text_with_counts(
            texts.join(broadcast(valid_labels), "doc_id")
        ).distinct()
    return replace_text_with_counts(texts).join(valid_labels, "doc_id").distinct()


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    frequencies = Counter(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(frequencies),
        max(frequencies.values(), default=0),
        _count_repeat_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *_CHAR_CLASS_MATRIX @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = zip(*(words[offset:] for offset in range(REPEAT_WINDOW_WORDS)))
    first_index_by_ngram: dict[tuple[bytes, ...], int] = {}
    first_indices = list(
        map(first_index_by_ngram.setdefault, ngrams, range(len(words)))
    )
    if len(first_index_by_ngram) == len(first_indices):
        return 0
    first_indices = np.array(first_indices)
    repeat_starts = np.flatnonzero(np.bincount(first_indices)[first_indices] > 1)
    return (
        REPEAT_WINDOW_WORDS
        + np.minimum(np.diff(repeat_starts), REPEAT_WINDOW_WORDS).sum()
    )
