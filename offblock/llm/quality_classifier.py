"""Score text quality with an additive model made of interpretable lookup tables.

All features are derived from the text alone. Spark extracts features and scores documents without
a shuffle. The model is trained on a bounded sample of the labelled documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from offblock.llm.additive_model import AdditiveModel, fit_additive_model
from offblock.llm.columns import unique_column_name
from offblock.llm.text_counts import labelled_counts, ratio, text_counts
from offblock.llm.workers import apply_arrow_udf

# Every feature except the word count is a ratio of two text counts: (numerator, denominator).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "repeat_words": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "letters": ("n_letters", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "digits": ("n_digits", "word_chars"),
    "symbols": ("n_symbols", "word_chars"),
    "stops": ("n_stops", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
}
FEATURES = ("words", *_RATIOS)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Train the model on at most ``max_examples`` labelled documents, sampled by id hash.

    Model terms index into ``FEATURES``. See ``labelled_counts`` for invalid and duplicate labels.
    Unless both classes are present, every text gets the same score (0.5 if there are no labels).
    """
    sample = (
        labelled_counts(documents, labels, max_labels=max_examples)
        .groupBy("doc_id", "is_good")
        .agg(F.min(_build_features(col("counts"))).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = _to_matrix(sample["features"].combine_chunks())
    return fit_additive_model(feature_matrix, sample["is_good"].to_numpy())


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the full ``text`` is of good quality.

    Null text is scored as an empty string, with all features 0. Identical texts get identical
    scores regardless of other columns. Empty input produces empty output.
    """

    def predict_probabilities(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_matrix(features)))

    counts_col = unique_column_name(documents, "counts")
    return (
        documents.withColumn(counts_col, text_counts("text"))
        .withColumn(
            "score",
            apply_arrow_udf(
                predict_probabilities, "double", _build_features(col(counts_col))
            ),
        )
        .drop(counts_col)
    )


def _build_features(counts: Column) -> Column:
    ratios = (
        ratio(counts, numerator, denominator)
        for numerator, denominator in _RATIOS.values()
    )
    return array(counts.n_words.cast("double"), *ratios)


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
