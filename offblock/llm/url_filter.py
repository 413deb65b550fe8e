"""URL filtering with explicit allow and block rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path. It has one
weight per hash bucket, so its size is fixed and scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    exp,
    lit,
    regexp_extract_all,
    transform,
    unwrap_udt,
    when,
)

from offblock.llm.columns import unique_column_name, url_host, url_path
from offblock.llm.sampling import hash_sample
from offblock.llm.workers import apply_arrow_udf
from offblock.scratch import materialize_measuring

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 1 << 17


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        dotted_host = concat(lit("."), host)
        return dotted_host.endswith(f".{self.host.lower()}") & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Linear model of the log-odds of blocking: ``intercept`` plus a URL's n-gram ``weights``."""

    weights: np.ndarray
    intercept: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability of blocking, to rows with ``host`` and ``path``."""

        def sum_weights(buckets: pa.Array) -> pa.Array:
            weights = self.weights[buckets.flatten()]
            sums = np.bincount(buckets.value_parent_indices(), weights, len(buckets))
            return pa.array(sums, pa.float64())

        features_col = unique_column_name(urls, "features")
        buckets = unwrap_udt(col(features_col)).indices
        log_odds = self.intercept + apply_arrow_udf(sum_weights, "double", buckets)
        score = 1 / (1 + exp(-log_odds))
        return (
            _with_features(urls, features_col)
            .withColumn("block_score", score)
            .drop(features_col)
        )


def train_url_model(
    examples: DataFrame, max_examples: int = 20_000, penalty: float = 1e-3
) -> UrlModel:
    """Train the model on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Uses a hash-based sample of at most ``max_examples`` distinct examples, ignoring null labels. If
    only one class is present, every URL is scored as that class. With no examples, the score is 0.
    """
    label = col("blocked").cast("double").alias("label")
    parsed = examples.select(
        url_host("url").alias("host"), url_path("url").alias("path"), label
    )
    distinct = parsed.dropna().distinct()
    sample = hash_sample(distinct, distinct.count(), max_examples, *distinct.columns)
    sample, positive_rate = materialize_measuring(sample, "url-examples", avg("label"))
    if positive_rate in (None, 0, 1):
        return UrlModel(np.zeros(NUM_FEATURES), np.inf if positive_rate else -np.inf)
    estimator = LogisticRegression(regParam=penalty, standardization=False, tol=1e-4)
    model = estimator.fit(_with_features(sample, "features"))
    return UrlModel(model.coefficients.toArray(), model.intercept)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify ``url``, adding ``host``, ``path``, ``block_score``, ``rule`` and ``verdict``.

    The longest matching rule applies, and block rules take precedence in a tie. If none matches,
    ``rule`` is null and the URL is blocked when its score is at least ``threshold``. A null URL or
    one without ``://`` is scored with an empty host and path. Rows are classified independently,
    regardless of length or duplicates, and empty input produces empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A verdict must be {ALLOW!r} or {BLOCK!r}.")
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )

    def get_matching_rule_field(field: str, default: Column) -> Column:
        host, path = col("host"), col("path")
        matches = [
            when(rule.fits(host, path), getattr(rule, field)) for rule in ranked_rules
        ]
        return coalesce(*matches, default)

    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    output_columns = {
        "rule": get_matching_rule_field("name", lit(None).cast("string")),
        "verdict": get_matching_rule_field("verdict", model_verdict),
    }
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return model.score(parsed).withColumns(output_columns)


def _with_features(urls: DataFrame, output_col: str) -> DataFrame:
    def extract_ngrams(field: str, n: int) -> Column:
        padded = concat(lit("^"), field, lit("$"))
        matches = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"))
        return transform(matches, lambda ngram: concat(lit(field[0]), ngram))

    ngrams_col = unique_column_name(urls, "grams")
    ngrams = concat(
        *(extract_ngrams(field, n) for field in ("host", "path") for n in GRAM_SIZES)
    )
    hasher = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol=ngrams_col, outputCol=output_col
    )
    return hasher.transform(urls.withColumn(ngrams_col, ngrams)).drop(ngrams_col)
