"""Tests for quality counts (against reference definitions) and the cutoffs' risk guarantee."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pytest

from offblock import scratch
from offblock.llm import queries
from offblock.llm.quality_rules import (
    REPORTED_COUNTS,
    allowed_rejections,
    apply_rules,
    calibrate_cutoffs,
)
from tests.llm import support
from tests.llm.support import documents, make_text

LABEL_SCHEMA = "doc_id long, quality int"


def expected_base_counts(text: str | None) -> tuple:
    words = support.split_words(text)
    lines = [line for line in (text or "").split("\n") if support.split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_text_with_symbols(seed: int, interval: int) -> str:
    words = make_text(40, seed).split()
    return " ".join(
        f"{word}##" if n % interval == 0 else word for n, word in enumerate(words)
    )


@pytest.mark.parametrize("trials", [0, 1, 50, 400, 1500])
@pytest.mark.parametrize("risk", [Fraction(1, 50), Fraction(3, 10)])
def test_allowed_rejections_matches_exact_binomial_bound(trials, risk):
    pmf = (
        comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
        for k in range(trials // 3)
    )
    expected = sum(cdf <= 0.004 for cdf in accumulate(pmf)) - 1
    assert allowed_rejections(trials, float(risk), 0.004) == expected


def test_strictest_allowed_cutoff_rarely_exceeds_target_risk():
    # For uniformly distributed ratios, the true rejection rate at cutoff c is 1 - c.
    holdouts = np.sort(np.random.default_rng(0).random((4000, 500)))
    true_risks = 1 - holdouts[:, -1 - allowed_rejections(500, 0.05, 0.1)]
    assert 0.04 < (true_risks > 0.05).mean() <= 0.1


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_calibrates_cutoffs_per_stratum(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_limit)
    # Symbols on every third word indicate low quality in "en" but are normal in the null stratum.
    specs = [("en", 40, 1, 80), ("en", 3, 0, 20), (None, 3, 1, 80), (None, 1, 0, 20)]
    specs += [("rare", 40, 1, 5), ("rare", 1, 0, 2)]
    cases = [
        (lang, interval, label)
        for lang, interval, label, count in specs
        for _ in range(count)
    ]
    labels = [(n, label) for n, (_, _, label) in enumerate(cases)]
    edge_case_labels = [(0, 0), (1, 1), (2, None), (3, 7), (None, 1)]

    def make_corpus(seed: int):
        rows = [
            (n, make_text_with_symbols(seed + n, interval), lang)
            for n, (lang, interval, _) in enumerate(cases)
        ]
        return support.with_colliding_columns(documents(spark, rows + rows[:5]))

    cutoffs_df = calibrate_cutoffs(
        make_corpus(0),
        spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA),
        risk=0.1,
    )
    sizes = cutoffs_df.select("pooled", "stratum", "n_good").distinct().collect()
    assert set(map(tuple, sizes)) == {
        (False, "en", 79),
        (False, None, 80),
        (True, None, 164),
    }

    actual = apply_rules(make_corpus(1000), cutoffs_df).collect()
    assert {(row.doc_id, int(row.kept)) for row in actual} == set(labels)
    assert all(row.kept or "symbols" in row.failed_rules for row in actual)
    support.assert_colliding_columns_unchanged(actual)


def test_applies_only_base_rules_without_labels(spark):
    repeated_ngram = "a b c d e "
    boundary_text = (
        repeated_ngram + " ".join(map(str, range(40))) + " " + repeated_ngram
    )
    texts = [
        *support.EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text.replace(" 7 ", " "),
        "la " * 11,
    ]
    texts += [
        make_text(9, 1),
        make_text(10, 1),
        make_text_with_symbols(1, 1),
        make_text(100_000, 1),
        (None, None, None),
    ]
    df = documents(spark, texts)
    rows = apply_rules(
        df, calibrate_cutoffs(df, spark.createDataFrame([], LABEL_SCHEMA))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            *(row[name] for name in REPORTED_COUNTS),
            row.base_failed,
        ) == expected_base_counts(row.text)
        assert row.kept == (not row.base_failed)


def test_empty_input_returns_no_rows(spark):
    df = documents(spark, [])
    labels_df = spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    assert apply_rules(df, calibrate_cutoffs(df, labels_df)).collect() == []


def test_query_returns_exact_counts_and_keeps_high_quality_documents(
    spark, medium_dataset
):
    actual = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, medium_dataset).collect()
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in support.table_rows(medium_dataset, "documents")
    }
    assert {n: row[1:7] for n, row in actual.items()} == {
        n: expected_base_counts(texts[n]) for n in texts
    }
    labels = support.table_rows(medium_dataset, "labels")
    negatives_kept, positives_kept = (
        [actual[x["doc_id"]].kept for x in labels if x["quality"] == q] for q in (0, 1)
    )
    assert np.mean(positives_kept) > 0.95 and np.mean(negatives_kept) < 0.05
