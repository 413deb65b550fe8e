"""Tests for the additive model on known functions and the classifier's held-out accuracy."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offblock.llm import queries
from offblock.llm.additive_model import fit_additive_model
from offblock.llm.quality_classifier import score_quality, train_quality_model
from offblock.llm.sampling import hash_sample
from tests.llm import support
from tests.llm.support import documents, make_text

LABEL_SCHEMA = "doc_id long, quality int"


def held_out_accuracy(label_fn, **fit_kwargs):
    x_train, x_test = np.random.default_rng(0).random((2, 3000, 4))
    model = fit_additive_model(x_train, label_fn(x_train), **fit_kwargs)
    return ((model.probabilities(x_test) > 0.5) == label_fn(x_test)).mean(), model


def test_main_effect_learns_nonlinear_function():
    accuracy, _ = held_out_accuracy(
        lambda features: abs(features[:, 2] - 0.5) < 0.2, pairs=0
    )
    assert accuracy > 0.99


def test_learning_xor_requires_pairwise_interaction():
    def xor(features):
        return (features[:, 1] > 0.5) != (features[:, 3] > 0.5)

    accuracy, model = held_out_accuracy(xor, pairs=1)
    assert accuracy > 0.95 and model.terms[-1].features == (1, 3)
    assert held_out_accuracy(xor, pairs=0)[0] < 0.6


def test_constant_features_predict_class_prior():
    model = fit_additive_model(np.zeros((100, 3)), np.arange(100) < 75)
    assert model.probabilities(np.ones((1, 3))) == pytest.approx(0.75, abs=0.01)


def test_score_depends_only_on_text_for_edge_case_long_and_duplicate_rows(spark):
    texts = [make_text(50, n).upper() if n % 2 else make_text(50, n) for n in range(40)]
    rows = [
        *texts,
        *support.EDGE_CASE_TEXTS,
        make_text(100_000, 0),
        (None, texts[0], None, None),
    ]
    df = support.with_colliding_columns(documents(spark, rows))
    labels_df = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(30)] + [(None, None)], LABEL_SCHEMA
    )
    actual = score_quality(
        df, train_quality_model(df, labels_df, max_examples=25)
    ).collect()
    scores = {(row.text or "", row.score) for row in actual}
    assert len(actual) == len(rows) and len(scores) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[text] > 0.5 for text in texts[30:]] == [True, False] * 5
    support.assert_colliding_columns_unchanged(actual)


@pytest.mark.parametrize(
    ("texts", "labels", "scores"),
    [
        ([], [(0, 1)], []),
        (["a"], [], [0.5]),
        (["a", "b"], [(0, 1), (1, 1)], [0.75, 0.75]),
    ],
)
def test_handles_empty_input_and_missing_or_single_class_labels(
    spark, texts, labels, scores
):
    df = documents(spark, texts)
    model = train_quality_model(df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.score for row in score_quality(df, model).collect()] == pytest.approx(
        scores
    )


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, medium_dataset, tmp_path
):
    labels = support.table_rows(medium_dataset, "labels")
    test_labels = {
        x["doc_id"]: x["quality"] for x in labels if crc32(b"%d" % x["doc_id"]) % 4 == 2
    }
    predictions = sorted(queries.quality_scores(spark, medium_dataset).collect())
    test_rows = [row for row in predictions if row.doc_id in test_labels]
    assert all(row.held_out for row in test_rows)
    assert (
        np.mean([row.predicted == test_labels[row.doc_id] for row in test_rows]) > 0.97
    )

    flipped = [
        x | {"quality": x["quality"] ^ (x["doc_id"] in test_labels)} for x in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dataset}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == predictions


def test_hash_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    samples = [
        hash_sample(spark.range(0, 5000, 1, n), 5000, 40, "id").collect()
        for n in (1, 7)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]
