"""Tests for each corpus pipeline stage on typical, edge-case and empty input."""

from collections import Counter

import numpy as np

import corpus_pipeline
from offblock.scratch import materialize
from tests.llm import support
from tests.llm.support import documents, make_text


def collect_stage_results(spark, docs_df, data_dir: str) -> list[list]:
    input_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results.append(docs_df.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, tokenizer, tmp_path):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    long_text = make_text(3000, "long")
    passage = make_text(60, "passage")
    rows = [
        (1, long_text),
        (2, long_text + " again"),
        (3, f"{make_text(40, 3)}. {passage}", None, None, None),
        (4, f"{make_text(40, 4)}! {passage}"),
        (5, "la " * 50),
        (6, None),
        *[(None, make_text(30, 7), "de", "books")] * 2,
    ]
    df = support.with_colliding_columns(documents(spark, rows))

    filtered, deduped, substring_deduped, mixed, encoded = collect_stage_results(
        spark, df, str(tmp_path)
    )

    assert Counter(row.doc_id for row in filtered) == {1: 1, 2: 1, 3: 1, 4: 1, None: 2}
    assert Counter(row.doc_id for row in deduped) == {1: 1, 3: 1, 4: 1, None: 1}
    texts = {
        1: long_text,
        3: rows[2][1],
        4: f"{make_text(40, 4)}!",
        None: make_text(30, 7),
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in substring_deduped} == {
        doc_id: (text, len(text)) for doc_id, text in texts.items()
    }
    copies = Counter(row.doc_id for row in mixed)
    assert copies[3] == copies[None] == 3 and copies == Counter(
        row.doc_id for row in encoded
    )
    support.assert_colliding_columns_unchanged(mixed)
    for row in encoded:
        decoded, _ = tokenizer.decode(np.frombuffer(row.token_ids, "<u4"))
        assert row.round_trips and decoded.tobytes().decode() == texts[row.doc_id]


def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_dataset):
    df = documents(spark, [*support.EDGE_CASE_TEXTS, *[(None,) * 5] * 2])
    results = [
        stage(spark, df, small_dataset).collect() for _, stage in corpus_pipeline.STAGES
    ]
    assert list(map(len, results)) == [0, 7, 11, 9, 11]


def test_empty_input_returns_no_rows(spark, small_dataset):
    assert collect_stage_results(spark, documents(spark, []), small_dataset) == [[]] * 5


def test_pipeline_removes_duplicates_and_documents_labelled_low_quality(
    spark, medium_dataset
):
    rows = corpus_pipeline.run(spark, medium_dataset).collect()
    output_ids = {row.doc_id for row in rows}
    texts = {
        row["doc_id"]: row["text"]
        for row in support.table_rows(medium_dataset, "documents")
    }
    low_quality_ids = {
        x["doc_id"]
        for x in support.table_rows(medium_dataset, "labels")
        if not x["quality"]
    }
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > len(texts) / 3
    )
    assert not output_ids & low_quality_ids and all(row.round_trips for row in rows)
