"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import sys
from hashlib import sha256
from unicodedata import category

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import bpe, queries
from offblock.llm.perfect_hash import PerfectHashTable
from tests.llm import support
from tests.llm.support import documents, make_text
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@given(st.dictionaries(st.binary(max_size=4), st.integers(0, 9)), st.binary(max_size=4))
def test_perfect_hash_table_is_minimal_and_matches_dict(entries, lookup_key):
    table = PerfectHashTable(entries)
    assert len(table.keys) == max(len(entries), 1)
    assert {key: table.get(key) for key in entries} == entries
    assert table.get(lookup_key) == entries.get(lookup_key)


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("ab 's\n\t1é!"))
def test_encoding_matches_tiktoken(tokenizer, expected_ids, text):
    assert tokenizer.encode(text) == expected_ids(text)


def test_code_point_classification_matches_tiktoken(tokenizer, expected_ids):
    # The contraction is split off after a letter or number, but not after a symbol.
    words = [
        f"{char}'s"
        for char in map(chr, range(sys.maxunicode + 1))
        if category(char) != "Cs"
    ]
    texts = (" ".join(words[start : start + 16]) for start in range(0, len(words), 16))
    assert [
        text for text in texts if tokenizer.encode(text) != expected_ids(text)
    ] == []


def test_prefers_exact_token_match_even_if_unreachable_by_merges():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    tokenizer = bpe.Tokenizer(byte_ranks | {b"aa": 256, b"xyz": 257})
    ids = np.frombuffer(tokenizer.encode("xyz.xyzaaa"), "<u4").tolist()
    assert ids == [257, *b".xyz", 256, *b"a"]


def test_special_tokens_decode_but_are_never_encoded_from_text(tokenizer):
    extended = tokenizer.with_special_tokens(["<end>"])
    data, _ = extended.decode(np.array([tokenizer.size]))
    assert data.tobytes() == b"<end>" and extended.encode("<end>") == tokenizer.encode(
        "<end>"
    )


def test_rejects_incomplete_vocabulary_and_unknown_ids(tokenizer):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        tokenizer.decode(np.array([tokenizer.size]))


def test_round_trips_edge_case_long_and_duplicate_rows(spark, tokenizer, expected_ids):
    texts = [
        *support.EDGE_CASE_TEXTS,
        make_text(100_000, 1),
        "ab" * 10_000,
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = support.with_colliding_columns(documents(spark, texts))
    decoded_df = bpe.decode_ids(bpe.encode_texts(docs_df, tokenizer), tokenizer)
    rows = decoded_df.collect()
    assert len(rows) == len(texts) and "Exchange" not in get_physical_plan(decoded_df)
    for row in rows:
        assert (
            row.token_ids == expected_ids(row.text)
            and row.n_tokens == len(row.token_ids) // 4
        )
        assert row.decoded == (row.text or "").encode()
    support.assert_colliding_columns_unchanged(rows)


def test_round_trips_invalid_utf8(spark, tokenizer):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(x'61FF20C3' AS STRING) AS text")
    decoded_df = bpe.decode_ids(
        bpe.encode_texts(invalid_df, tokenizer), tokenizer
    ).select("decoded")
    assert decoded_df.first().decoded == b"a\xff \xc3"


def test_handles_empty_input(spark, tokenizer):
    assert bpe.decode_ids(
        bpe.encode_texts(documents(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_round_trip_query_matches_tiktoken(spark, medium_dataset, expected_ids):
    expected = [
        (
            row["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text_bytes).hexdigest(),
        )
        for row in support.table_rows(medium_dataset, "documents")
        for ids, text_bytes in [(expected_ids(row["text"]), row["text"].encode())]
    ]
    assert sorted(queries.token_round_trip(spark, medium_dataset).collect()) == sorted(
        expected
    )
