"""Tests for suffix sorting and substring deduplication against brute force."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import anchors, queries, suffix_array, suffix_dedup
from offblock.llm.suffix_array import SuffixArray
from offblock.llm.suffix_dedup import remove_duplicate_substrings
from offblock.llm.workers import unpack_binary
from tests.llm import support
from tests.llm.support import documents, make_text


def brute_force_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Deduplicate substrings in input order and return each text's removed spans and kept bytes."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                is_removed[start : start + length] = b"\1" * length
            seen.add(window)
        groups = groupby(range(len(data)), is_removed.__getitem__)
        removed_runs = [list(run) for flag, run in groups if flag]
        kept_bytes = bytes(byte for byte, flag in zip(data, is_removed) if not flag)
        results.append(([(run[0], run[-1] + 1) for run in removed_runs], kept_bytes))
    return results


def assert_matches_brute_force(spark, texts: list[str | None], length: int) -> None:
    rows = sorted(
        remove_duplicate_substrings(
            documents(spark, texts).repartition(5), length
        ).collect()
    )
    actual = [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) for row in rows
    ]
    assert actual == brute_force_dedup(texts, length)


def assert_sorts_all_suffixes(data: bytes, max_length: int) -> None:
    suffixes = [data[start : start + max_length] for start in range(len(data) + 1)]
    lengths = np.array(list(map(len, suffixes)))
    result = SuffixArray(
        np.frombuffer(data, np.uint8), np.arange(len(suffixes)), lengths
    )
    assert result.order.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    ordered = sorted(suffixes)
    assert result.shared.tolist() == [
        len(commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 9, b"abab"])), st.integers(1, 40)
)
def test_suffix_sort_is_stable(fragments, max_length):
    assert_sorts_all_suffixes(b"".join(fragments), max_length)


def test_retries_sort_on_hash_collision(monkeypatch):
    bases = []
    original_prefix_hashes = suffix_array.PrefixHashes

    def force_collision_once(data, base):
        # With base 1, all permutations of the same bytes collide.
        bases.append(base if bases else 1)
        return original_prefix_hashes(data, bases[-1])

    monkeypatch.setattr(suffix_array, "PrefixHashes", force_collision_once)
    assert_sorts_all_suffixes(b"xxxxxxxxba.xxxxxxxxab.", 11)
    assert len(bases) == 2


def test_equal_windows_have_equal_anchors_across_chunks_and_texts(monkeypatch):
    monkeypatch.setattr(anchors, "CHUNK_WINDOWS", 37)
    texts = [make_text(60, 1), "", "short", "lead " + make_text(60, 1), "ab" * 50]
    data, offsets = unpack_binary(pa.array(texts))
    anchor_by_window, starts = {}, []
    for excerpts in anchors.AnchorScheme(30).excerpts(data, offsets):
        for _, excerpt_start, excerpt_end, anchor, key in zip(*excerpts):
            for start in range(excerpt_start, excerpt_end - 29):
                starts.append(start)
                offset_and_key = anchor - start, key
                assert (
                    anchor_by_window.setdefault(
                        data[start : start + 30].tobytes(), offset_and_key
                    )
                    == offset_and_key
                )
    assert starts == [
        i for low, high in zip(offsets, offsets[1:]) for i in range(low, high - 29)
    ]


def test_duplicate_must_reach_min_length_within_one_document(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[:99]})",
        passage[:50],
        passage[50:],
    ]
    rows = (
        remove_duplicate_substrings(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in rows] == [texts[0], "[]", *texts[2:]]
    assert rows[1].removed_spans[0].asDict() == {"start": 1, "end": 101}


@pytest.mark.parametrize("length", [3, 20, 100])
def test_handles_overlapping_and_partial_duplicates(spark, length):
    rng = random.Random(length)
    fragments = [make_text(rng.randint(1, 25), seed) for seed in range(8)] + [
        "ab" * 70,
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(60)]
    assert_matches_brute_force(spark, texts + support.EDGE_CASE_TEXTS, length)


def test_splits_skewed_anchor_groups_without_missing_duplicates(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP_EXCERPTS", 4)
    line = make_text(13, "line")
    texts = [
        f"{make_text(30, n % 17)} {line} {make_text(30, -(n % 5))}" for n in range(90)
    ]
    assert_matches_brute_force(spark, texts + [make_text(50, "copy")] * 45, 100)


def test_prunes_heavily_duplicated_rows_before_shuffling_excerpts(spark, monkeypatch):
    excerpt_counts = []
    original_materialize = suffix_dedup.materialize_measuring

    def materialize_spy(*args):
        ranges, excerpt_count = original_materialize(*args)
        excerpt_counts.append(excerpt_count)
        return ranges, excerpt_count

    monkeypatch.setattr(suffix_dedup, "materialize_measuring", materialize_spy)
    text = make_text(60, 1)
    deduped_df = remove_duplicate_substrings(
        documents(spark, [*[(7, text)] * 5000, (8, text)])
    )
    actual = Counter((row.doc_id, row.kept_text) for row in deduped_df.collect())
    assert actual == {(7, text): 5000, (8, ""): 1}
    assert max(excerpt_counts) < 500


def test_handles_very_long_texts(spark):
    long_text = make_text(60_000, "long")
    assert_matches_brute_force(
        spark, [long_text[150_000:], long_text + long_text[:5000], "a" * 100_000], 100
    )


def test_partial_utf8_characters_are_dropped_from_text_but_kept_in_bytes(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "ä" and "ö" their first.
    shared = "x".join(map(str, range(50)))
    deduped_df = remove_duplicate_substrings(
        documents(spark, [f"aé{shared}äb", f"cĩ{shared}öd"])
    )
    row = deduped_df.where("doc_id = 1").first()
    assert (bytes(row.kept_bytes), row.kept_text) == (b"c\xc4\xb6d", "cd")


def test_handles_null_ids_duplicate_ids_and_colliding_columns(spark):
    text, other = make_text(40, 1), make_text(40, 2)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (5, other),
        (-1, None),
        (9, other),
        (None, None),
    ]
    actual = remove_duplicate_substrings(
        support.with_colliding_columns(documents(spark, rows))
    ).collect()
    expected = [
        (None, ""),
        (5, text),
        (5, text),
        (5, other),
        (-1, None),
        (9, ""),
        (None, None),
    ]
    assert Counter((row.doc_id, row.kept_text) for row in actual) == Counter(expected)
    support.assert_colliding_columns_unchanged(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dataset):
    rows = sorted(
        support.table_rows(small_dataset, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, brute_force_dedup([row["text"] for row in rows], 100)
        )
        for size in [len(row["text"].encode())]
    ]
    assert sorted(queries.repeated_passages(spark, small_dataset).collect()) == expected
