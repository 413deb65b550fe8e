"""Tests for SimHash, the Gray-order index and near-duplicate clustering against brute force."""

import random
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from offblock import scratch
from offblock.llm import gray_index, queries, simhash
from offblock.llm.gray_index import GrayIndex, gray_rank
from tests.llm import support
from tests.llm.support import documents, make_text


def reference_simhash(text: str | None) -> int:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = support.split_words(lowercased)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_close_pairs(fingerprints: dict, max_distance: int = 4) -> list[tuple]:
    """Return key pairs (a < b) whose fingerprints are within Hamming distance ``max_distance``.

    Fingerprints may be signed or unsigned.
    """
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints, most of which differ from an earlier one by one to six bits."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if len(fingerprints) % 20
            else rng.getrandbits(64)
        )
    return fingerprints


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_index_matches_brute_force_pairs_within_each_group(distance, monkeypatch):
    monkeypatch.setattr(gray_index, "SEARCH_PAIRS", 5000)
    fingerprints = np.array(
        generate_clustered_fingerprints(distance, 500) + [0], np.uint64
    )
    index = GrayIndex(fingerprints, (fingerprints % 2).astype(np.int64))
    by_position = dict(enumerate(index.fingerprints.tolist()))
    expected = [
        (a, b)
        for a, b in brute_force_close_pairs(by_position, distance)
        if by_position[a] % 2 == by_position[b] % 2
    ]
    positions = np.arange(len(fingerprints))
    assert sorted(zip(*index.links(positions, distance, roots=positions))) == expected
    assert dict(
        enumerate(index.components(distance))
    ) == reference_connected_components(by_position, expected)


@pytest.mark.parametrize("bucket_limit", [16_384, 25])
def test_edges_yield_same_connected_components_as_brute_force(
    spark, monkeypatch, bucket_limit
):
    monkeypatch.setattr(simhash, "MAX_BUCKET_FINGERPRINTS", bucket_limit)
    fingerprints = (
        np.array(generate_clustered_fingerprints(1, 600), np.uint64)
        .view(np.int64)
        .tolist()
    )
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    edges = simhash.fingerprint_edges(df, 4).distinct().collect()
    pairs = brute_force_close_pairs({fp: fp for fp in fingerprints})
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_simhash_matches_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *support.EDGE_CASE_TEXTS,
        "a b c",
        "A B c D",
        "a b c d e",
        "la " * 9,
        make_text(50_000, 1),
    ]
    for row in (
        documents(spark, texts).withColumn("found", simhash.simhash("text")).collect()
    ):
        assert row.found % 2**64 == reference_simhash(row.text)


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_keeps_one_row_per_near_duplicate_cluster(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_limit)
    text_a = make_text(2000, 1)
    text_b = make_text(50, 2)
    text_c = make_text(50, 3)
    rows = [
        (None, text_a),
        (7, text_a + " end"),
        (4, text_a),
        (4, text_a, "de"),
        (4, text_a),
        (4, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (9, None), (8, " ")]
    df = support.with_colliding_columns(documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(df)
    actual = deduped_df.collect()
    assert deduped_df.columns == df.columns and len(actual) == 4
    assert {row[:2] for row in actual} == {
        (4, text_a),
        (4, text_b),
        (None, text_c),
        (8, " "),
    }
    support.assert_colliding_columns_unchanged(actual)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dataset):
    rows = support.table_rows(medium_dataset, "documents")
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    cluster_ids = reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{fp:016x}", cluster_ids[doc_id])
        for doc_id, fp in fingerprints.items()
    ]
    assert sorted(queries.near_duplicates(spark, medium_dataset).collect()) == sorted(
        expected
    )
