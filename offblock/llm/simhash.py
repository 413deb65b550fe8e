"""Group near-duplicate documents by their 64-bit SimHash fingerprints.

Two fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit sets.
Each distinct fingerprint is therefore assigned to d + 1 buckets, one per set, and oversized buckets
are split recursively on their remaining bits. This bounds bucket size without losing any matches.
Tasks search the buckets with a Gray-order index (see ``gray_index``) and emit a spanning forest
instead of all pairs. A connected components pass then merges the forests.
"""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from offblock.llm import workers
from offblock.llm.columns import document_key, unique_column_name, utf8
from offblock.llm.gray_index import GrayIndex
from offblock.llm.workers import Batches
from offblock.operators.graphs import connected_components
from offblock.scratch import (
    broadcast_if_small,
    materialize_join_side,
    materialize,
    materialize_measuring,
    materialize_steps,
)

BITS = 64
HASH_SEED = 42
MAX_BUCKET_FINGERPRINTS = 16_384
BLOCK_FINGERPRINTS = 65_536

_BUCKET = ["bits", "mask"]


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` consecutive words (all words,
    if there are fewer) is joined with spaces and hashed with XXH64. A bit is set if it is set in
    more than half of the hashes, so ties give 0. Null text and text with no words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_text(text: bytes) -> int:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(fingerprint_text, texts.to_pylist())), pa.int64())

    return workers.apply_arrow_udf(fingerprint_batch, "long", utf8(text))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``fingerprint`` and the duplicate group of each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and ``is_first`` flags that document.

    Null and empty texts have fingerprint 0 and are matched normally. A null ``doc_id`` sorts last,
    so ``component_id`` is null only if every id in the group is null. Different texts sharing an id
    are separate documents, identified and ordered by ``doc_key``. Duplicate rows get the same
    result. Empty input produces empty output.
    """
    if not 0 <= max_distance <= BITS // 8:
        raise ValueError(f"max_distance must be from 0 to {BITS // 8}.")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = documents.select(
        "doc_id", document_key().alias("doc_key"), fingerprint
    )
    return materialize_steps(
        documents.sparkSession,
        "groups",
        lambda: _assign_duplicate_groups(
            materialize(fingerprints, "fingerprints"), max_distance
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate by ``near_duplicate_groups``, keeping each group's smallest-id row unchanged."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    key_col = unique_column_name(documents, "identity")
    rank_col = unique_column_name(documents, "copy")
    canonical_keys = groups.where("is_first").select(
        struct("doc_key", "doc_id").alias(key_col)
    )
    # Duplicate rows may differ in other columns. Spark drops the extra rows before the shuffle.
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    return (
        documents.withColumn(
            rank_col, xxhash64(struct("*").dropFields("text").cast("string"))
        )
        .withColumn(key_col, struct(document_key().alias("doc_key"), "doc_id"))
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .join(canonical_keys.distinct(), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``source``-``target`` edges with the same connectivity as all near-duplicate pairs."""

    def build_spanning_forests(batches: Batches) -> Batches:
        for block in workers.rebatch(batches, BLOCK_FINGERPRINTS, _BUCKET):
            bucket_ids = workers.run_ids(*(block[name].to_numpy() for name in _BUCKET))
            index = GrayIndex(
                block["fingerprint"].to_numpy().view(np.uint64), bucket_ids
            )
            source = index.fingerprints.view(np.int64)
            roots = index.components(max_distance)
            component_min = source.copy()
            np.minimum.at(component_min, roots, source)
            edges = pa.record_batch({"source": source, "target": component_min[roots]})
            yield edges.filter(source != component_min[roots])

    members = _bounded_buckets(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    partitioned = members.repartition(*_BUCKET).sortWithinPartitions(*_BUCKET)
    return workers.map_batches(
        partitioned, build_spanning_forests, "source long, target long"
    )


def _assign_duplicate_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    components = connected_components(fingerprint_edges(fingerprints, max_distance), [])
    components = materialize_join_side(
        components.withColumnRenamed("node", "fingerprint"), "components"
    )
    members = fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "doc_key")
    canonical_docs = (
        members.groupBy("component")
        .agg(F.min(sort_key).alias("leader"), count("*").alias("size"))
        .where("size > 1")
    )
    canonical_key = coalesce("leader", sort_key)
    return members.join(
        materialize_join_side(canonical_docs, "leaders"), "component", "left"
    ).select(
        "doc_id",
        "doc_key",
        "fingerprint",
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == sort_key).alias("is_first"),
    )


def _bounded_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to size-bounded buckets, keyed by ``mask`` and masked ``bits``."""
    fingerprints = materialize(fingerprints, "distinct")
    members = _split_buckets(
        fingerprints.withColumn("mask", lit(0).cast("long")), [0], max_distance
    )
    finalized = members.limit(0)
    while True:
        sizes = members.groupBy(*_BUCKET).count()
        oversized, (num_oversized, masks) = materialize_measuring(
            sizes.where(col("count") > MAX_BUCKET_FINGERPRINTS),
            "crowded",
            struct(count("*"), collect_set("mask")),
        )
        if not num_oversized:
            return finalized.unionByName(members)
        oversized = broadcast_if_small(oversized, num_oversized)
        finalized = finalized.unionByName(members.join(oversized, _BUCKET, "left_anti"))
        overflow = materialize(
            members.join(oversized, _BUCKET, "left_semi"), "overflow"
        )
        members = _split_buckets(overflow, masks, max_distance)


def _split_buckets(
    members: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Split each mask's unused bits into ``max_distance`` + 1 sets and extend the mask by each."""

    def extend_mask(mask: int) -> Column:
        bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
        unused_bits = [value for value in bit_values if not mask & value]
        bit_sets = (
            unused_bits[offset :: max_distance + 1]
            for offset in range(max_distance + 1)
        )
        return array([lit(mask + sum(bits)).cast("long") for bits in bit_sets])

    child_masks = map_from_arrays(
        lit(masks).cast("array<long>"), array(*map(extend_mask, masks))
    )
    return members.select(
        "fingerprint", explode(child_masks[col("mask")]).alias("mask")
    ).withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
