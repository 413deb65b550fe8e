"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is assigned to a cell: the pair of centroids nearest to its two halves. A query probes
cells in order of distance until it has enough candidates, which are reranked by exact distance.
This search depth is calibrated against an exhaustive search to maintain recall at any index size.

Entries are ordered by cell and split into equal-sized shards, so a skewed cell spans many shards.
A query is routed only to the shards containing its probed cells. Each task buffers one shard at a
time and streams the queries against it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    forall,
    lit,
    row_number,
    xxhash64,
)

from offblock.llm import workers
from offblock.llm.codebooks import Codebooks
from offblock.llm.sampling import hash_sample
from offblock.llm.workers import Batches
from offblock.scratch import materialize, materialize_steps
from offblock.session import get_shuffle_partitions

ENTRIES_PER_CELL = 8
# Every task holds the cell size table, which has at most MAX_CENTROIDS ** 2 cells.
MAX_CENTROIDS = 1024
MIN_SHARD_ENTRIES = 2048
MAX_SHARD_BYTES = 32 << 20

_HITS = "query_id long, vec_id long, score double, cell long"
_VISITS = pa.schema(
    {
        "shard": pa.int64(),
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "cells": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class IndexLayout:
    """Cell and shard layout. ``bounds`` holds each cell's start offset, then the entry count."""

    codebooks: Codebooks
    dimension: int
    bounds: np.ndarray
    shard_entries: int

    def visits(
        self, vector: np.ndarray, depth: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return the nearest cells covering at least ``depth`` entries, grouped by shard."""
        probed_cells, num_candidates = [], 0
        for cell in self.codebooks.traverse(vector):
            if size := self.bounds.item(cell + 1) - self.bounds.item(cell):
                probed_cells.append(cell)
                if (num_candidates := num_candidates + size) >= depth:
                    break
        cells = np.sort(probed_cells).astype(np.int32)
        first_shards = self.bounds[cells] // self.shard_entries
        shard_counts = (
            (self.bounds[cells + 1] - 1) // self.shard_entries - first_shards + 1
        )
        shards = workers.concat_ranges(first_shards, shard_counts)
        starts = workers.run_starts(shards)
        return zip(shards[starts], np.split(cells.repeat(shard_counts), starts[1:]))

    def depths(self, vector: np.ndarray, cells: list[int]) -> list[int]:
        """Return the minimum depth at which a search for ``vector`` probes each of ``cells``."""
        distances = np.add.outer(*self.codebooks.half_distances(vector)).ravel()
        sizes = np.diff(self.bounds)
        return [
            sizes[distances <= distances[cell]].sum() - sizes[cell] + 1
            for cell in cells
        ]


@dataclass(frozen=True)
class MultiIndex:
    """Index ``entries`` (``vec_id``, ``embedding``, ``cell``) and ``layout`` (None if empty)."""

    entries: DataFrame
    layout: IndexLayout | None

    @property
    def size(self) -> int:
        return int(self.layout.bounds[-1]) if self.layout else 0


def build_index(
    vectors: DataFrame, max_sample: int = 30_000, seed: int = 0
) -> MultiIndex:
    """Index ``vec_id`` and ``embedding`` rows, fitting centroids on at most ``max_sample`` of them.

    Rows are dropped if the id is null, or if the vector is null, empty or all zeros, has a null or
    non-finite component, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Empty input produces an empty index.
    """
    valid_vectors = materialize_steps(
        vectors.sparkSession, "vectors", lambda: _clean_vectors(vectors)
    )
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("dimension")
    ).count()
    most_common = dimension_counts.orderBy(desc("count"), "dimension").first()
    if most_common is None:
        return MultiIndex(valid_vectors.withColumn("cell", lit(0)), None)
    dimension, count = most_common
    valid_vectors = valid_vectors.where(F.size("embedding") == dimension)

    sample = hash_sample(valid_vectors, count, max_sample, "vec_id", seed=seed)
    sample_matrix = _to_matrix(sample.toArrow()["embedding"].combine_chunks())
    num_centroids = min(isqrt(count // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    codebooks = Codebooks(sample_matrix, num_centroids, seed)

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(embeddings)))

    cell = workers.apply_arrow_udf(assign_cells, "long", col("embedding"))
    entries = materialize(valid_vectors.withColumn("cell", cell), "entries")
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(num_centroids**2, np.int64)
    sizes[cell_counts["cell"]] = cell_counts["count"]
    entries_per_partition = max(
        ceil(count / get_shuffle_partitions(vectors.sparkSession)), MIN_SHARD_ENTRIES
    )
    shard_entries = min(entries_per_partition, ceil(MAX_SHARD_BYTES / (8 * dimension)))
    bounds = np.append(0, np.cumsum(sizes))
    return MultiIndex(entries, IndexLayout(codebooks, dimension, bounds, shard_entries))


def depth_for_recall(
    index: MultiIndex, k: int, recall: float = 0.98, num_queries: int = 200
) -> int:
    """Return the minimum depth that reaches ``recall`` on ``num_queries`` sampled index vectors."""
    if index.size <= k + 1:
        return k + 1
    sample = hash_sample(index.entries, index.size, num_queries, "vec_id", seed=-1)
    spark = sample.sparkSession
    queries = materialize(sample, "trials")
    ground_truth = (
        materialize_steps(spark, "hits", lambda: _search(index, queries, k, index.size))
        .groupBy(col("query_id").alias("vec_id"))
        .agg(collect_list("cell").alias("cells"))
    )
    depths = [
        depth
        for query in queries.join(ground_truth, "vec_id").collect()
        for depth in index.layout.depths(np.array(query.embedding), query.cells)
    ]
    return int(np.quantile(depths, recall, method="higher"))


def search(
    index: MultiIndex, queries: DataFrame, k: int, depth: int | None = None
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours, or all entries if there are fewer.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in
    double precision. Ties are broken by smaller id, and the entry with the query's id is excluded.
    At least ``depth`` entries are reranked per query, in whole cells. The depth defaults to
    ``depth_for_recall``; pass ``index.size`` for an exact search. Queries need ``vec_id`` and
    ``embedding`` columns, and those that ``build_index`` would drop return no rows.
    """
    depth = depth_for_recall(index, k) if depth is None else depth
    return _search(index, _clean_vectors(queries), k, depth).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search(index: MultiIndex, queries: DataFrame, k: int, depth: int) -> DataFrame:
    spark = queries.sparkSession
    if index.layout is None:
        hits = spark.createDataFrame([], _HITS)
    else:
        # Set the partition count explicitly, since even small inputs can be compute-heavy here.
        num_partitions = min(
            ceil(index.size / MIN_SHARD_ENTRIES), get_shuffle_partitions(spark)
        )
        routed = _route_to_shards(
            index, queries.repartition(num_partitions, "vec_id"), max(depth, k + 1)
        )
        by_shard = routed.repartition(num_partitions, "shard")
        sorted_shards = by_shard.sortWithinPartitions("shard", "is_query", "cell")
        hits = workers.map_batches(
            sorted_shards, lambda batches: _rerank(batches, k), _HITS
        )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _route_to_shards(index: MultiIndex, queries: DataFrame, depth: int) -> DataFrame:
    """Assign each entry a ``shard``, and add a row per query and shard with ``cells`` to probe."""
    layout = queries.sparkSession.sparkContext.broadcast(index.layout)

    def assign_shards(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        start, end = (
            layout.value.bounds[cells.to_numpy() + offset] for offset in (0, 1)
        )
        return pa.array(
            (start + id_hashes.to_numpy() % (end - start)) // layout.value.shard_entries
        )

    def generate_probes(batches: Batches) -> Batches:
        for batch in batches:
            for vec_id, vector in zip(
                batch["vec_id"].to_pylist(), _to_matrix(batch["embedding"])
            ):
                probes = [
                    {
                        "shard": shard,
                        "vec_id": vec_id,
                        "embedding": vector,
                        "cells": cells,
                    }
                    for shard, cells in layout.value.visits(vector, depth)
                ]
                yield pa.RecordBatch.from_pylist(probes, _VISITS)

    shard = workers.apply_arrow_udf(
        assign_shards, "long", col("cell"), xxhash64("vec_id")
    )
    entries = index.entries.withColumns({"shard": shard, "is_query": lit(0)})
    queries = queries.where(F.size("embedding") == index.layout.dimension)
    probes = workers.map_batches(queries, generate_probes, _VISITS)
    return entries.unionByName(
        probes.withColumn("is_query", lit(1)), allowMissingColumns=True
    )


def _rerank(batches: Batches, k: int) -> Batches:
    """Yield each query's top ``k`` per shard. Entries must precede queries, sorted by cell."""
    entry_batches, current_shard = [], None
    for batch in batches:
        shard = batch["shard"].to_numpy()
        is_query = batch["is_query"].to_numpy()
        starts = workers.run_starts(shard, is_query)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            if shard[start] != current_shard:
                entry_batches, current_shard = [], shard[start]
            if not is_query[start]:
                entry_batches.append(batch[start:end])
            elif entry_batches:
                yield _nearest_in_shard(
                    pa.concat_batches(entry_batches), batch[start:end], k
                )


def _nearest_in_shard(
    entries: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    # Reuse one buffer, since allocating per query would cost more than computing the distances.
    buffer = np.empty_like(vectors)
    neighbour_rows, scores = [], []
    for query_id, query, probed_cells in zip(
        query_ids, _to_matrix(queries["embedding"]), queries["cells"]
    ):
        start, end = (
            cells.searchsorted(probed_cells.values, side) for side in ("left", "right")
        )
        rows = workers.concat_ranges(start, end - start)
        rows = rows[ids[rows] != query_id]
        diffs = vectors.take(rows, axis=0, out=buffer[: len(rows)], mode="clip")
        diffs -= query
        distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        kth_distance = (
            np.partition(distances, k - 1)[k - 1] if len(rows) > k else np.inf
        )
        candidates = np.flatnonzero(distances <= kth_distance)
        top_k = candidates[
            np.lexsort((ids[rows[candidates]], distances[candidates]))[:k]
        ]
        neighbour_rows.append(rows[top_k])
        scores.append(distances[top_k])
    rows = np.concatenate(neighbour_rows)
    return pa.record_batch(
        {
            "query_id": query_ids.repeat(list(map(len, neighbour_rows))),
            "vec_id": ids[rows],
            "score": np.concatenate(scores),
            "cell": cells[rows],
        }
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return (
        vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
