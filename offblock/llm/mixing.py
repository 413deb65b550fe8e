"""Mix sources to target weights using systematic sampling.

Each document gets an interval in its source's cumulative sum of expected copies, shifted by one
random offset per source, and is emitted once for every integer in that interval. Its copy count is
therefore its expected count rounded up or down. Because documents are ordered by size, a source
deviates from its target by less than its largest document. Only DataFrame functions are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from offblock.llm.columns import document_key, unique_column_name, word_count
from offblock.scratch import materialize_join_side, materialize, materialize_measuring

# Weights keyed by source name, or a sequence assigned round-robin in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Salt columns that spread documents with the same source and size across cells.
_SALT_DIGITS = ("salt_high", "salt_middle", "salt_low")
_SALT_BASE = 64
# Duplicate rows always get the same salt, so cells above this row count are split further.
MAX_CELL_ROWS = 100_000

# Exact decimal arithmetic prevents rounding errors from adding a copy, however large the source.
_RATE_TYPE = "decimal(17,12)"
_CELL = ("source", "size", *_SALT_DIGITS)


def mix(
    documents: DataFrame,
    weights: Weights,
    total: float = 1,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``documents`` by the copy count that ``plan_mix`` assigns it."""
    plan_col = unique_column_name(documents, "drawn")
    repeats = explode(array_repeat(lit(0), col(plan_col).copies))
    planned = _with_mix_plan(documents, plan_col, weights, total, max_epochs, seed)
    return planned.withColumn(plan_col, repeats).drop(plan_col)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    total: float = 1,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    A budget of ``total`` times the corpus word count is allocated to sources by weight. Each target
    is capped at ``max_epochs`` times the source size, and any excess is redistributed by weight.
    Adds ``size`` (document word count), ``source_size``, ``target`` (source word count in the mix)
    and ``copies``. The result is deterministic for given rows and ``seed`` under any partitioning.

    Null text has size 0, and a null ``source`` is treated as its own source. A source with no words
    or no weight gets target 0 and no copies. Duplicate rows and rows with a null or duplicate
    ``doc_id`` count as separate documents. Empty input produces an empty plan.
    """
    plan_col = unique_column_name(documents, "drawn")
    output_columns = {
        name: col(plan_col)[name]
        for name in ("size", "source_size", "target", "copies")
    }
    planned = _with_mix_plan(documents, plan_col, weights, total, max_epochs, seed)
    return planned.withColumns(output_columns).drop(plan_col)


def _with_mix_plan(
    documents: DataFrame,
    name: str,
    weights: Weights,
    total: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Add the mix plan to ``documents`` as a struct column called ``name``."""
    if total < 0 or not 0 <= max_epochs < 100_000:
        raise ValueError(
            "total must not be negative, and max_epochs must be from 0 to 99,999."
        )
    doc_hash = xxhash64(document_key(), lit(seed))
    salt = (
        pmod(F.hash(doc_hash, lit(digit)), _SALT_BASE).alias(digit)
        for digit in _SALT_DIGITS
    )
    # Wrap the source in a struct to make the join key null-safe.
    source = struct("source").alias("source")
    cell_col = unique_column_name(documents, "cell")
    hash_col = unique_column_name(documents, "turn")
    salted = documents.withColumns(
        {
            cell_col: struct(source, word_count("text").alias("size"), *salt),
            hash_col: doc_hash,
        }
    )
    cells, max_count = _count_cells(salted, cell_col)
    if max_count > MAX_CELL_ROWS:
        salted = _split_skewed_cells(salted, cells, cell_col, hash_col)
        cells, _ = _count_cells(salted, cell_col)
    key = salted.schema[cell_col].dataType.names
    source_size = F.sum(col("size") * col("count")).alias("source_size")
    targets = _allocate_source_targets(
        cells.groupBy("source.source").agg(source_size), weights, total, max_epochs
    )
    cells = _with_prefix_counts(
        cells, key, targets.withColumns({"source": source, "before": lit(0)})
    )

    cell = col(name)
    position = cell.before + row_number().over(
        Window.partitionBy(cell_col).orderBy(hash_col)
    )
    offset = pmod(xxhash64(cell.source, lit(seed)), lit(10**9)) / 10**9

    def cumulative_copies(num_documents: Column) -> Column:
        return floor(
            num_documents.cast("decimal(19,0)") * cell.rate + offset.cast(_RATE_TYPE)
        )

    copies = (cumulative_copies(position) - cumulative_copies(position - 1)).cast("int")
    return (
        salted.join(
            cells.select(struct(*key).alias(cell_col), struct("*").alias(name)),
            cell_col,
        )
        .withColumn(name, cell.withField("copies", copies))
        .drop(cell_col, hash_col)
    )


def _count_cells(salted: DataFrame, cell_col: str) -> tuple[DataFrame, int]:
    """Return the fields and row ``count`` of each cell in ``cell_col``, and the maximum count."""
    cells = salted.groupBy(cell_col).count().select(f"{cell_col}.*", "count")
    return materialize_measuring(cells, "cells", coalesce(F.max("count"), lit(0)))


def _split_skewed_cells(
    salted: DataFrame, cells: DataFrame, cell_col: str, hash_col: str
) -> DataFrame:
    """Split skewed cells by ``hash_col`` and input partition id.

    Sampling order is preserved because only duplicate rows are reordered. Rows are materialized
    with their partition id, so a retried task sees the same cell assignments that were counted.
    """

    def extend_cell_key(
        df: DataFrame, doc_hash: Column, partition_id: Column
    ) -> DataFrame:
        return df.withColumn(
            cell_col,
            col(cell_col).withField("luck", doc_hash).withField("part", partition_id),
        )

    skewed_cells = cells.where(col("count") > MAX_CELL_ROWS).select(
        struct(*_CELL).alias(cell_col)
    )
    skewed_cells = materialize_join_side(skewed_cells, "crowded")
    skewed_rows = extend_cell_key(
        salted.join(skewed_cells, cell_col, "left_semi"),
        col(hash_col),
        spark_partition_id(),
    )
    other_rows = extend_cell_key(
        salted.join(skewed_cells, cell_col, "left_anti"), lit(0).cast("long"), lit(0)
    )
    return other_rows.union(materialize(skewed_rows, "repeated"))


def _with_prefix_counts(
    counts: DataFrame, key: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Join each ``key`` to its source row and set ``before`` to the number of preceding documents.

    The prefix sum is hierarchical, with one level per key column. A window partition therefore holds
    only one source's distinct sizes or one salt digit's values, never all documents of a source.
    """
    *parent_key, order_col = key
    totals = counts.groupBy(*parent_key).agg(F.sum("count").alias("count"))
    parents = (
        sources
        if len(parent_key) == 1
        else _with_prefix_counts(totals, parent_key, sources)
    )
    local_offset = F.sum("count").over(
        Window.partitionBy(*parent_key).orderBy(order_col)
    ) - col("count")
    return (
        counts.join(parents, parent_key)
        .withColumn("before", col("before") + local_offset)
        .drop("count")
    )


def _allocate_source_targets(
    sources: DataFrame, weights: Weights, total: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, returning one row per source.

    Sources are ordered by how soon they reach their cap. Each gives a candidate level (words per
    unit of weight) by assuming all earlier sources are capped. The final level is the maximum.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    desc_window = Window.orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("source")
    )
    remaining = F.sum(size).over(global_window) * float(total) - (
        F.sum(cap).over(asc_window) - cap
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    rate = coalesce(try_divide("target", size), lit(0.0)).cast(_RATE_TYPE)
    return (
        sources.withColumn("weight", _source_weight(weights))
        .withColumn("level", try_divide(remaining, F.sum(weight).over(desc_window)))
        .withColumn("target", least(cap, level * weight))
        .select("source", "source_size", "target", rate.alias("rate"))
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    literals = [lit(float(value)) for value in values]
    if isinstance(weights, Mapping):
        matches = (col("source").eqNullSafe(name) for name in weights)
        return coalesce(*map(when, matches, literals), lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array(*literals)[source_index % len(values)]
