"""Exact substring deduplication using a distributed sparse suffix array.

Identical byte windows have identical anchors (see ``anchors``), so only suffixes at anchors are
sorted, and only those with the same anchor need to be co-located in a task:

1. Count anchors across the corpus. An anchor that occurs once cannot be part of a duplicate.
2. Suffix-sort the excerpts around the remaining anchors, forwards and backwards from the anchor.
   Two windows are equal exactly when their common prefixes are long enough in both directions.
   This runs once map-side, to reduce duplicates early, and again after a shuffle by anchor.
3. Salt frequent anchors across several groups to limit skew. The remaining windows are then
   shuffled by their full content, which separates those that only share an anchor.

Hashes are only used for partitioning and sorting; every match is verified against the raw bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    rand,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from offblock.llm import workers
from offblock.llm.anchors import AnchorScheme
from offblock.llm.columns import document_key, unique_column_name, utf8
from offblock.llm.suffix_array import SuffixArray
from offblock.llm.workers import Batches
from offblock.scratch import materialize, materialize_measuring, materialize_steps

# Approximate maximum number of excerpts per group, and the number a task sorts at a time.
GROUP_EXCERPTS = 4096
BLOCK_EXCERPTS = 8192

# Schema of a document byte range. Null ``bytes`` marks a confirmed duplicate. Any other row is a
# pending excerpt, with its anchor at offset ``lead`` and ``key`` salted across ``parts`` groups.
_RANGES = "doc_id long, doc_key long, start int, end int, key long, parts long, lead int, bytes binary"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 100
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs earlier.

    Texts are compared as UTF-8 bytes. "Earlier" means a smaller ``doc_id`` or a lower offset in the
    same text. Substrings may overlap, never span documents and are matched against the original
    input. Adds these columns:

    - ``removed_spans``: maximal removed spans, as byte offsets ``start`` and ``end`` (exclusive);
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining bytes as text, excluding partially removed characters.

    Null text is treated as empty, and its ``kept_text`` stays null. A null ``doc_id`` sorts last.
    Rows with the same ID and text count as one document and get the same result; different texts
    with the same ID are ordered by hash. Texts of any length and empty inputs are supported.
    """
    spark = documents.sparkSession
    scheme = AnchorScheme(min_bytes)
    texts = documents.select(
        col("doc_id").cast("long"),
        document_key().alias("doc_key"),
        utf8("text").alias("bytes"),
    )
    duplicates = materialize_steps(
        spark, "repeats", lambda: _repeated_runs(texts, scheme)
    )

    spans_col = unique_column_name(documents, "found")
    data_col = unique_column_name(documents, "content")
    spans, data = col(spans_col), col(data_col)
    join_condition = (spans.doc_key == document_key()) & spans.doc_id.eqNullSafe(
        col("doc_id")
    )
    starts, ends = (coalesce(spans[name], array()) for name in ("starts", "ends"))
    kept_starts = array_prepend(ends, 0)
    kept_ends = array_append(starts, F.length(data))
    kept_text = _concat_slices(
        data,
        transform(kept_starts, lambda offset: _character_boundary(data, offset, 1)),
        transform(kept_ends, lambda offset: _character_boundary(data, offset, -1)),
    )
    output_columns = {
        "removed_spans": arrays_zip(starts.alias("start"), ends.alias("end")),
        "kept_bytes": _concat_slices(data, kept_starts, kept_ends).cast("binary"),
        "kept_text": when(spans.isNull(), col("text")).otherwise(kept_text),
    }
    return (
        documents.join(
            duplicates.select(struct("*").alias(spans_col)), join_condition, "left"
        )
        .withColumn(data_col, utf8("text"))
        .withColumns(output_columns)
        .drop(spans_col, data_col)
    )


def _concat_slices(data: Column, starts: Column, ends: Column) -> Column:
    def extract_slice(start: Column, end: Column) -> Column:
        return substring(data, start + 1, greatest(end - start, lit(0))).cast("string")

    return array_join(zip_with(starts, ends, extract_slice), "")


def _character_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Align ``offset`` to the nearest UTF-8 character boundary in ``direction``."""

    def boundary_or_null(pos: Column) -> Column:
        return when(
            ~substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf")), pos
        )

    candidates = (boundary_or_null(offset + step * direction) for step in range(3))
    return coalesce(*candidates, offset + 3 * direction)


def _repeated_runs(texts: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Return the ``starts`` and ``ends`` of maximal duplicate spans in each affected document."""

    def find_map_side_duplicates(batches: Batches) -> Batches:
        for block in workers.rebatch(
            _extract_excerpts(batches, scheme), BLOCK_EXCERPTS
        ):
            yield from _find_block_duplicates(block, scheme, is_grouped=False)

    def find_group_duplicates(batches: Batches) -> Batches:
        for block in workers.rebatch(batches, BLOCK_EXCERPTS, ["key", "part"]):
            yield from _find_block_duplicates(
                block.drop_columns("part"), scheme, is_grouped=True
            )

    def salt_and_save(ranges: DataFrame) -> tuple[DataFrame, int]:
        # Materialize the random salt before any shuffle uses it. It does not affect the result.
        salted = ranges.withColumn("part", floor(rand(0) * col("parts")))
        return materialize_measuring(salted, "ranges", count("bytes"))

    shared = materialize_steps(
        texts.sparkSession, "shared", lambda: _shared_anchors(texts, scheme)
    )
    joined = texts.join(shared, "doc_key")
    ranges, pending = salt_and_save(
        workers.map_batches(joined, find_map_side_duplicates, _RANGES)
    )
    duplicates = ranges.where("bytes IS NULL")
    excerpts = ranges.where("bytes IS NOT NULL")
    while pending:
        grouped = excerpts.repartition("key", "part").sortWithinPartitions(
            "key", "part"
        )
        ranges, pending = salt_and_save(
            workers.map_batches(grouped, find_group_duplicates, _RANGES)
        )
        duplicates = duplicates.union(ranges.where("bytes IS NULL"))
        excerpts = _explode_windows(ranges.where("bytes IS NOT NULL"), scheme.length)
    return _merge_ranges(duplicates)


def _shared_anchors(texts: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Collect the non-unique ``anchors`` per ``doc_key``, as ``key`` and ``parts`` structs."""

    def extract_anchors(batches: Batches) -> Batches:
        for batch in batches:
            for excerpts in scheme.excerpts(*workers.unpack_binary(batch["bytes"])):
                doc_keys = batch["doc_key"].take(excerpts.row)
                yield pa.record_batch({"key": excerpts.key, "doc_key": doc_keys})

    extracted = workers.map_batches(texts, extract_anchors, "key long, doc_key long")
    anchors = materialize(extracted, "anchors")
    num_salts = ceil(col("count") / GROUP_EXCERPTS).alias("parts")
    shared_keys = (
        anchors.groupBy("key").count().where("count > 1").select("key", num_salts)
    )
    # Materializing both sides lets adaptive query execution split skewed join partitions.
    return (
        anchors.join(materialize(shared_keys, "keys"), "key")
        .groupBy("doc_key")
        .agg(collect_set(struct("key", "parts")).alias("anchors"))
    )


def _extract_excerpts(
    batches: Batches, scheme: AnchorScheme
) -> Iterator[pa.RecordBatch]:
    """Yield the excerpts around the anchors listed in each text's ``anchors`` column."""
    for batch in batches:
        shared_anchors = batch["anchors"].flatten().sort(by="key")
        keys = shared_anchors.field("key").to_numpy()
        data, offsets = workers.unpack_binary(batch["bytes"])
        for excerpts in scheme.excerpts(data, offsets):
            key_index = keys.searchsorted(excerpts.key) % len(keys)
            is_shared = keys[key_index] == excerpts.key
            row, start, end, anchor, key = (values[is_shared] for values in excerpts)
            content = data[workers.concat_ranges(start, end - start)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "doc_key": batch["doc_key"].take(row),
                    "start": (start - offsets[row]).astype(np.int32),
                    "end": (end - offsets[row]).astype(np.int32),
                    "key": key,
                    "parts": shared_anchors.field("parts").take(key_index[is_shared]),
                    "lead": (anchor - start).astype(np.int32),
                    "bytes": workers.pack_binary(
                        content, np.append(0, np.cumsum(end - start))
                    ),
                }
            )


def _find_block_duplicates(
    block: pa.RecordBatch, scheme: AnchorScheme, is_grouped: bool
) -> Batches:
    """Yield the duplicate ranges within a block, then the excerpts that need another pass."""
    block = _deduplicate_excerpts(block)
    doc_index = workers.run_ids(
        block["doc_id"].fill_null(0).to_numpy(), block["doc_key"].to_numpy()
    )
    # Pack the document index into the high bits and the byte offset into the low 32 bits.
    position = (doc_index << 32) + block["start"].to_numpy()
    is_duplicate = _repeated_windows(block, position, scheme)

    excerpt, window = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    bounds = position[excerpt] + window
    starts, ends = np.sort(bounds[::2]), np.sort(bounds[1::2]) + scheme.length - 1
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = np.append(starts[:1], starts[gaps + 1]), np.append(
        ends[gaps], ends[-1:]
    )
    range_docs = block.select(["doc_id", "doc_key"]).take(
        doc_index.searchsorted(starts >> 32)
    )
    range_cols = [*range_docs.columns, starts.astype(np.int32), ends.astype(np.int32)]
    null_cols = [
        pa.nulls(len(starts), dtype) for dtype in block.schema.types[len(range_cols) :]
    ]
    yield pa.record_batch(range_cols + null_cols, names=block.schema.names)

    num_windows = (
        block["end"].to_numpy() - block["start"].to_numpy() - scheme.length + 1
    )
    is_fully_compared = is_grouped & (block["parts"].to_numpy() == 1)
    pending = block.filter(
        (is_duplicate.sum(axis=1) < num_windows) & ~is_fully_compared
    )
    yield pa.record_batch(pending.columns, names=block.schema.names)


def _deduplicate_excerpts(block: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate excerpts. Those from duplicate rows tie for earliest, so sorting keeps all."""
    key_cols = ("doc_id", "doc_key", "start", "end")
    order = pc.sort_indices(
        block, [(name, "ascending") for name in key_cols]
    ).to_numpy()
    starts = workers.run_starts(
        *(block[name].fill_null(0).to_numpy()[order] for name in key_cols)
    )
    return block.take(order[starts])


def _repeated_windows(
    block: pa.RecordBatch, position: np.ndarray, scheme: AnchorScheme
) -> np.ndarray:
    """Return an excerpt-by-window mask of windows that occur at a lower position in the block."""
    data, offsets = workers.unpack_binary(block["bytes"])
    lead = block["lead"].to_numpy().astype(np.int64)
    size = np.diff(offsets)
    anchor = offsets[:-1] + lead
    rank = position + lead
    after = SuffixArray(data, anchor, size - lead)
    before = SuffixArray(data[::-1], len(data) - anchor, lead)

    def has_earlier_match(
        rows: np.ndarray, bytes_before: int | None, bytes_after: int | None
    ):
        pairs = (
            before.classes(bytes_before)[rows] * len(block)
            + after.classes(bytes_after)[rows]
        )
        _, class_ids = np.unique(pairs, return_inverse=True)
        min_rank = np.full(len(rows), rank.max())
        np.minimum.at(min_rank, class_ids, rank[rows])
        return rank[rows] > min_rank[class_ids]

    last_window = size - scheme.length
    is_exact_copy = has_earlier_match(np.arange(len(block)), None, None)
    is_duplicate = is_exact_copy[:, None] & (
        np.arange(scheme.reach) <= last_window[:, None]
    )

    # Different excerpts with the same anchor may still have some matching windows.
    originals = np.flatnonzero(~is_exact_copy)
    anchor_class = after.classes(scheme.anchor_bytes)[originals]
    candidates = originals[np.bincount(anchor_class)[anchor_class] > 1]
    for offset in range(scheme.reach if len(candidates) else 0):
        window = lead[candidates] - offset
        in_bounds = (window >= 0) & (window <= last_window[candidates])
        rows = candidates[in_bounds]
        is_duplicate[rows, window[in_bounds]] = has_earlier_match(
            rows, offset, scheme.length - offset
        )
    return is_duplicate


def _explode_windows(excerpts: DataFrame, length: int) -> DataFrame:
    """Explode excerpts into content-keyed windows, using fewer salts as fewer duplicates remain."""
    shift = col("shift")
    window = substring("bytes", shift + 1, length)
    shifts = explode(sequence(lit(0), F.length("bytes") - length))
    return excerpts.withColumn("shift", shifts).select(
        "doc_id",
        "doc_key",
        (col("start") + shift).alias("start"),
        (col("start") + shift + length).alias("end"),
        xxhash64(window).alias("key"),
        ceil(col("parts") / GROUP_EXCERPTS).alias("parts"),
        (col("lead") - shift).alias("lead"),
        window.alias("bytes"),
        floor(col("part") / GROUP_EXCERPTS).alias("part"),
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's ranges by sorting starts and ends separately and splitting at gaps."""
    starts, ends = col("start"), col("end")

    def is_gap_after(index: Column) -> Column:
        return coalesce(get(starts, index + 1) > get(ends, index), lit(True))

    return (
        ranges.groupBy("doc_id", "doc_key")
        .agg(collect_set(struct("start", "end")).alias("ranges"))
        .withColumns(
            {bound: sort_array(f"ranges.{bound}") for bound in ("start", "end")}
        )
        .select(
            "doc_id",
            "doc_key",
            F.filter(starts, lambda _, index: is_gap_after(index - 1)).alias("starts"),
            F.filter(ends, lambda _, index: is_gap_after(index)).alias("ends"),
        )
    )
