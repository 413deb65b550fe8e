"""Skew-tolerant window functions over ordered groups that may be too large for one task.

A plain window sorts each group in a single task, and one placeholder tail number or one hub can
hold a third of all rows. ``Sequences`` detects skewed groups and splits them into consecutive
chunks. The window runs within each chunk, and a small broadcast table carries values across chunk
boundaries. Splitting only distributes the work: results match a plain window, which is used
directly when no group is skewed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from offblock.functions.arithmetic import deterministic_uniform
from offblock.scratch import materialize
from offblock.session import get_shuffle_partitions

CUTS_PER_PARTITION = 16
# The upper limit bounds the broadcasts below: that many split points, and twice as many chunks.
MIN_CUTS, MAX_CUTS = 128, 65_536
# Split a group if it would fill about half a shuffle partition and meets the minimum row count.
MIN_CUTS_PER_GROUP = CUTS_PER_PARTITION // 2
MIN_ROWS_TO_CUT = 5_000

_IS_CUT = "_is_cut"
_PIECE = "_piece"


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``key`` and sorted by ``order``. All steps share one shuffle of the rows."""

    _rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Group ``rows`` by a non-null ``key``. The ascending ``order`` must be unique per group.

        Detecting skew scans the key columns, and splitting skewed groups takes further scans, so
        ``rows`` should be materialized or cheap to recompute.
        """
        target_splits = CUTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        num_splits = min(max(target_splits, MIN_CUTS), MAX_CUTS)
        total, max_group_size = _estimate_group_sizes(rows, key, num_splits)
        if max_group_size < max(
            MIN_ROWS_TO_CUT, total * MIN_CUTS_PER_GROUP / num_splits
        ):
            return cls(rows, tuple(key), tuple(order), has_cuts=False)

        splits = materialize(
            _sample_split_points(rows, key, order, num_splits, total), "cut-points"
        )
        chunked = _with_chunk_index(
            rows.join(broadcast(splits), list(key), "left"), order, num_splits
        )
        return cls(chunked, tuple(key), tuple(order), has_cuts=True)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._rows.drop(_IS_CUT, _PIECE)

    def where(self, condition: Column) -> "Sequences":
        """Filter the rows. Subsequent window functions see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, name: str, value: Column) -> "Sequences":
        """Add the previous row's ``value`` (lag); null for a group's first row."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> "Sequences":
        """Add the next row's ``value`` (lead); null for a group's last row."""
        return self._with_neighbour(name, value, lead, min_by)

    def with_running_sum(self, name: str, value: Column) -> "Sequences":
        """Add the running sum of a non-null ``value``, including the current row."""
        return self._with_running(name, value, F.sum, _add_carry)

    def with_running_min(self, name: str, value: Column) -> "Sequences":
        """Add the running minimum of ``value``, including the current row and ignoring nulls."""
        return self._with_running(name, value, F.min, least)

    def with_running_max(self, name: str, value: Column) -> "Sequences":
        """Add the running maximum of ``value``, including the current row and ignoring nulls."""
        return self._with_running(name, value, F.max, greatest)

    def with_total(self, name: str, value: Column) -> "Sequences":
        """Add the sum of ``value`` over the whole group."""
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        within = F.sum(value).over(self._within_piece().rowsBetween(*full_frame))
        across = F.sum(F.sum(value)).over(
            self._across_pieces().rowsBetween(*full_frame)
        )
        return self._with(
            name, within, across, lambda chunk, group: coalesce(group, chunk)
        )

    def _with_running(
        self, name: str, value: Column, agg_fn: Callable, merge: Callable
    ) -> "Sequences":
        running = self._within_piece().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding = self._across_pieces().rowsBetween(Window.unboundedPreceding, -1)
        within = agg_fn(value).over(running)
        across = agg_fn(agg_fn(value)).over(preceding)
        return self._with(name, within, across, merge)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_fn: Callable
    ) -> "Sequences":
        # Wrap in a struct to distinguish a null value in the adjacent row from no adjacent row.
        within = offset_fn(struct(value.alias("value"))).over(self._within_piece())
        across = offset_fn(boundary_fn(value, struct(*self.order))).over(
            self._across_pieces()
        )
        return self._with(
            name,
            within,
            across,
            lambda row, carry: when(row.isNull(), carry).otherwise(row.value),
        )

    def _with(
        self,
        name: str,
        within: Column,
        across: Column,
        merge: Callable[[Column, Column], Column],
    ) -> "Sequences":
        """Merge a window over each chunk's rows with a window over the per-chunk aggregates."""
        rows = self._rows.withColumn("_within", within)
        carry = lit(None)
        if self.has_cuts:
            chunks = self._rows.where(_IS_CUT).groupBy(*self.key, _PIECE)
            carry_values = materialize(chunks.agg(across.alias("_carried")), "carries")
            rows = rows.join(broadcast(carry_values), [*self.key, _PIECE], "left")
            carry = col("_carried")
        merged = rows.withColumn(name, merge(col("_within"), carry))
        return replace(self, _rows=merged.drop("_within", "_carried"))

    def _within_piece(self) -> WindowSpec:
        chunk_cols = (_IS_CUT, _PIECE) if self.has_cuts else ()
        return Window.partitionBy(*self.key, *chunk_cols).orderBy(*self.order)

    def _across_pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(_PIECE)


def _add_carry(partial_sum: Column, carry: Column) -> Column:
    return partial_sum + coalesce(carry, lit(0))


def _estimate_group_sizes(
    rows: DataFrame, key: Sequence[str], num_buckets: int
) -> tuple[int, int]:
    """Return the total row count and an upper bound on group size, from hash bucket counts."""
    counts = rows.groupBy(pmod(xxhash64(*key), lit(num_buckets))).count()
    total, max_bucket_size = counts.agg(F.sum("count"), F.max("count")).first()
    return total or 0, max_bucket_size or 0


def _sample_split_points(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    num_splits: int,
    total: int,
) -> DataFrame:
    """Return the sorted split points for each skewed group.

    The ``num_splits`` points are sampled uniformly from all rows, so each group is split in
    proportion to its size, regardless of how its sort keys are distributed.
    """
    positions = rows.select(*key, struct(*order).alias("_position"))
    random_value = deterministic_uniform(*key, "_position")
    return (
        positions.where(random_value * total <= 2 * num_splits)
        .orderBy(random_value)
        .limit(num_splits)
        .groupBy(*key)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
        .where(size("_cuts") >= MIN_CUTS_PER_GROUP)
    )


def _with_chunk_index(
    rows: DataFrame, order: Sequence[str], max_splits: int
) -> DataFrame:
    """Add each row's chunk index by binary search over the split points, unrolled for codegen."""
    rows = rows.withColumns({_IS_CUT: col("_cuts").isNotNull(), _PIECE: lit(0)})
    chunk_index = col(_PIECE)
    for bit in reversed(range(max_splits.bit_length())):
        is_after_split = get("_cuts", chunk_index + (2**bit - 1)) < struct(*order)
        rows = rows.withColumn(
            _PIECE, chunk_index + when(is_after_split, 2**bit).otherwise(0)
        )
    return rows.drop("_cuts")
