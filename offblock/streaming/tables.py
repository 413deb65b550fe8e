"""Incremental table updates whose cost scales with the micro-batch rather than the history.

Each batch looks up only its own keys and appends only changed rows. The table itself is the
stream's state, so corrections of any age are applied without keeping all history in a state store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    collect_set,
    count_if,
    lit,
    struct,
)

from offblock.operators.facts import get_latest_records
from offblock.operators.key_filter import KeyBloomFilter
from offblock.schemas import Table
from offblock.scratch import broadcast_if_small, can_broadcast, materialize_measuring
from offblock.sources.warehouse import Draft, Release, Warehouse

# Maps a column name to the aggregate expression that reduces it to one value per key.
CombineFn = Callable[[str], Column]


@dataclass(frozen=True)
class Batch:
    """Rows for a date-partitioned, sorted table, with the statistics used for file pruning."""

    rows: DataFrame
    count: int
    dates: Sequence[str]
    lowest: Any
    highest: Any
    all_met: bool

    @classmethod
    def of(
        cls, table: Table, df: DataFrame, condition: Column | bool = True
    ) -> "Batch":
        """Materialize ``df``, collecting statistics and whether all rows meet ``condition``."""
        dates = collect_set(col(table.partition_by).cast("string"))
        sort_col = table.sort_by[0]
        all_met = count_if(lit(condition)) == F.count("*")
        stats_expr = struct(
            F.count("*"), dates, F.min(sort_col), F.max(sort_col), all_met
        )
        materialized_df, stats = materialize_measuring(df, "batch", stats_expr)
        return cls(materialized_df, *stats)

    def matches(
        self, release: Release, table: Table, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return table rows that match this batch on ``join_keys``, using null-safe equality."""
        candidates_df = self.candidates(release, table, join_keys)
        return (
            candidates_df
            if can_broadcast(self.count)
            else self._equal(candidates_df, join_keys)
        )

    def candidates(
        self, release: Release, table: Table, join_keys: Sequence[str]
    ) -> DataFrame:
        """Find matches without shuffling the table. Large batches may yield false positives."""
        in_range = col(table.sort_by[0]).between(lit(self.lowest), lit(self.highest))
        existing_df = release.read(table, self.dates).where(in_range)
        if can_broadcast(self.count):
            return self._equal(existing_df, join_keys)
        return KeyBloomFilter(self.rows.select(*join_keys), self.count).candidates(
            existing_df
        )

    def _equal(self, existing_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        keys_df = broadcast_if_small(
            self.rows.select(struct(*join_keys).alias("like")), self.count
        )
        return existing_df.join(keys_df, struct(*join_keys) == col("like"), "left_semi")


@dataclass(frozen=True)
class ChangeSet:
    """Rows changed by a merge. The ``old`` column of ``batch`` holds any previous values."""

    draft: Draft
    table: Table
    batch: Batch

    @property
    def after(self) -> DataFrame:
        """The changed rows with their post-merge values."""
        return self.batch.rows.select(*self.table.columns)

    @property
    def signed(self) -> DataFrame:
        """The new rows with ``sign`` 1, and the rows that they replace with ``sign`` -1."""
        before_df = self.batch.rows.where("old IS NOT NULL").select(
            *self.table.key, "old.*"
        )
        return self.after.withColumn("sign", lit(1)).unionByName(
            before_df.withColumn("sign", lit(-1))
        )


# Applies a change set to a derived table.
ChangeHandler = Callable[[ChangeSet], object]


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table: each micro-batch appends its updated rows with its release number.

    If ``counter`` names a column, a row is treated as deleted once that column reaches 0.
    """

    table: Table
    counter: str | None = None

    @cached_property
    def entries(self) -> Table:
        """The physical table, which holds every row version since the last compaction."""
        return replace(self.table, columns={**self.table.columns, "release": "bigint"})

    def record(self, draft: Draft, df: DataFrame) -> None:
        """Append new row versions. A draft must receive at most one version per key."""
        draft.append(self.entries, df.withColumn("release", lit(draft.number)))
        draft.compact(self.entries, keep=self._live)

    def merge(
        self,
        draft: Draft,
        df: DataFrame,
        combine: CombineFn,
        *,
        is_followed: bool = True,
        prevails: Column | bool = True,
    ) -> ChangeSet | None:
        """Merge ``df`` with the existing rows by key and append the rows that change.

        The change set is materialized and returned only if ``is_followed`` is true. Otherwise the
        old values are not needed, so rows certain to be superseded are not read. If ``combine``
        always gives certain rows precedence over all others, pass their predicate as ``prevails``.
        """
        table, key = self.table, self.table.key
        value_cols = [name for name in table.columns if name not in key]
        agg_exprs = [
            combine(name).cast(table.columns[name]).alias(name) for name in value_cols
        ]
        # Pre-aggregate the batch so that a hot key cannot cause task skew.
        batch = Batch.of(
            table, table.conform(df).groupBy(*key).agg(*agg_exprs), prevails
        )
        candidates_df = batch.candidates(draft, self.entries, key)
        if batch.all_met and not is_followed:
            candidates_df = candidates_df.where(lit(prevails))
        existing_df = get_latest_records(candidates_df, "release", key)
        merged_df = (
            existing_df.withColumn("old", struct(*value_cols))
            .unionByName(
                batch.rows.withColumn("in_batch", lit(True)), allowMissingColumns=True
            )
            .groupBy(*key)
            .agg(
                *agg_exprs,
                *(any_value(name, True).alias(name) for name in ("old", "in_batch")),
            )
            .where("in_batch")
            .drop("in_batch")
        )
        changed_df = merged_df.where(~struct(*value_cols).eqNullSafe(col("old")))
        if not is_followed:
            self.record(draft, changed_df)
            return None
        change = ChangeSet(draft, table, Batch.of(table, changed_df))
        self.record(draft, change.after)
        return change

    def matching(
        self, draft: Draft, batch: Batch, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return current rows that match ``batch`` on ``join_keys``, a subset of the table key."""
        return self._live(batch.matches(draft, self.entries, join_keys)).select(
            *self.table.columns
        )

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest version of each row. Rows with no updates are rarely shuffled."""
        release = warehouse.current()
        key = list(self.table.key)
        partitions = [
            release.folders(self.entries, [day])
            for day in release.last_changed(self.entries)
        ]
        base_df = release.scan(self.entries, [dirs[0] for dirs in partitions])
        delta_df = release.scan(
            self.entries, [path for dirs in partitions for path in dirs[1:]]
        )
        unchanged_df = _anti_join(base_df, delta_df.select(key))
        return (
            self._counted(unchanged_df)
            .unionByName(self._live(delta_df))
            .select(*self.table.columns)
        )

    def compact(self, warehouse: Warehouse) -> None:
        """Keep only the latest version of each row to reduce read cost."""
        draft = warehouse.draft()
        draft.compact(self.entries, max_folders=1, keep=self._live)
        draft.publish()

    def _live(self, entries_df: DataFrame) -> DataFrame:
        return self._counted(get_latest_records(entries_df, "release", self.table.key))

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.where(col(self.counter) != 0) if self.counter else df


def _anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join ``df`` with ``keys_df``, shuffling at most the rows that might match."""
    key_count = keys_df.count()
    if can_broadcast(key_count):
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    bloom_filter = KeyBloomFilter(keys_df, key_count)
    false_positives_df = bloom_filter.candidates(df).join(
        keys_df, keys_df.columns, "left_anti"
    )
    return false_positives_df.unionByName(bloom_filter.others(df))
