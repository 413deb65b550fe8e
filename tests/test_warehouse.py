"""Tests for publishing, snapshot isolation and file layout of warehouse tables."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from offblock.plans.transform import create_tables
from offblock.schemas import CORE_TABLES, FLIGHT_LEGS, ROUTE, STAGING
from offblock.sources.datasets import read_table
from tests.support import make_dataframe, leg, values


def test_changes_are_visible_only_after_publish(spark, warehouse):
    warehouse.store(FLIGHT_LEGS, make_dataframe(spark, FLIGHT_LEGS, [leg("old")]))
    snapshot_df = warehouse.read(FLIGHT_LEGS)

    draft = warehouse.draft()
    draft.replace(
        FLIGHT_LEGS, make_dataframe(spark, FLIGHT_LEGS, [leg("new", day="2026-02-02")])
    )
    assert values(draft.read(FLIGHT_LEGS), "flight_num") == [("new",)]
    assert values(warehouse.read(FLIGHT_LEGS), "flight_num") == [("old",)]

    draft.publish()
    assert values(warehouse.read(FLIGHT_LEGS), "flight_num") == [("new",)]
    assert values(snapshot_df, "flight_num") == [("old",)]


def test_overwrite_clears_target_partitions_without_new_rows(spark, warehouse):
    days = ["2026-02-01", "2026-02-02", "2026-02-03"]
    warehouse.store(
        FLIGHT_LEGS,
        make_dataframe(spark, FLIGHT_LEGS, [leg("old", day=day) for day in days]),
    )
    draft = warehouse.draft()
    draft.replace(
        FLIGHT_LEGS, make_dataframe(spark, FLIGHT_LEGS, [leg("new")]), days[:2]
    )
    stored_rows = values(draft.read(FLIGHT_LEGS), "flight_date", "flight_num")
    assert stored_rows == [(days[0], "new"), (days[2], "old")]


@pytest.mark.parametrize(("table", "folders"), [(FLIGHT_LEGS, 2), (STAGING, 1)])
def test_compaction_merges_appended_folders_and_preserves_rows(
    spark, warehouse, table, folders
):
    draft = warehouse.draft()
    draft.append(
        table, make_dataframe(spark, table, [leg(1), leg(2, day="2026-02-02")])
    )
    draft.append(table, make_dataframe(spark, table, [leg(3)]))
    draft.publish()
    warehouse.compact(table)
    assert len(warehouse.current().folders(table)) == folders
    assert values(warehouse.read(table)) == values(draft.read(table))


def test_only_superseded_and_orphaned_folders_are_listed_as_unused(spark, warehouse):
    def write_draft(*days):
        draft = warehouse.draft()
        draft.replace(
            FLIGHT_LEGS,
            make_dataframe(spark, FLIGHT_LEGS, [leg(day=day) for day in days]),
            days,
        )
        return draft

    first_draft = write_draft("2026-02-01", "2026-02-02")
    first_draft.publish()
    orphaned = write_draft("2026-02-03").folders(FLIGHT_LEGS, ["2026-02-03"])
    write_draft("2026-02-01").publish()
    write_draft("2026-02-04")

    assert warehouse.unused_folders(FLIGHT_LEGS, keep_releases=2) == orphaned
    superseded = first_draft.folders(FLIGHT_LEGS, ["2026-02-01"])
    assert (
        warehouse.unused_folders(FLIGHT_LEGS, keep_releases=1) == superseded + orphaned
    )


def test_second_concurrent_writer_cannot_publish(spark, warehouse):
    first_draft = warehouse.draft()
    second_draft = warehouse.draft()
    first_draft.replace(FLIGHT_LEGS, make_dataframe(spark, FLIGHT_LEGS, [leg("first")]))
    second_draft.create(FLIGHT_LEGS)
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert values(warehouse.read(FLIGHT_LEGS), "flight_num") == [("first",)]


def test_create_tables_is_idempotent_and_creates_only_missing_tables(spark, warehouse):
    warehouse.store(STAGING, make_dataframe(spark, STAGING, [leg()]))
    create_tables(warehouse)
    release = warehouse.current()
    create_tables(warehouse)

    assert warehouse.current().number == release.number
    for table in CORE_TABLES:
        assert release.has(table)
        assert release.read(table).dtypes == list(table.columns.items())
        assert release.read(table).count() == (table is STAGING)


def test_read_raises_on_schema_mismatch(warehouse):
    create_tables(warehouse)
    with pytest.raises(ValueError, match="other columns"):
        warehouse.read(replace(STAGING, columns={"id": "string"}))


def test_calendar_boundary_dates_round_trip(spark, warehouse):
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    warehouse.store(
        FLIGHT_LEGS, make_dataframe(spark, FLIGHT_LEGS, [leg(day=day) for day in days])
    )
    stored_df = warehouse.read(FLIGHT_LEGS, days).select(
        col("flight_date").cast("string")
    )
    assert values(stored_df) == [(day,) for day in days]


def test_files_are_partitioned_by_date_and_sorted_by_route(
    spark, warehouse, small_dataset
):
    warehouse.store(FLIGHT_LEGS, read_table(spark, small_dataset, FLIGHT_LEGS))

    files = warehouse.read(FLIGHT_LEGS, ["2026-01-15"]).inputFiles()
    assert {Path(file).parent.name for file in files} == {"flight_date=2026-01-15"}
    for folder in warehouse.current().folders(FLIGHT_LEGS):
        part_files = sorted(Path(folder).glob("*.parquet"))
        rows = [
            row
            for part in part_files
            for row in pq.ParquetFile(part).read().to_pylist()
        ]
        routes = [(row["origin"], row["destination"]) for row in rows]
        assert routes == sorted(routes)


@pytest.mark.parametrize("sort_by", [(), ROUTE])
def test_skewed_route_is_written_by_multiple_tasks(
    spark, warehouse, configure, sort_by
):
    table = replace(FLIGHT_LEGS, sort_by=sort_by)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    columns = {name: lit(str(value)) for name, value in leg().items()}
    legs_df = spark.range(40_000, numPartitions=8).withColumns(
        {**columns, "flight_num": col("id")}
    )
    warehouse.store(table, legs_df)
    assert len(warehouse.read(table).inputFiles()) >= 4


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, warehouse):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test.")

    legs_df = make_dataframe(spark, STAGING, [leg(number) for number in range(20)])
    draft = warehouse.draft()
    assert draft.replace(STAGING, legs_df.mapInArrow(fail_once, legs_df.schema)) == 20
    assert draft.read(STAGING).count() == 20
