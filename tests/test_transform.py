"""Tests for the fact upsert, KPI aggregation and atomic publishing of transforms."""

import json
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from offblock.monitoring.transform_runs import (
    STEP_METRICS,
    run_outcomes,
    store_step_metrics,
)
from offblock.operators.facts import with_delays
from offblock.operators.receipts import RECEIPTS
from offblock.plans import queries, sql
from offblock.plans.backfill import (
    REJECTED_BATCHES,
    REPLAYED_FACTS,
    load_backlog,
    replay_archive,
)
from offblock.plans.repair import repair_codes
from offblock.plans.run_log import Run, Stopped, read_run_log
from offblock.plans.transform import (
    AIRPORT_KPI_SPEC,
    FACT_STEP,
    ROUTE_KPI_SPEC,
    STEPS,
    load_history,
    rebuild_kpi,
    refresh_facts,
    transform,
)
from offblock.quality.batches import dry_run
from offblock.schemas import (
    AIRPORT_KPI,
    FACTS,
    FLIGHT_LEGS,
    ROUTE_KPI,
    STAGED_BATCHES,
    STAGING,
)
from offblock.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_dataframe,
    leg,
    run_sql,
    values,
    write_csv,
    write_dataset,
)

PUBLISHED_TABLES = (FACTS, ROUTE_KPI, AIRPORT_KPI)
HISTORICAL_LEGS = [leg(1, 22), leg(2, 45, origin="DUB"), leg(3, 5, day="2026-02-02")]
KEY_COLLISION_LEGS = [
    leg(origin="A-B", destination="C"),
    leg(origin="A", destination="B-C"),
]
REJECTED_BATCH_CASES = {
    "same leg twice": ([leg(9), leg(9)], FACT_STEP, "repeated_key"),
    "no airline": ([leg(airline=None)], FACT_STEP, "null_key"),
    "no date": ([leg(flight_date=None)], FACT_STEP, "null_key"),
    "long code": ([leg(origin="TOOLONG")], FACT_STEP, "too_long"),
    "delay beyond int": (
        [leg(actual_arr_ts=datetime(9026, 1, 1))],
        FACT_STEP,
        "out_of_range",
    ),
    "colliding labels": (KEY_COLLISION_LEGS, ROUTE_KPI.name, "repeated_key"),
    "mean beyond decimal": ([leg(delay=10**8)], ROUTE_KPI.name, "out_of_range"),
}


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    load_history(warehouse, make_dataframe(spark, FLIGHT_LEGS, HISTORICAL_LEGS))
    return warehouse


def stage_flights(warehouse: Warehouse, *flights: dict) -> None:
    warehouse.store(STAGING, make_dataframe(warehouse.spark, STAGING, flights))


def read_published_tables(warehouse: Warehouse) -> list:
    return [values(warehouse.read(table)) for table in PUBLISHED_TABLES]


def test_kpis_round_interpolate_and_treat_null_delays_as_zero(warehouse):
    stage_flights(
        warehouse,
        *(leg(n, delay) for n, delay in enumerate([15.49, 15.5, -2.5, None, 45])),
        *(leg(n, delay, origin="DUB") for n, delay in enumerate([None, 0.5, 1500])),
        *(leg(n, int(n == 0), origin="OSL") for n in range(201)),
        *(leg(n, 201 * (n == 0), origin="OSL", destination="") for n in range(200)),
    )
    assert transform(warehouse).rows_written == dict(
        zip(STEPS, [409, 4, 3], strict=True)
    )
    assert values(warehouse.read(ROUTE_KPI).drop("flight_date")) == [
        ("AMS-BCN", "5", "14.60", "33.40"),
        ("DUB-BCN", "3", "500.33", "1200.20"),
        ("OSL-", "200", "1.01", "0.00"),
        ("OSL-BCN", "201", "0.00", "0.00"),
    ]
    assert values(warehouse.read(AIRPORT_KPI).drop("flight_date")) == [
        ("AMS", "5", "60.00"),
        ("DUB", "3", "66.67"),
        ("OSL", "401", "99.75"),
    ]


def test_upsert_replaces_whole_rows_and_deletes_nothing(loaded):
    stage_flights(
        loaded,
        leg(1, 10),
        leg(2, None, origin="DUB"),
        leg(1, 7, destination="OSL"),
        leg("01"),
    )
    for _ in range(2):
        assert refresh_facts(loaded).rows_written == {FACT_STEP: 4}
        assert values(
            loaded.read(FACTS), "flight_num", "destination", "dep_delay_min"
        ) == [
            ("01", "BCN", "0"),
            ("1", "BCN", "10"),
            ("1", "OSL", "7"),
            ("2", "BCN", None),
            ("3", "BCN", "5"),
        ]


def test_empty_batch_leaves_tables_unchanged(loaded):
    before = read_published_tables(loaded)
    assert transform(loaded).rows_written[FACT_STEP] == 0
    assert read_published_tables(loaded) == before


@pytest.mark.parametrize("case", REJECTED_BATCH_CASES)
def test_rejected_run_publishes_nothing_and_logs_error(loaded, case):
    flights, step, violation = REJECTED_BATCH_CASES[case]
    before = read_published_tables(loaded)
    stage_flights(loaded, leg("fine", day="2026-02-03"), *flights)

    run = Run("night-run", "nightly", "test")
    outcome = transform(loaded, run)

    assert (outcome.exit_code, outcome.failed_step, outcome.rows_written) == (
        1,
        step,
        {},
    )
    assert read_published_tables(loaded) == before
    events = [json.loads(row.line_text) for row in read_run_log(loaded).collect()]
    (failure,) = [event for event in events if event["message"] == "transform_failed"]
    assert Run(failure["jobRunId"], failure["service"], failure["env"]) == run
    assert failure["error"].startswith(step)
    assert violation in failure["error"] and "Traceback" in failure["error"]


@pytest.mark.parametrize("case", ["colliding labels", "mean beyond decimal"])
def test_incremental_run_rejects_invalid_batch_before_writing(loaded, case):
    stage_flights(loaded, *REJECTED_BATCH_CASES[case][0])
    versions_before = set(Path(loaded.location).glob("*/version=*"))
    assert ROUTE_KPI.name in transform(loaded, incremental=True).cause
    assert set(Path(loaded.location).glob("*/version=*")) == versions_before


def test_dry_run_detects_violations_outside_staged_dates(spark, warehouse):
    load_history(
        warehouse, make_dataframe(spark, FLIGHT_LEGS, KEY_COLLISION_LEGS), kpis=()
    )
    stage_flights(warehouse, leg(day="2026-02-09"))
    violations_df = dry_run(warehouse.read(FACTS), warehouse.read(STAGING)).where(
        "repeated_key > 0"
    )
    assert values(violations_df, "table_name") == [(transform(warehouse).failed_step,)]


def test_repair_normalizes_codes_and_merges_duplicate_legs(spark, warehouse):
    history = [
        leg(1, None),
        leg(2, 2),
        leg(3),
        leg(1, 9, origin="ams"),
        leg(2, 8, airline="zz"),
    ]
    load_history(
        warehouse,
        make_dataframe(spark, FLIGHT_LEGS, [*history, leg(4, destination=' "BCN"')]),
    )
    for expected in [(3, 2), (0, 0)]:
        repair = repair_codes(warehouse)
        assert (repair.respelled, repair.merged) == expected
        delays = values(warehouse.read(FACTS), "flight_num", "dep_delay_min")
        assert delays == [("1", "9"), ("2", "2"), ("3", "0"), ("4", "0")]
        assert values(warehouse.read(ROUTE_KPI), "route", "flights") == [
            ("AMS-BCN", "4")
        ]


def test_repair_rolls_back_on_route_key_collision(spark, warehouse):
    canonical_legs = [leg(n, day="2026-02-02", origin="A-B") for n in range(2)]
    history = [
        *canonical_legs,
        leg(origin="a-b", destination="C"),
        KEY_COLLISION_LEGS[1],
    ]
    load_history(warehouse, make_dataframe(spark, FLIGHT_LEGS, history))
    before = read_published_tables(warehouse)
    assert "A-B-C" in repair_codes(warehouse).outcome.cause
    assert read_published_tables(warehouse) == before


def test_dry_run_counts_all_violations_at_once(spark, loaded):
    flights = [
        leg(9),
        leg(9),
        leg(airline=None),
        leg(origin="TOOLONG"),
        leg(8, 2**31),
        *KEY_COLLISION_LEGS,
    ]
    assert values(
        dry_run(loaded.read(FACTS), make_dataframe(spark, STAGING, flights))
    ) == [
        (FACTS.name, "7", "1", "1", "1", "1"),
        (ROUTE_KPI.name, "6", "0", "0", "1", "1"),
        (AIRPORT_KPI.name, "6", "0", "0", "0", "0"),
    ]


def test_error_in_last_step_propagates_and_rolls_back_earlier_steps(
    loaded, monkeypatch
):
    def raise_error(_facts_df):
        raise OSError("This failure is made up for the test.")

    before = read_published_tables(loaded)
    stage_flights(loaded, leg(1, 90))
    monkeypatch.setattr(
        "offblock.plans.transform.KPIS",
        (ROUTE_KPI_SPEC, replace(AIRPORT_KPI_SPEC, compute=raise_error)),
    )
    with pytest.raises(OSError, match="made up"):
        transform(loaded)
    assert read_published_tables(loaded) == before
    runs_df = run_outcomes(read_run_log(loaded))
    assert values(runs_df, "outcome", "furthest_step") == [("failed", AIRPORT_KPI.name)]


def test_writes_from_aborted_run_are_never_visible(spark, loaded, tmp_path):
    before = read_published_tables(loaded)
    stage_flights(loaded, leg("stopped"))
    with pytest.raises(Stopped):
        transform(loaded, stop_after=FACT_STEP)
    assert read_published_tables(loaded) == before

    stage_flights(loaded, leg("later"))
    transform(Warehouse(spark, loaded.location))
    clean_warehouse = Warehouse(spark, str(tmp_path / "clean"))
    load_history(
        clean_warehouse,
        make_dataframe(spark, FLIGHT_LEGS, [*HISTORICAL_LEGS, leg("later")]),
    )
    assert read_published_tables(loaded) == read_published_tables(clean_warehouse)
    runs = values(run_outcomes(read_run_log(loaded)), "outcome", "furthest_step")
    assert runs == [("succeeded", AIRPORT_KPI.name), ("unfinished", FACT_STEP)]


def test_incremental_run_skips_unaffected_partitions_and_matches_full_refresh(loaded):
    def get_unaffected_folders():
        return [
            loaded.current().folders(table, ["2026-02-02"])
            for table in PUBLISHED_TABLES
        ]

    before = get_unaffected_folders()
    stage_flights(loaded, leg(1, 3), leg(4, 60, day="2026-02-05"))
    assert transform(loaded, incremental=True).rows_written[ROUTE_KPI.name] == 3
    assert get_unaffected_folders() == before

    incremental_result = read_published_tables(loaded)
    for incremental in (True, False):
        transform(loaded, incremental=incremental)
        assert read_published_tables(loaded) == incremental_result


def test_incremental_run_recomputes_stale_kpis_after_fact_only_refresh(loaded):
    stage_flights(loaded, leg(3, 99, day="2026-02-02"))
    refresh_facts(loaded)
    stage_flights(loaded, leg(1))
    transform(loaded, incremental=True)
    assert values(loaded.read(ROUTE_KPI, ["2026-02-02"]), "avg_dep_delay_min") == [
        ("99.00",)
    ]


def test_incremental_run_drops_kpi_partitions_without_facts(spark, loaded):
    load_history(loaded, make_dataframe(spark, FLIGHT_LEGS, [leg()]), kpis=())
    transform(loaded, incremental=True)
    assert values(loaded.read(AIRPORT_KPI), "flight_date") == [("2026-02-01",)]


def test_rejected_rebuild_preserves_existing_kpi_table(spark, loaded):
    before = read_published_tables(loaded)
    facts_df = with_delays(make_dataframe(spark, FLIGHT_LEGS, KEY_COLLISION_LEGS))
    assert "A-B-C" in rebuild_kpi(loaded, ROUTE_KPI_SPEC, facts_df).cause
    assert read_published_tables(loaded) == before


def test_step_metrics_are_derived_from_run_log(loaded):
    assert read_run_log(loaded).isEmpty()
    stage_flights(loaded, leg(4))
    transform(loaded, Run("night-run"))
    assert store_step_metrics(loaded, read_run_log(loaded)) == 0
    metrics_df = loaded.read(STEP_METRICS).where(
        "duration_ms > 0 AND ended_at IS NOT NULL"
    )
    assert values(metrics_df, "job_run_id", "step", "rows_written") == [
        ("night-run", ROUTE_KPI.name, "3"),
        ("night-run", AIRPORT_KPI.name, "3"),
        ("night-run", FACT_STEP, "1"),
    ]


def test_backlog_is_applied_in_arrival_order(loaded, tmp_path):
    flights_by_file = {
        "b.csv": [leg(1, 1), leg(7, 1)],
        "a.csv": [leg(1, 2)],
        "c.csv": [leg(1, 3)] * 2,
    }
    for mtime, (name, flights) in enumerate(flights_by_file.items()):
        os.utime(write_csv(tmp_path / "inbox" / name, *flights), (mtime, mtime))

    assert load_backlog(loaded, str(tmp_path / "inbox")).exit_code == 0

    delays = values(loaded.read(FACTS), "flight_num", "dep_delay_min")
    assert delays == [("1", "2"), ("2", "45"), ("3", "5"), ("7", "1")]
    rejection_reasons = values(loaded.read(RECEIPTS), "file_name", "reason")
    assert rejection_reasons == [
        ("a.csv", None),
        ("b.csv", None),
        ("c.csv", "repeated_key"),
    ]


def test_replay_skips_and_records_rejected_batches(spark, warehouse):
    batches = [
        [leg(1, 1)],
        [leg(1, None)],
        [leg(1, 3), leg(2), leg(2)],
        [leg(1, 2**31)],
    ]
    records = [
        {**flight, "batch_id": n} for n, batch in enumerate(batches) for flight in batch
    ]
    replay_archive(warehouse, make_dataframe(spark, STAGED_BATCHES, records[::-1]))
    assert values(warehouse.read(REPLAYED_FACTS), "batch_id", "dep_delay_min") == [
        ("1", None)
    ]
    rejected_batches = values(warehouse.read(REJECTED_BATCHES), "batch_id", "reason")
    assert rejected_batches == [("2", "repeated_key"), ("3", "out_of_range")]


@pytest.mark.parametrize(
    ("query", "history", "batch"),
    [
        (queries.refresh_fact, HISTORICAL_LEGS, [leg(1), leg(1)]),
        (queries.refresh_fact, HISTORICAL_LEGS, KEY_COLLISION_LEGS),
        (queries.run_transform, HISTORICAL_LEGS, [leg(1), leg(1)]),
        (queries.run_transform, HISTORICAL_LEGS, KEY_COLLISION_LEGS),
        (queries.transform_restart, HISTORICAL_LEGS, [leg(1), leg(1)]),
        (queries.transform_restart, HISTORICAL_LEGS, KEY_COLLISION_LEGS),
        (queries.transform_rollback, HISTORICAL_LEGS, [leg(1, 1), leg(1, 2), leg(8)]),
        (queries.incremental_kpi_refresh, HISTORICAL_LEGS, KEY_COLLISION_LEGS),
        (
            queries.incremental_kpi_refresh,
            HISTORICAL_LEGS + KEY_COLLISION_LEGS,
            [leg(day="2026-02-02")],
        ),
        (queries.delay_by_route, [leg(day="2026-01-15"), *KEY_COLLISION_LEGS], []),
        (queries.json_export, KEY_COLLISION_LEGS, []),
    ],
)
def test_queries_match_reference_sql_for_rejected_and_successful_runs(
    spark, tmp_path, query, history, batch
):
    staged_rows = [
        {"id": row_id, "batch_id": 1, **flight} for row_id, flight in enumerate(batch)
    ]
    tables = {FLIGHT_LEGS: history, STAGING: staged_rows, STAGED_BATCHES: staged_rows}
    data_dir = write_dataset(tmp_path, tables)
    expected = run_sql(getattr(sql, query.__name__.upper()), data_dir)
    assert_same_rows(query(spark, data_dir), expected)
