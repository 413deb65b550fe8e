"""Tests for streaming jobs across micro-batches: corrections, duplicates, restarts and crashes."""

import os
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from offblock import scratch
from offblock.operators.facts import with_delays
from offblock.operators.receipts import RECEIPTS
from offblock.plans import sql
from offblock.plans.transform import transform
from offblock.schemas import AIRPORT_KPI, REQUEST_LOGS, ROUTE_KPI, STAGED_BATCHES
from offblock.sources.filesystem import Folder
from offblock.sources.warehouse import Draft
from offblock.streaming import facts, intake, monitors, queries
from offblock.streaming.feeds import read_record_stream
from offblock.streaming.service import UploadService
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    leg,
    collect_plan_metrics,
    run_sql,
    measure_max_shuffle_rows,
    values,
    write_csv,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes rows to the inbox and resumes a job until it catches up."""
    inbox, file_ids = tmp_path / "inbox", count()
    inbox.mkdir()

    def write_and_process(job, *rows, table=STAGED_BATCHES):
        if rows:
            pq.write_table(
                make_arrow_table(table, rows), inbox / f"{next(file_ids)}.parquet"
            )
        job.catch_up(read_record_stream(spark, str(inbox), table), warehouse)

    return write_and_process


@pytest.fixture
def before_append(monkeypatch):
    """Let a callback inspect each DataFrame before append, while its scratch tables still exist."""

    def register_hook(callback, original_append=Draft.append):
        def append_spy(draft, table, df):
            callback(df)
            return original_append(draft, table, df)

        monkeypatch.setattr(Draft, "append", append_spy)

    return register_hook


def test_correction_updates_leg_in_all_live_tables(warehouse, deliver):
    job = facts.live_facts_job(
        facts.update_route_kpi, facts.update_airport_kpi, facts.update_departure_board
    )

    def read_state():
        return (
            values(facts.LIVE_FACTS.current(warehouse), "source_id"),
            values(
                facts.LIVE_ROUTE_KPI.current(warehouse), "flights", "avg_dep_delay_min"
            ),
            values(facts.LIVE_AIRPORT_KPI.current(warehouse), "on_time_pct"),
            values(
                facts.DEPARTURE_BOARD.current(warehouse),
                "window_start",
                "late_departures",
            ),
        )

    deliver(job, leg(delay=24 * 60, id=5))
    expected_board = [("2026-02-02 07:30:00", "1"), ("2026-02-02 08:00:00", "1")]
    assert read_state() == ([("5",)], [("1", "1440.00")], [("0.00",)], expected_board)

    expected_board = [("2026-02-01 07:30:00", "0"), ("2026-02-01 08:00:00", "0")]
    corrected_state = ([("9",)], [("1", "10.00")], [("100.00",)], expected_board)
    deliver(job, leg(delay=10, id=9))
    assert read_state() == corrected_state
    deliver(job, leg(delay=10, id=9), leg(delay=None, id=7))
    assert read_state() == corrected_state


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_correction_writes_only_changed_rows(
    spark, warehouse, deliver, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_limit)
    history_df = make_dataframe(spark, STAGED_BATCHES, [leg(i) for i in range(10_000)])
    facts.load_live_history(warehouse, with_delays(history_df))
    scratch_dir = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    scratch_tables = set(scratch_dir.glob("*/*"))

    deliver(facts.live_facts_job(), leg(7, 30, id=2), leg(7, 99, id=1))
    deliver(facts.live_facts_job(), leg(7, 99, id=1))

    written_df = warehouse.read(facts.LIVE_FACTS.entries).where("release > 1")
    assert values(written_df, "flight_num", "dep_delay_min") == [("7", "30")]
    totals_df = facts.LIVE_FACTS.current(warehouse).selectExpr(
        "count(*)", "sum(dep_delay_min)"
    )
    assert totals_df.first() == (10_000, 30)
    assert set(scratch_dir.glob("*/*")) == scratch_tables


def test_batch_too_large_to_broadcast_does_not_shuffle_history(
    spark, warehouse, monkeypatch, configure, before_append
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    history_df = make_dataframe(spark, STAGED_BATCHES, [leg(i) for i in range(10_000)])
    facts.load_live_history(warehouse, with_delays(history_df))
    shuffle_row_counts = []

    def materialize_spy(df, label, measure):
        shuffle_row_counts.append(measure_max_shuffle_rows(df))
        return scratch.materialize_measuring(df, label, measure)

    monkeypatch.setattr(
        "offblock.streaming.tables.materialize_measuring", materialize_spy
    )
    before_append(lambda df: shuffle_row_counts.append(measure_max_shuffle_rows(df)))
    batch_df = make_dataframe(
        spark, STAGED_BATCHES, [leg(i, 1) for i in range(9_900, 10_100)]
    )
    facts.live_facts_job().apply_once(warehouse.location, batch_df, 0)

    current_df = facts.LIVE_FACTS.current(warehouse)
    assert max(shuffle_row_counts) < 500
    assert measure_max_shuffle_rows(current_df) < 500
    assert current_df.selectExpr("count(*)", "sum(dep_delay_min)").first() == (
        10_100,
        200,
    )


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_upsert_without_change_handlers_scans_neither_history_nor_its_own_changes(
    spark, warehouse, monkeypatch, before_append, broadcast_limit
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_limit)
    history_df = make_dataframe(spark, STAGED_BATCHES, [leg(i) for i in range(5_000)])
    facts.load_live_history(warehouse, with_delays(history_df))
    job, rows_read = facts.live_facts_job(), []
    job.apply_once(
        warehouse.location,
        make_dataframe(spark, STAGED_BATCHES, [leg(7, 31, id=900)]),
        0,
    )
    batch_df = make_dataframe(
        spark, STAGED_BATCHES, [leg(i, 1, id=i) for i in range(100)]
    )

    def record_scan_metrics(df):
        rows_read.extend(collect_plan_metrics(df, "Scan parquet", "numOutputRows"))

    def materialize_spy(df, label, measure):
        record_scan_metrics(df)
        return scratch.materialize_measuring(df, label, measure)

    monkeypatch.setattr(
        "offblock.streaming.tables.materialize_measuring", materialize_spy
    )
    before_append(record_scan_metrics)
    job.apply_once(warehouse.location, batch_df, 1)

    # The previously upserted record is scanned once, and the batch twice: for keys and for rows.
    assert sorted(rows_read) == [1, 100, 100]
    totals_df = facts.LIVE_FACTS.current(warehouse).selectExpr(
        "count(*)", "sum(dep_delay_min)"
    )
    assert totals_df.first() == (5_000, 99 + 31)


def test_change_handler_receives_retraction_of_replaced_history_row(
    spark, warehouse, deliver
):
    facts.load_live_history(
        warehouse, with_delays(make_dataframe(spark, STAGED_BATCHES, [leg(1, 40)]))
    )
    captured_changes = []

    def capture_change(change):
        captured_changes.extend(values(change.signed, "dep_delay_min", "sign"))

    deliver(facts.live_facts_job(capture_change), leg(1, 5, id=1))
    assert captured_changes == [("40", "-1"), ("5", "1")]


@pytest.mark.parametrize("followers", [[], [lambda change: None]])
def test_edge_case_records_are_logged_identically_with_and_without_change_handlers(
    spark, warehouse, deliver, followers
):
    history = [leg(1, 40), leg(1, 40), leg(2), leg(2), leg(3), leg(4, airline=None)]
    facts.load_live_history(
        warehouse, with_delays(make_dataframe(spark, STAGED_BATCHES, history))
    )
    job = facts.live_facts_job(*followers)
    records = [leg(1, None, id=7), leg(1, None, id=7), leg(5, 9, id=7, airline=None)]

    deliver(job, *records)
    deliver(job, *records, leg(1, 99, id=-1))
    deliver(job, leg(1, 99, id=None), leg(3, id=None), leg(4, id=None, airline=None))
    job.apply_once(warehouse.location, STAGED_BATCHES.empty(spark), 3)

    columns = ("flight_num", "dep_delay_min", "source_id")
    written_df = warehouse.read(facts.LIVE_FACTS.entries).where("release > 1")
    assert values(written_df, *columns) == [("1", None, "7"), ("5", "9", "7")]
    assert values(facts.LIVE_FACTS.current(warehouse), *columns) == [
        ("1", None, "7"),
        *((flight_num, "0", None) for flight_num in "2234"),
        ("5", "9", "7"),
    ]


def test_key_filter_false_positives_are_left_unchanged(spark, warehouse, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("offblock.operators.key_filter.MAX_BLOCKS", 1)
    history_df = make_dataframe(spark, STAGED_BATCHES, [leg(i) for i in range(1_000)])
    facts.load_live_history(warehouse, with_delays(history_df))
    live_facts, counts = facts.LIVE_FACTS, []

    def record_counts(change):
        matched_df = live_facts.matching(
            change.draft, change.batch, live_facts.table.key
        )
        counts.extend([change.after.count(), matched_df.count()])

    batch_df = make_dataframe(spark, STAGED_BATCHES, [leg(i, 1) for i in range(120)])
    facts.live_facts_job(record_counts).apply_once(warehouse.location, batch_df, 0)

    assert counts == [120, 120]
    delays = (
        live_facts.current(warehouse).select("flight_num", "dep_delay_min").collect()
    )
    assert sorted(delays) == sorted((str(i), int(i < 120)) for i in range(1_000))


def test_date_partition_is_compacted_after_too_many_appends(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr("offblock.sources.warehouse.MAX_FOLDERS", 1)
    deliver(facts.live_facts_job(), leg(1, id=1), leg(2, id=2))
    deliver(facts.live_facts_job(), leg(1, id=3))
    assert values(warehouse.read(facts.LIVE_FACTS.entries), "source_id") == [
        ("2",),
        ("3",),
    ]


@pytest.mark.parametrize("has_published", [False, True])
def test_records_are_counted_exactly_once_on_crash_before_or_after_publish(
    warehouse, deliver, monkeypatch, has_published
):
    record = leg(created_at=datetime(2026, 2, 1, 7))
    original_publish = Draft.publish

    def simulate_crash(draft):
        if has_published:
            original_publish(draft)
        raise OSError("This failure is made up for the test.")

    with monkeypatch.context() as patch:
        patch.setattr(Draft, "publish", simulate_crash)
        with pytest.raises(StreamingQueryException):
            deliver(monitors.LOAD_VOLUME_JOB, record)
    deliver(monitors.LOAD_VOLUME_JOB, record)

    assert values(warehouse.read(monitors.LOAD_VOLUME.entries), "records") == [
        ("1",),
        ("2",),
    ]
    monitors.LOAD_VOLUME.compact(warehouse)
    assert values(warehouse.read(monitors.LOAD_VOLUME.entries), "records") == [("2",)]


def test_stale_checkpoint_raises_error(spark, warehouse):
    batch_df = make_dataframe(spark, STAGED_BATCHES, [leg()])
    intake.DEDUPLICATION_JOB.apply_once(warehouse.location, batch_df, 4)
    with pytest.raises(RuntimeError, match="behind"):
        intake.DEDUPLICATION_JOB.apply_once(warehouse.location, batch_df, 0)


def test_alert_is_logged_only_when_raised_or_withdrawn(warehouse, deliver):
    deliver(monitors.LATE_ALERTS_JOB, leg(1, 40, id=1), leg(2, 0, id=2))
    deliver(monitors.LATE_ALERTS_JOB, leg(1, 40, id=3))
    deliver(monitors.LATE_ALERTS_JOB, leg(1, 4, id=4))
    alert_log = values(
        warehouse.read(monitors.LATE_ALERTS.entries), "flight_num", "withdrawn"
    )
    assert alert_log == [("1", "False"), ("1", "True")]


def test_duplicates_are_dropped_without_rewriting_existing_files(warehouse, deliver):
    deliver(intake.DEDUPLICATION_JOB, leg(delay=None, id=1), leg(delay=None, id=2))
    initial_files = set(warehouse.read(intake.DISTINCT_RECORDS).inputFiles())
    deliver(
        intake.DEDUPLICATION_JOB,
        leg(delay=None, id=3),
        leg(delay=None, tail_num="", id=4),
    )
    deduplicated_df = warehouse.read(intake.DISTINCT_RECORDS)
    assert values(deduplicated_df, "tail_num") == [("",), ("T1",)]
    assert initial_files < set(deduplicated_df.inputFiles())


def test_unmatched_log_line_is_paired_after_restart(warehouse, deliver):
    # These log lines are synthetic.
    line = '{"@timestamp": "2026-03-09T04:00:0%d.000Z", "message": "request_%s", "requestId": "r"}'
    for second, kind, pairing in ((2, "end", "no_start"), (1, "start", "complete")):
        deliver(
            monitors.REQUEST_PAIRS_JOB,
            {"line_text": line % (second, kind)},
            table=REQUEST_LOGS,
        )
        assert values(monitors.REQUEST_PAIRS.current(warehouse), "pairing") == [
            (pairing,)
        ]


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes a CSV with its mtime on a March day and returns the inbox."""

    def write_upload(name: str, day: int, *legs: dict) -> str:
        mtime = datetime(2026, 3, day).timestamp()
        os.utime(write_csv(tmp_path / "uploads" / name, *legs), (mtime, mtime))
        return str(tmp_path / "uploads")

    return write_upload


def test_each_upload_gets_one_receipt_and_stale_files_do_not_overwrite_newer_data(
    warehouse, land
):
    job = intake.UploadIntake(warehouse)
    land("sent again.csv", 20, leg(3, 5))
    job.catch_up(land("new.csv", 20, leg(1, 5)))
    land("old.csv", 1, leg(1, 50), leg(2, 50))
    land("twice.csv", 21, leg(1, 7), leg(1, 7))
    land("_hidden.csv", 21, leg(1, 8))
    inbox = land("sent again.csv", 22, leg(3, 50))
    Path(inbox, "zero.csv").touch()
    for _ in range(2):
        job.catch_up(inbox)

    delays = values(
        intake.UPLOADED_FACTS.current(warehouse), "flight_num", "dep_delay_min"
    )
    assert delays == [("1", "5"), ("2", "50"), ("3", "50")]
    assert values(warehouse.read(RECEIPTS), "file_name", "reason") == [
        ("_hidden.csv", "hidden_name"),
        ("new.csv", None),
        ("old.csv", None),
        ("sent again.csv", None),
        ("sent again.csv", None),
        ("twice.csv", "repeated_key"),
        ("zero.csv", "empty_file"),
    ]


def test_file_arriving_during_poll_is_loaded_on_next_poll(warehouse, land, monkeypatch):
    job = intake.UploadIntake(warehouse)
    inbox = land("first.csv", 1, leg(1))

    def write_during_listing(_folder):
        land("second.csv", 2, leg(2))
        return []

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "hidden_paths", write_during_listing)
        job.catch_up(inbox)
    job.catch_up(inbox)
    receipts = values(warehouse.read(RECEIPTS), "file_name", "reason")
    assert receipts == [("first.csv", None), ("second.csv", None)]


def test_service_rejects_same_files_as_sequential_transforms(warehouse, land):
    route_a = {"origin": "A-B", "destination": "C"}
    route_b = {"origin": "A", "destination": "B-C"}
    land("1.csv", 1, leg(1, 10**8), leg(9, **route_b))
    land("2.csv", 2, leg(2, 0), leg(9, **route_a))
    UploadService(warehouse).catch_up(land("3.csv", 3, leg(1, 10**8)))
    land("4.csv", 4, leg(3), leg(9, **route_b))
    land("5.csv", 5, leg(2, 10**8))
    UploadService(warehouse).catch_up(land("6.csv", 6, leg(9, 20, **route_a)))

    reasons = [
        reason for _, reason in values(warehouse.read(RECEIPTS), "file_name", "reason")
    ]
    overflow = "route_out_of_range"
    collision = "route_repeated_key"
    assert reasons == [overflow, None, None, collision, overflow, None]
    route_kpis = values(warehouse.read(ROUTE_KPI), "route", "avg_dep_delay_min")
    assert route_kpis == [("A-B-C", "20.00"), ("AMS-BCN", "50000000.00")]
    airport_kpis = values(warehouse.read(AIRPORT_KPI), "airport", "on_time_pct")
    assert airport_kpis == [("A-B", "0.00"), ("AMS", "50.00")]
    with pytest.raises(ValueError, match="belong to a stream"):
        transform(warehouse)


def test_service_kpis_match_batch_query_over_full_backlog(spark, small_dataset):
    result_df = queries.stream_uploads_to_lookups(spark, small_dataset)
    routes_df = result_df.where("lookup = 'delay_by_route'").withColumnRenamed(
        "item", "route"
    )
    expected_sql = f"""
        SELECT *, (rank() OVER (PARTITION BY flight_date ORDER BY avg_dep_delay_min DESC))::INT
            AS place
        FROM ({sql.UPLOADS_TO_KPIS})"""
    assert_same_rows(
        routes_df.drop("lookup", "on_time_pct"), run_sql(expected_sql, small_dataset)
    )
    assert (
        result_df.groupBy("lookup").sum("flights").drop("lookup").distinct().count()
        == 1
    )
