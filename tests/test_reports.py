"""Tests for reports, audits and log analyses with hand-computed results and synthetic logs."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from offblock import scratch
from offblock.catalog import all_queries
from offblock.operators.facts import with_delays
from offblock.quality.batches import find_duplicate_legs
from offblock.reports.estimates import draw_audit_sample
from offblock.reports.sql import AIRPORT_ROLLING_KPIS
from offblock.schemas import (
    FLIGHT_LEGS,
    FLIGHT_UPLOADS,
    REQUEST_LOGS,
    STAGED_BATCHES,
    STAGING,
    TRANSFORM_LOGS,
    UPLOAD_LINES,
)
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    csv_line,
    make_dataframe,
    leg,
    collect_plan_metrics,
    run_sql,
    measure_max_shuffle_rows,
    values,
    write_dataset,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on only the given legs or tables."""

    def run_query(name: str, tables):
        tables = tables if isinstance(tables, dict) else {FLIGHT_LEGS: tables}
        return all_queries()[name](spark, write_dataset(tmp_path, tables))

    return run_query


def at(time_str: str, day: int = 1) -> datetime:
    return datetime.fromisoformat(f"2026-02-{day:02d} {time_str}")


def log(*events: dict | str) -> list[dict]:
    return [{"line_text": e if isinstance(e, str) else json.dumps(e)} for e in events]


def make_request_log(request_id: object, message: str, second: int = 0) -> dict:
    return {
        "@timestamp": f"2026-03-09T00:00:{second:02d}Z",
        "message": message,
        "requestId": str(request_id),
        "correlationId": "c",
        "path": "/ingest/flights",
        "httpMethod": "POST",
    }


def upload(upload_id: int, *lines: str) -> list[dict]:
    return [
        {"upload_id": upload_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate([CSV_HEADER, *lines])
    ]


def test_worst_routes_include_ties_for_tenth_place(run):
    delays = [*range(20, 11, -1), 5, 5, 4]
    legs = [leg(delay=delay, origin=str(i)) for i, delay in enumerate(delays)]
    ranks = run("worst_routes_per_day", legs).select("place").collect()
    assert sorted(rank for (rank,) in ranks) == [*range(1, 11), 10]


def test_disruption_starts_fifteen_points_above_baseline_and_ends_at_date_gap(run):
    # Seven of twenty legs are late (35%), so a day is disrupted at a late rate of 50% or more.
    counts_by_day = {1: (1, 2), 2: (1, 2), 4: (1, 2), 5: (4, 9), 6: (0, 5)}
    legs = [
        leg(i, 16 if i < late_count else 15, f"2026-02-0{day}")
        for day, (late_count, flight_count) in counts_by_day.items()
        for i in range(flight_count)
    ]
    assert values(run("airport_disruption_spells", legs)) == [
        ("AMS", "2026-02-01", "2026-02-02", "2", "4", "2"),
        ("AMS", "2026-02-04", "2026-02-04", "1", "2", "1"),
    ]


def test_connection_window_is_30_to_120_minutes_inclusive(run):
    departure_times = ["10:29:59", "10:30", "10:31", "11:00", "12:00", "12:00:01"]
    onward_legs = [
        leg(
            dep,
            origin="BCN",
            destination="OSL",
            sched_dep_ts=at(dep),
            actual_dep_ts=at(dep),
        )
        for dep in departure_times
    ]
    onward_legs[3]["actual_dep_ts"] = None
    return_leg = leg("back", origin="BCN", destination="AMS", sched_dep_ts=at("11:00"))
    result_df = run(
        "missed_connections", [leg("in", delay=1), *onward_legs, return_leg]
    )
    assert values(result_df) == [("2026-02-01", "BCN", "ZZ", "4", "1", "1")]


def test_consecutive_late_month_count_resets_after_gap(run):
    late_counts_by_month = {1: 6, 2: 10, 3: 5, 4: 6}
    legs = [
        leg(delay=60 * (day < late_count), day=f"2026-0{month}-1{day}")
        for month, late_count in late_counts_by_month.items()
        for day in range(10)
    ]
    actual = values(
        run("chronically_late_flights", legs), "month_start", "months_running"
    )
    assert actual == [("2026-01-01", "1"), ("2026-02-01", "2"), ("2026-04-01", "1")]


def test_reverting_to_previous_times_creates_new_version(run):
    records = [
        leg(delay=d, id=n, tail_num=str(n)) for n, d in enumerate([None, None, 5, None])
    ]
    versions_df = run("leg_version_history", {STAGED_BATCHES: records})
    actual = values(versions_df, "id", "version_no", "is_current")
    assert actual == [("0", "1", "False"), ("2", "2", "False"), ("3", "3", "True")]


def test_missing_airline_days_uses_normalized_airline_codes(run):
    codes_by_day = {1: "ZZ", 2: ' "zz"', 5: "Zz", 7: " "}
    legs = [
        leg(day=f"2026-02-0{day}", airline=code) for day, code in codes_by_day.items()
    ]
    assert values(run("missing_airline_days", legs)) == [
        ("ZZ", "2026-02-03", "2026-02-04", "2")
    ]


def test_weeks_start_on_monday_and_compare_only_with_previous_week(run):
    legs = [leg(delay=day, day=f"2026-02-{day:02d}") for day in (1, 2, 8, 16)]
    actual = values(
        run("route_delay_by_week", legs), "week_start", "flights", "avg_change_min"
    )
    assert actual == [
        ("2026-01-26", "1", None),
        ("2026-02-02", "2", "4.00"),
        ("2026-02-16", "1", None),
    ]


def test_delay_band_bounds_are_inclusive(run):
    legs = [
        leg(n, delay)
        for n, delay in enumerate([None, -1, 0, 15, 16, 30, 60, 61, 180, 181])
    ]
    assert values(
        run("delay_histogram", legs), "band", "delay_minutes", "share_pct"
    ) == [
        ("0-15", "15", "20.00"),
        ("16-30", "46", "20.00"),
        ("31-60", "60", "10.00"),
        ("61-180", "241", "20.00"),
        ("early", "-1", "10.00"),
        ("over_180", "181", "10.00"),
        ("unknown", None, "10.00"),
    ]


def test_departure_backlog_uses_half_open_intervals(run):
    intervals = [
        ("08:00", "08:10"),
        ("08:10", "08:30"),
        ("08:20", "08:25"),
        ("08:25", "08:40"),
    ]
    legs = [
        leg(sched, sched_dep_ts=at(sched), actual_dep_ts=at(dep))
        for sched, dep in intervals
    ]
    actual = values(run("airport_departure_backlog", legs), "peak_backlog", "peak_at")
    assert actual == [("2", "2026-02-01 08:20:00")]


def test_wait_after_cancellation_is_unbounded(run):
    legs = [
        leg(1, None),
        leg(2, -1),
        leg(3, day="2026-02-03"),
        leg(4, None, day="2026-02-04"),
    ]
    actual = values(run("wait_after_cancellation", legs), "flight_num", "wait_min")
    assert actual == [("1", "2880"), ("4", None)]


def test_arrival_kpis_are_grouped_by_destination(run):
    legs = [leg(1, 10), leg(2, 21, origin="DUB"), leg(3, None)]
    actual = values(run("arrival_kpi_by_airport_day", legs))
    assert actual == [("2026-02-01", "BCN", "3", "10.33", "18.80", "66.67")]


def test_hour_of_week_uses_scheduled_departure(run):
    legs = [
        leg(1, 20),
        leg(2, None, sched_dep_ts=at("00:59", day=2)),
        leg(3, sched_dep_ts=None),
    ]
    actual = values(
        run("delay_by_hour_of_week", legs), "day_of_week", "hour_of_day", "on_time_pct"
    )
    assert actual == [("1", "0", "100.00"), ("7", "8", "0.00")]


def test_late_departure_counts_as_recovered_if_arrival_is_within_fifteen_minutes(run):
    legs = [leg(1, 16, actual_arr_ts=at("10:15")), leg(2, 16), leg(3, 15), leg(4, None)]
    actual = values(run("route_time_recovery", legs))
    assert actual == [("ZZ", "AMS", "BCN", "3", "0.33", "2", "1")]


def test_rolling_window_spans_seven_calendar_days(run):
    legs = [
        leg(delay=delay, day=f"2026-02-0{day}")
        for day, delay in {1: 100, 7: 0, 8: 10}.items()
    ]
    assert values(run("airport_rolling_kpis", legs)) == [
        ("2026-02-01", "AMS", "1", "1", "0.00", "100.00"),
        ("2026-02-07", "AMS", "2", "2", "50.00", "90.00"),
        ("2026-02-08", "AMS", "2", "2", "100.00", "9.00"),
    ]


def test_rolling_windows_are_expanded_after_shuffle(run, tmp_path, monkeypatch):
    monkeypatch.setattr("offblock.reports.trends.WINDOW_ROWS_PER_TASK", 500)
    # The dates have gaps and span several periods before and after the Unix epoch.
    days = [
        date(1969, 10, 1) + timedelta(days=offset)
        for offset in range(200)
        if offset % 5
    ]
    legs = [leg(n, n * day.day, str(day)) for day in days for n in range(10)]
    kpis_df = run("airport_rolling_kpis", legs)
    # Each date belongs to seven windows but at most two periods.
    assert measure_max_shuffle_rows(kpis_df) < 2 * len(legs)
    assert (
        max(collect_plan_metrics(kpis_df, "Exchange", "numPartitions"))
        >= 7 * len(legs) / 500
    )
    assert_same_rows(kpis_df, run_sql(AIRPORT_ROLLING_KPIS, str(tmp_path)))


def test_rolling_windows_count_duplicates_and_skip_null_date_or_origin(run):
    legs = [leg(1, 20), leg(1, 20), leg(2, None), leg(3, 0), leg(4, 30, origin="")]
    legs += [leg(5, origin=None), leg(6, flight_date=None)]
    assert values(run("airport_rolling_kpis", legs)) == [
        ("2026-02-01", "", "1", "1", "0.00", "30.00"),
        ("2026-02-01", "AMS", "1", "4", "50.00", "20.00"),
    ]
    assert values(run("airport_rolling_kpis", [])) == []


def test_delay_propagates_only_when_origin_matches_previous_destination(run):
    legs = [
        leg(1, 40),
        leg(2, 30, origin="BCN", sched_dep_ts=at("10:30"), actual_dep_ts=at("11:00")),
        leg(3, 20, origin="OSL", sched_dep_ts=at("12:00"), actual_dep_ts=at("12:20")),
    ]
    chains_df = run("delay_propagation_chains", legs)
    assert values(chains_df, "flight_num", "chain_legs", "knock_on_min") == [
        ("1", "2", "30")
    ]
    turns_df = run("aircraft_turnarounds", legs)
    actual = values(
        turns_df, "flight_num", "sched_ground_min", "actual_ground_min", "same_airport"
    )
    assert actual == [("2", "30", "20", "True"), ("3", "120", "110", "False")]


def test_time_anomalies_are_flagged_at_boundary_values(run):
    legs = [
        leg(1, sched_arr_ts=at("08:00"), actual_dep_ts=None),
        leg(2, -1440),
        leg(3, 1439.99),
        leg(4, None, sched_dep_ts=at("23:59", day=2), sched_arr_ts=None),
        leg(5, None, sched_dep_ts=at("00:00", day=3), sched_arr_ts=None),
    ]
    assert values(run("leg_time_anomalies", legs), "flight_num", "problem") == [
        ("1", "arrival_without_departure"),
        ("1", "scheduled_order"),
        ("2", "departure_day_off"),
        ("5", "off_service_date"),
    ]


def test_null_delays_are_reported_as_on_time_excluded_and_late(run):
    legs = [
        leg(1, None),
        leg(2, 15),
        leg(3, 16),
        leg(4, None, origin="DUB"),
        leg(5, origin="OSL"),
    ]
    assert values(run("unknown_delay_bias", legs).drop("flight_date")) == [
        ("AMS", "3", "1", "66.67", "50.00", "33.33"),
        ("DUB", "1", "1", "100.00", None, "0.00"),
    ]


def test_leg_is_superseded_by_arrival_at_different_destination(run):
    legs = [leg(1, None), leg(1, destination="OSL"), leg("01", None)]
    actual = values(
        run("rerouted_legs", legs), "destination", "destinations", "superseded"
    )
    assert actual == [("BCN", "2", "True"), ("OSL", "2", "False")]


def test_batch_previews_report_upserts_restatements_and_reconciliation(run):
    history = [leg(1, 20), leg(2, None), leg(3, origin="DUB")]
    batch = [
        leg(1, None, id=1),
        leg(2, None, id=2, tail_num="T2"),
        leg(4, origin="OSL", id=3),
    ]
    tables = {FLIGHT_LEGS: history, STAGING: batch, STAGED_BATCHES: batch}
    assert values(run("upsert_change_report", tables)) == [
        ("1", "update", "20", None, "2"),
        ("2", "unchanged", None, None, "0"),
        ("3", "insert", None, "0", "0"),
    ]
    restatements = values(run("kpi_restatements", tables))
    assert restatements == [("2026-02-01", "AMS", "2", "2", "50.00", "100.00")]
    assert values(run("reconcile_archive_with_facts", tables)) == [
        ("2026-02-01", *"1111")
    ]


def test_record_loaded_at_midnight_is_one_day_late(run):
    loads = [(0, None), (0, at("23:59:59")), (30, at("00:00", day=2))]
    records = [
        leg(1, delay, id=n, batch_id=1, created_at=t)
        for n, (delay, t) in enumerate(loads)
    ]
    tables = {STAGED_BATCHES: records}
    day_end_kpis = values(run("kpi_as_of_day_end", tables))
    assert day_end_kpis == [("2026-02-01", "AMS", "1", "100.00", "1", "0.00")]
    lags = values(run("late_data_profile", tables))
    assert lags == [("ZZ", "0", "1", "1", "50.00"), ("ZZ", "1", "1", "1", "100.00")]
    assert values(run("check_unique_legs", tables), "copies", "variants") == [
        ("3", "2")
    ]


def test_unique_legs_are_shuffled_only_as_hashes(run):
    records = [leg(i, batch_id=1) for i in [*range(2_000), 7]]
    duplicates_df = run("check_unique_legs", {STAGED_BATCHES: records})
    assert measure_max_shuffle_rows(duplicates_df) < 50
    assert values(duplicates_df, "flight_num", "copies", "variants") == [
        ("7", "2", "1")
    ]


def test_duplicate_legs_are_matched_by_key_despite_hash_collisions(spark):
    # Spark's hash functions skip nulls, so these two keys collide.
    colliding = [
        leg(1, origin=None, destination="AMS"),
        leg(1, origin="AMS", destination=None),
    ]
    duplicates = [leg(2, delay, id=9, airline=None) for delay in (None, None, 5)] + [
        {},
        {},
    ]
    df = find_duplicate_legs(
        make_dataframe(spark, STAGED_BATCHES, colliding + duplicates)
    )
    assert values(df, "flight_num", "copies", "variants") == [
        ("2", "3", "2"),
        (None, "2", "1"),
    ]
    for valid_legs in ([], [leg(batch_id=1), leg(batch_id=2)]):
        assert (
            values(
                find_duplicate_legs(make_dataframe(spark, STAGED_BATCHES, valid_legs))
            )
            == []
        )


def test_utilization_merges_overlapping_intervals_and_splits_at_midnight(run):
    intervals = [
        (at("08:00"), at("10:00")),
        (at("09:00"), at("09:30")),
        (at("10:00"), at("10:00") + timedelta(seconds=0.3)),
        (at("23:00"), at("00:00", day=3)),
        (at("12:00"), at("12:00")),
    ]
    legs = [
        leg(n, actual_dep_ts=dep, actual_arr_ts=arr)
        for n, (dep, arr) in enumerate(intervals)
    ]
    assert values(run("aircraft_daily_utilization", legs)) == [
        ("T1", "2026-02-01", "4", "180.01"),
        ("T1", "2026-02-02", "1", "1440.00"),
    ]


@pytest.mark.parametrize(
    ("digits", "mean"), [(17, "500000000000000.95"), (20, None), (400, None)]
)
def test_request_is_counted_even_if_duration_overflows(run, digits, mean):
    fast_logs = [
        make_request_log(i, "request_end status=200 durationMs=1") for i in range(19)
    ]
    slow_log = make_request_log(
        "slow", f"request_end status=500 durationMs={10 ** (digits - 1)}"
    )
    tables = {
        REQUEST_LOGS: log(
            *fast_logs, slow_log, json.dumps(slow_log) + ",null] and more"
        )
    }
    latency_df = run("request_latency_by_day", tables).drop("log_date", "endpoint")
    assert values(latency_df) == [("20", "0", "1", mean, "1.00")]
    traces = values(
        run("request_traces", tables), "failed_requests", "unfinished_requests"
    )
    assert traces == [("1", "0")]


def test_run_publishes_latest_upload_as_of_its_last_start(run):
    load_times = {"a": 1, "b": 3, "c": 3, "d": 4, "e": 8}
    uploads = [
        make_request_log(key, "request_end status=200 durationMs=1", s)
        for key, s in load_times.items()
    ]
    steps = [
        ("x", "start", 2),
        ("x", "start", 3),
        ("x", "success", 5),
        ("y", "start", 6),
    ]
    runs = [
        {
            "jobRunId": n,
            "message": f"transform_{step}",
            "timestamp": f"2026-03-09T02:00:0{s}+0200",
        }
        for n, step, s in steps
    ]
    df = run(
        "overwritten_uploads", {REQUEST_LOGS: log(*uploads), TRANSFORM_LOGS: log(*runs)}
    )
    assert values(df, "request_key", "fate", "job_run_id") == [
        ("a", "overwritten", None),
        ("b", "overwritten", None),
        ("c", "published", "x"),
        ("d", "overwritten", None),
        ("e", "waiting", None),
    ]


def test_cube_aggregates_over_legs_and_distinguishes_empty_codes_from_subtotals(run):
    legs = [leg(1, 15), leg(2, 16), leg(3, None, "2026-03-31", airline="")]
    cube_df = run("punctuality_cube", legs)
    assert values(cube_df.where("grain IN (3, 5, 7)")) == [
        ("3", "2026-02-01", None, None, "2", "15.50", "50.00"),
        ("3", "2026-03-01", None, None, "1", "0.00", "100.00"),
        ("5", None, "", None, "1", "0.00", "100.00"),
        ("5", None, "ZZ", None, "2", "15.50", "50.00"),
        ("7", None, None, None, "3", "10.33", "66.67"),
    ]


def test_leg_with_actual_departure_or_arrival_is_not_cancelled(run):
    legs = [leg(1, None), leg(2, actual_arr_ts=None), leg(3, actual_dep_ts=None)]
    actual = values(run("airline_completion_by_day", legs))
    assert actual == [("2026-02-01", "ZZ", "3", "1", "1", "66.67")]


def test_tied_airports_share_rank_and_rank_change_is_null_after_date_gap(run):
    flights = [
        (1, "A", 0),
        (1, "B", 0),
        (1, "C", 16),
        (2, "A", 16),
        (2, "C", 0),
        (3, "B", 0),
    ]
    legs = [
        leg(1, delay, f"2026-02-0{day}", origin=airport)
        for day, airport, delay in flights
    ]
    assert values(run("airport_rank_moves", legs).drop("on_time_pct")) == [
        ("2026-02-01", "A", "1", None),
        ("2026-02-01", "B", "1", None),
        ("2026-02-01", "C", "3", None),
        ("2026-02-02", "A", "2", "-1"),
        ("2026-02-02", "C", "1", "2"),
        ("2026-02-03", "B", "1", None),
    ]


def test_connected_components_are_computed_per_airline(run):
    routes = [("ZZ", "C", "B"), ("ZZ", "A", "B"), ("ZZ", "D", "D"), ("YY", "D", "C")]
    legs = [
        leg(delay=None, airline=code, origin=src, destination=dst)
        for code, src, dst in routes
    ]
    assert values(run("route_network_components", legs)) == [
        ("YY", "C", "C", "2"),
        ("YY", "D", "C", "2"),
        ("ZZ", "A", "A", "3"),
        ("ZZ", "B", "A", "3"),
        ("ZZ", "C", "A", "3"),
        ("ZZ", "D", "D", "1"),
    ]


def test_earliest_arrival_requires_thirty_minute_connections_and_may_use_more_legs(run):
    flights = [
        ("HUB", "A", "08:00", "09:00"),
        ("HUB", "B", "18:00", "19:00"),
        ("HUB", "D", "08:00", "08:00"),
        ("A", "B", "09:30", "10:00"),
        ("A", "C", "09:29:59", "10:00"),
        ("B", "HUB", "11:00", "12:00"),
    ]
    legs = [
        leg(origin=src, destination=dst, actual_dep_ts=at(dep), actual_arr_ts=at(arr))
        for src, dst, dep, arr in flights
    ]
    assert values(run("earliest_arrival_from_hub", legs)) == [
        ("2026-02-01", "A", "2026-02-01 09:00:00", "1"),
        ("2026-02-01", "B", "2026-02-01 10:00:00", "1"),
    ]


def test_frequent_late_routes_exclude_routes_below_minimum_share(run):
    late_counts = {"BCN": 2000, "OSL": 3, "RIX": 1}
    legs = [
        leg(n, 16, destination=dst)
        for dst in late_counts
        for n in range(late_counts[dst])
    ]
    result_df = run(
        "approx_frequent_late_routes", [*legs, leg("on time", 15, destination="RIX")]
    )
    assert values(result_df) == [
        ("AMS", "BCN", "2000", "2004"),
        ("AMS", "OSL", "3", "2004"),
    ]


def test_invalid_line_reports_first_error_and_field_profile_counts_all_errors(run):
    lines = upload(
        1,
        csv_line(leg(origin="AMS      ")) + ",extra",
        " \r",
        csv_line(leg(delay=None, origin="AMSTER")),
        csv_line(leg(delay=None)),
        csv_line(leg(sched_arr_ts="2026-02-01 24:00:00")),
        csv_line(leg(flight_date="2026-02-30")),
        "2026-02-01,ZZ",
    )
    assert values(run("csv_line_errors", {UPLOAD_LINES: lines}).drop("upload_id")) == [
        ("3", "10", "4", "too_long"),
        ("4", "10", "7", "empty_value"),
        ("5", "10", "8", "bad_time"),
        ("6", "10", "1", "bad_date"),
        ("7", "2", None, "too_few_fields"),
    ]
    profile_df = run("csv_field_profile", {UPLOAD_LINES: lines}).where(
        "field_no IN (4, 7)"
    )
    assert values(profile_df.drop("upload_id")) == [
        ("4", "6", "1", "0", "1", "3", "9"),
        ("7", "6", "1", "2", "0", "2", "19"),
    ]


def test_resent_uploads_match_on_line_frequencies_regardless_of_order(run):
    received = {1: "09:00", 2: "08:00", 3: "07:00", 4: "08:00", 5: "06:00"}
    contents = {
        1: ["a", "a", "b"],
        2: ["b\r", "", " a", "a"],
        3: ["a", "b", "b"],
        4: "aba",
        5: " ",
    }
    tables = {
        FLIGHT_UPLOADS: [
            {"upload_id": n, "received_at": at(time)} for n, time in received.items()
        ],
        UPLOAD_LINES: [
            line for n, lines in contents.items() for line in upload(n, *lines)
        ],
    }
    assert values(run("resent_uploads", tables)) == [
        ("1", "3", "2", "True"),
        ("2", "3", "2", "False"),
        ("3", "3", "3", "False"),
        ("4", "3", "2", "True"),
    ]


def test_route_labels_collide_across_history_and_archive_but_not_across_dates(run):
    route_a = {"origin": "A-B", "destination": "C"}
    route_b = {"origin": "A", "destination": "B-C"}
    tables = {
        FLIGHT_LEGS: [leg(1, **route_a), leg(1, day="2026-02-02", **route_a)],
        STAGED_BATCHES: [leg(1, **route_a), leg(2, **route_a), leg(1, **route_b)],
    }
    assert values(run("check_kpi_keys", tables)) == [
        ("2026-02-01", "A", "B-C", "A-B-C", "1", "2"),
        ("2026-02-01", "A-B", "C", "A-B-C", "2", "2"),
    ]


def test_batch_is_rejected_for_duplicate_keys_within_batch_or_delay_overflow(run):
    batches = {1: [leg(1), leg(1), leg(2)], 2: [leg(2, 2**31 - 1)], 3: [leg(2, 2**31)]}
    records = [
        {**record, "batch_id": n} for n, batch in batches.items() for record in batch
    ]
    actual = values(run("check_archived_batches", {STAGED_BATCHES: records}))
    assert actual == [("1", "repeated_key", "1"), ("3", "out_of_range", "1")]


def test_double_bookings_include_every_leg_overlapping_a_long_leg(run):
    intervals = [
        ("08:00", "14:00"),
        ("09:00", "10:00"),
        ("11:00", "12:00"),
        ("14:00", "15:00"),
    ]
    legs = [
        leg(dep, actual_dep_ts=at(dep), actual_arr_ts=at(arr)) for dep, arr in intervals
    ]
    actual = values(
        run("aircraft_double_bookings", legs), "flight_num", "airborne_until"
    )
    assert actual == [
        ("09:00", "2026-02-01 14:00:00"),
        ("11:00", "2026-02-01 14:00:00"),
    ]


def test_code_variants_report_most_frequent_spelling_and_case_fold_only_ascii(run):
    legs = [
        leg(origin="ams", destination="ams", airline="zz", tail_num="é"),
        leg(origin=' "AMS', destination="ZZ", airline="ZZ", tail_num="É"),
    ]
    assert values(run("code_spelling_variants", legs)) == [
        ("airline", "ZZ", "ZZ", "1", "ZZ"),
        ("airline", "zz", "ZZ", "1", "ZZ"),
        ("airport", ' "AMS', "AMS", "1", "ams"),
        ("airport", "ams", "AMS", "2", "ams"),
    ]


def test_step_metrics_deduplicate_log_lines_but_keep_retries(run):
    end_event = {
        "jobRunId": "x",
        "message": "step_end",
        "step": "refresh_fact",
        "durationMs": 7,
    }
    first_attempt = end_event | {"timestamp": "2026-01-01T01:00:00+0200", "rows": -1}
    retry = end_event | {"timestamp": "soon", "rows": 3}
    lines = log(
        first_attempt, first_attempt, retry, json.dumps(retry | {"rows": 4})[:-1]
    )
    assert values(run("step_metrics_from_logs", {TRANSFORM_LOGS: lines})) == [
        ("x", "refresh_fact", "2025-12-31 23:00:00", None, "7"),
        ("x", "refresh_fact", None, "3", "7"),
    ]


def test_successful_retry_overrides_failed_outcome(run):
    def make_event(run_id: str, message: str, **fields) -> dict:
        return {"jobRunId": run_id, "message": message, **fields}

    lines = log(
        *(
            make_event("x", "transform_start", timestamp=time)
            for time in ("1", "1", "2")
        ),
        *(make_event("x", "transform_end", durationMs=ms) for ms in (5, 7)),
        make_event("x", "transform_failed"),
        make_event("x", "transform_success"),
        make_event("y", "step_start", step="kpi_delay_by_route_day"),
        make_event("y", "step_end", step="refresh_fact", durationMs=9),
        make_event("z", "transform_failed"),
    )
    assert values(run("transform_run_outcomes", {TRANSFORM_LOGS: lines})) == [
        ("x", "2", "succeeded", None, "12"),
        ("y", "0", "unfinished", "kpi_delay_by_route_day", None),
        ("z", "0", "failed", None, None),
    ]


def test_skewed_key_is_reduced_before_shuffle(spark, monkeypatch, configure):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    record = leg(batch_id=1, created_at=at("08:00"))
    columns = {name: lit(str(value)) for name, value in record.items()}
    copies_df = STAGED_BATCHES.conform(
        spark.range(60_000, numPartitions=4).withColumns(columns)
    )
    materialized_df = scratch.materialize(copies_df, "copies")
    assert measure_max_shuffle_rows(find_duplicate_legs(materialized_df)) <= 4
    skewed_df = with_delays(
        materialized_df.withColumn("flight_num", col("id").cast("string"))
    )
    assert measure_max_shuffle_rows(draw_audit_sample(skewed_df)) <= 4 * 400
