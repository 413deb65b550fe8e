"""Tests for KPI lookups, JDBC export and the CLI."""

import json
from datetime import date, datetime

import pytest

from offblock.cli import main
from offblock.plans import lookups
from offblock.plans.lookups import DELAY_BY_ROUTE, ON_TIME_BY_AIRPORT, look_up_kpis
from offblock.plans.transform import load_history
from offblock.schemas import FLIGHT_LEGS, ROUTE_KPI, STAGING
from offblock.sources.jdbc import URL_SETTING, get_session_database
from offblock.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_dataframe, leg, write_csv


@pytest.fixture(scope="module")
def served(spark) -> Warehouse:
    delays = {"OSL": 30, "DUB": 30, "AMS": -1, "ZRH": 45}
    legs = [leg(delay=delay, origin=origin) for origin, delay in delays.items()]
    warehouse = Warehouse.scratch(spark)
    load_history(
        warehouse, make_dataframe(spark, FLIGHT_LEGS, [*legs, leg(day="2026-02-20")])
    )
    return warehouse


@pytest.mark.parametrize("most_bytes", [lookups.MAX_SINGLE_TASK_BYTES, 0])
def test_route_lookup_ranks_worst_first_and_reads_one_partition(
    served, monkeypatch, most_bytes
):
    monkeypatch.setattr(lookups, "MAX_SINGLE_TASK_BYTES", most_bytes)
    result_df = look_up_kpis(served, DELAY_BY_ROUTE, "2026-02-01")
    ranking = [(row.place, row.route) for row in result_df.collect()]
    assert ranking == [(1, "ZRH-BCN"), (2, "DUB-BCN"), (2, "OSL-BCN"), (4, "AMS-BCN")]
    assert all("flight_date=2026-02-01" in path for path in result_df.inputFiles())


def test_airport_lookup_ranks_best_first(served):
    result_df = look_up_kpis(served, ON_TIME_BY_AIRPORT, date(2026, 2, 1))
    ranking = [(row.place, row.airport) for row in result_df.collect()]
    assert ranking == [(1, "AMS"), (2, "DUB"), (2, "OSL"), (2, "ZRH")]


def test_lookup_is_empty_for_date_without_legs(served):
    assert look_up_kpis(served, DELAY_BY_ROUTE, "2026-02-02").isEmpty()


@pytest.mark.parametrize(
    "text", [None, "", "20260201", "2026-02-30", "2026-2-1", "2026-02-01 "]
)
def test_lookup_rejects_missing_or_malformed_date(served, text):
    with pytest.raises(ValueError):
        look_up_kpis(served, DELAY_BY_ROUTE, text)


def test_replace_rows_preserves_table_definition(spark):
    database = get_session_database(spark)
    database.replace_rows(
        STAGING, make_dataframe(spark, STAGING, [leg(1), leg(2)]), "copy"
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().execute('CREATE INDEX by_origin ON copy ("origin")')

    dst_gap_ts = datetime(2026, 3, 8, 2, 30, 0, 1)
    df = make_dataframe(
        spark, STAGING, [leg("03 ", None, origin="😀" * 5, created_at=dst_gap_ts)]
    )
    database.replace_rows(STAGING, df, "copy")

    assert_same_rows(database.read(spark, STAGING, "copy"), df)
    assert (
        connection.getMetaData().getIndexInfo(None, None, "COPY", False, False).next()
    )
    connection.close()


def test_kpi_table_round_trips_through_jdbc(spark, served):
    database = get_session_database(spark)
    assert main(["export", served.location, database.url]) == 0
    assert_same_rows(database.read(spark, ROUTE_KPI), served.read(ROUTE_KPI))


def test_database_url_is_read_from_session_config(spark, configure):
    configure(URL_SETTING, "jdbc:derby:memory:named")
    assert get_session_database(spark).url == "jdbc:derby:memory:named"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed output."""

    def run_command(*args) -> tuple[int, list[dict]]:
        exit_code = main([str(arg) for arg in args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_cli_computes_kpis_from_csv_end_to_end(run, tmp_path):
    root = tmp_path / "tables"
    csv_path = write_csv(tmp_path / "legs.csv", leg(1, 20), leg(2, 5))
    assert run("init", root) == (0, [])

    exit_code, (receipt,) = run("ingest", root, csv_path)
    assert (exit_code, receipt["status"], receipt["rows_loaded"]) == (0, "OK", 2)
    assert run("transform", root, "--run-id", "first") == (0, [])

    airport_kpi = {
        "flight_date": "2026-02-01",
        "airport": "AMS",
        "flights": 2,
        "on_time_pct": 50,
    }
    result = run("on-time-by-airport", root, "--date", "2026-02-01")
    assert result == (0, [{**airport_kpi, "place": 1}])
    assert (
        run("delay-by-route", root, "--date", "2026-02-01")[1][0]["p90_dep_delay_min"]
        == 18.5
    )
    assert run("runs", root)[1][0]["outcome"] == "succeeded"
    assert run("repair-codes", root) == (
        0,
        [{"respelled": 0, "merged": 0, "refusal": None}],
    )

    assert run("export", root, tmp_path / "json") == (0, [])
    (export_path,) = tmp_path.glob("json/kpi_on_time_by_airport_day/*.json")
    assert json.loads(export_path.read_text()) == airport_kpi


def test_rejected_upload_or_batch_exits_with_1(run, tmp_path):
    root = tmp_path / "tables"
    csv_path = write_csv(tmp_path / "a.csv", leg(1, None), leg(1, None))
    assert run("ingest", root, csv_path)[0] == 1
    assert run("ingest", root, csv_path, "--allow-empty-times")[0] == 0
    assert run("transform", root)[0] == 1
    with pytest.raises(SystemExit, match="2"):
        run("delay-by-route", root, "--date", "yesterday")


def test_lookups_return_kpis_after_watch_command(run, warehouse, tmp_path):
    write_csv(tmp_path / "inbox" / "legs.csv", leg(1, 20), leg(2, 5))
    assert run("watch", warehouse.location, tmp_path / "inbox", "--once") == (0, [])
    _, (airport_kpi,) = run(
        "on-time-by-airport", warehouse.location, "--date", "2026-02-01"
    )
    _, (route_kpi,) = run("delay-by-route", warehouse.location, "--date", "2026-02-01")
    assert (airport_kpi["on_time_pct"], route_kpi["p90_dep_delay_min"]) == (50, 18.5)


@pytest.mark.parametrize(
    "command", ["transform", "repair-codes", "delay-by-route --date 2026-02-01"]
)
def test_unknown_warehouse_location_exits_with_2(run, tmp_path, command):
    with pytest.raises(SystemExit, match="2"):
        run(*command.split(), tmp_path / "mistyped")
    assert not (tmp_path / "mistyped").exists()


def test_fully_rejected_backlog_preserves_staging_and_exits_with_1(
    spark, run, warehouse, tmp_path
):
    warehouse.store(STAGING, make_dataframe(spark, STAGING, [leg()]))
    assert (
        run("backlog", warehouse.location, write_csv(tmp_path / "a.csv", leg(1, None)))[
            0
        ]
        == 1
    )
    assert warehouse.read(STAGING).count() == 1


def test_cli_runs_query_by_name(run, awkward_dataset):
    exit_code, rows = run("query", "check_numeric_range", awkward_dataset)
    assert (exit_code, sorted(row["breaks"] for row in rows)) == (
        0,
        ["fact", "kpi", "kpi"],
    )
