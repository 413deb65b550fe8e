"""Tests that compare each query with its reference SQL on typical, edge-case and empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import SparkSession

from offblock.catalog import Query, all_queries
from tests.support import assert_same_rows, get_physical_plan, run_sql

UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_reference_sql(query: Query) -> str | None:
    module_name = query.__module__.replace(".queries", ".sql")
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)


QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
ORDERED_WINDOW_QUERIES = [
    "aircraft_daily_utilization",
    "aircraft_double_bookings",
    "aircraft_turnarounds",
    "airport_departure_backlog",
    "delay_propagation_chains",
    "leg_version_history",
    "overwritten_uploads",
    "wait_after_cancellation",
]
SIZE_CHECKED_JOIN_QUERIES = [
    "earliest_arrival_from_hub",
    "ingest_flights",
    "repair_fact_codes",
    "rerouted_legs",
    "route_network_components",
    "stream_drop_resends",
]


def compare_with_sql(spark: SparkSession, name: str, data_dir: str) -> int:
    """Check for unscalable plan nodes, compare with the reference SQL and return the row count."""
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dir)
    result = QUERIES[name](spark, data_dir)
    assert not [node for node in UNSCALABLE_NODES if node in get_physical_plan(result)]
    assert_same_rows(result, expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def comparisons(
    spark, request, empty_dataset
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since query planning dominates on small input."""
    cases = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    # PySpark's first-stream initialization is not thread-safe, so run one before starting the pool.
    QUERIES["stream_drop_resends"](spark, empty_dataset)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, dataset): pool.submit(
            compare_with_sql, spark.newSession(), name, request.getfixturevalue(dataset)
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize(
    "dataset", ["awkward_dataset", "small_dataset", "empty_dataset"]
)
def test_query_matches_reference_sql(comparisons, dataset, name):
    row_count = comparisons[name, dataset].result()
    assert row_count or dataset != "awkward_dataset"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_reference_sql_handles_empty_input(spark, empty_dataset, name):
    assert QUERIES[name](spark, empty_dataset).collect() == []


@pytest.mark.parametrize("name", ORDERED_WINDOW_QUERIES)
@pytest.mark.usefixtures("cut_small_groups")
def test_splitting_large_groups_preserves_results(spark, awkward_dataset, name):
    assert compare_with_sql(spark, name, awkward_dataset)


@pytest.mark.parametrize("name", SIZE_CHECKED_JOIN_QUERIES)
def test_shuffle_join_fallback_preserves_results(
    spark, awkward_dataset, monkeypatch, configure, name
):
    monkeypatch.setattr("offblock.scratch.MAX_BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert compare_with_sql(spark, name, awkward_dataset)
