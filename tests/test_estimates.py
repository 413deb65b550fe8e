"""Tests that compare approximate queries with exact results."""

from math import ceil, floor

import pytest

from offblock.functions.sql import LEGS
from offblock.reports import queries
from offblock.reports.estimates import draw_audit_sample
from offblock.sources.datasets import read_legs
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["awkward_dataset", "large_dataset"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_values(statement: str, data_dir: str) -> dict[tuple, object]:
    """The last column of a statement's rows by the other columns."""
    rows = [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def test_approx_quantiles_have_rank_error_within_one_percent(spark, data_dir):
    delays_by_route = query_exact_values(
        f"SELECT origin, destination, list(delay) FROM {LEGS} GROUP BY ALL", data_dir
    )
    rows = queries.approx_route_delay_quantiles(spark, data_dir).collect()
    assert len(rows) == len(delays_by_route)
    for origin, destination, flight_count, *estimates in rows:
        delays = sorted(delays_by_route[origin, destination])
        assert flight_count == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(floor((quantile - 0.01) * flight_count), 1)
            max_rank = min(ceil((quantile + 0.01) * flight_count) + 1, flight_count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_approx_distinct_aircraft_is_within_five_percent(spark, data_dir):
    statement = """
        SELECT date_trunc('month', flight_date)::DATE, origin, list(tail_num)
        FROM flight_legs WHERE tail_num <> '' GROUP BY ALL"""
    tail_nums = query_exact_values(statement, data_dir)
    rows = queries.approx_distinct_aircraft(spark, data_dir).collect()
    assert len(rows) == len(tail_nums)
    for month, airport, flight_count, aircraft_count in rows:
        assert flight_count == len(tail_nums[month, airport])
        assert aircraft_count == pytest.approx(
            len(set(tail_nums[month, airport])), rel=0.05
        )


def test_on_time_estimate_has_expected_sample_size_and_accuracy(spark, data_dir):
    on_time_by_airport = query_exact_values(
        f"SELECT origin, list(delay <= 15) FROM {LEGS} GROUP BY ALL", data_dir
    )
    rows = queries.sampled_on_time_estimate(spark, data_dir).collect()
    assert len(rows) == len(on_time_by_airport)
    for airport, flight_count, sample_size, estimate in rows:
        on_time_flags = on_time_by_airport[airport,]
        assert (flight_count, sample_size) == (
            len(on_time_flags),
            min(len(on_time_flags), 400),
        )
        error = abs(estimate - 100 * sum(on_time_flags) / flight_count)
        assert error < (1e-9 if sample_size == flight_count else 10)


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, awkward_dataset):
    legs = read_legs(spark, awkward_dataset)
    sample = draw_audit_sample(legs, size=5)
    assert_same_rows(draw_audit_sample(legs.repartition(7), size=5), sample)
    assert not draw_audit_sample(legs, size=5, seed=1).exceptAll(sample).isEmpty()
