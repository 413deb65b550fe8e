"""Tests that compare skew-resistant operators with brute-force reference implementations."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from offblock import scratch
from offblock.operators.distribution import summarize_distribution
from offblock.operators.graphs import connected_components, page_rank
from offblock.operators.kpis import delay_by_route_day, on_time_by_airport_day
from offblock.operators.sequences import Sequences
from offblock.reports import queries, sql
from offblock.reports.connections import count_connections
from offblock.schemas import FLIGHT_LEGS, ROUTE, TIME_COLUMNS
from offblock.sources.datasets import read_legs
from tests.support import (
    assert_same_rows,
    leg,
    get_physical_plan,
    run_sql,
    measure_max_shuffle_rows,
    write_dataset,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Build 60,000 rows where one hot key holds a third, nearly all tied on `moment`."""
    is_hot_key = col("id") < 20_000
    return spark.range(60_000).select(
        when(is_hot_key, -1).otherwise(col("id") % 5_000).alias("group"),
        when(is_hot_key & (col("id") > 5), 0).otherwise(xxhash64("id")).alias("moment"),
        "id",
        nullif(F.abs(F.hash("id")) % 1_000, col("id") % 1_000).alias("value"),
        when(col("id") % 3 == 0, col("id")).alias("sparse"),
    )


def test_sequences_match_native_window_functions(skewed):
    amount = coalesce("value", lit(0))
    row_filter = ~col("id").between(2_000, 15_000)
    sequences = (
        Sequences.of(skewed, ["group"], ["moment", "id"])
        .with_previous("previous", col("sparse"))
        .where(row_filter)
        .with_next("next", col("sparse"))
        .with_running_sum("sum", amount)
        .with_running_min("min", -col("sparse") % 997)
        .with_total("total", amount)
    )
    window = Window.partitionBy("group").orderBy("moment", "id")
    expected = (
        skewed.withColumn("previous", lag("sparse").over(window))
        .where(row_filter)
        .withColumn("next", lead("sparse").over(window))
        .withColumn("sum", F.sum(amount).over(window))
        .withColumn("min", F.min(-col("sparse") % 997).over(window))
        .withColumn("total", F.sum(amount).over(Window.partitionBy("group")))
    )
    assert sequences.has_cuts
    assert_same_rows(sequences.rows, expected)


def test_sequences_distribute_hot_key_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sequences = Sequences.of(skewed, ["group"], ["moment", "id"]).with_running_sum(
        "n", lit(1)
    )
    result = sequences.rows.withColumn("task", spark_partition_id()).toPandas()
    assert result[result.group == -1].task.value_counts(normalize=True).max() < 0.35


def test_sequences_without_skew_use_one_shuffle_and_no_joins(skewed):
    sequences = Sequences.of(skewed.where("group >= 0"), ["group"], ["id"])
    plan = get_physical_plan(
        sequences.with_previous("a", col("id")).with_total("b", lit(1)).rows
    )
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_weighted_distribution_matches_expanded_values(spark):
    rng = Random(3)
    rows = [
        {
            "group": group,
            "delay": rng.randint(-20, 10**group),
            "copies": rng.randint(1, 9),
        }
        for group in range(8)
        for _ in range(1 + group**2)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    for actual in summarize_distribution(
        df, ["group"], col("delay"), col("copies")
    ).collect():
        delays = [
            r["delay"]
            for r in rows
            if r["group"] == actual.group
            for _ in range(r["copies"])
        ]
        assert actual["count"] == len(delays)
        assert float(actual.mean) == pytest.approx(np.mean(delays), abs=0.005001)
        assert float(actual.p90) == pytest.approx(np.percentile(delays, 90), abs=1e-6)


@pytest.mark.parametrize("crowded_above", [0, 12])
@pytest.mark.usefixtures("cut_small_groups")
def test_sweep_line_connection_counts_match_self_join(
    spark, awkward_dataset, crowded_above
):
    counts = count_connections(read_legs(spark, awkward_dataset), crowded_above)
    assert_same_rows(counts, run_sql(sql.MISSED_CONNECTIONS, awkward_dataset))


@pytest.fixture(scope="module")
def hub_dataset(tmp_path_factory) -> str:
    """Write 2,000 legs for one hub on one day, with tied, null and widely spread timestamps."""
    rng, legs = Random(3), []
    for flight_num in range(2_000):
        scheduled = datetime(2026, 3, 8) + timedelta(minutes=rng.randrange(600))
        actual = (
            None
            if flight_num % 7 == 0
            else scheduled + timedelta(minutes=rng.randrange(-20, 200))
        )
        route = dict(zip(ROUTE, rng.sample(["HUB", f"P{rng.randrange(20)}"], 2)))
        legs.append(
            leg(
                flight_num,
                day="2026-03-08",
                **route,
                **dict(zip(TIME_COLUMNS, [scheduled, actual] * 2)),
            )
        )
    return write_dataset(tmp_path_factory.mktemp("hub"), {FLIGHT_LEGS: legs})


def test_sweep_line_avoids_row_explosion_at_busy_airport(spark, hub_dataset):
    counts = count_connections(read_legs(spark, hub_dataset))
    assert measure_max_shuffle_rows(counts) <= 2_000
    assert_same_rows(counts, run_sql(sql.MISSED_CONNECTIONS, hub_dataset))


def test_splitting_airport_across_tasks_preserves_connections(
    spark, hub_dataset, monkeypatch
):
    monkeypatch.setattr("offblock.reports.connections.MOVEMENTS_PER_TASK", 300)
    counts = count_connections(read_legs(spark, hub_dataset))
    assert_same_rows(counts, run_sql(sql.MISSED_CONNECTIONS, hub_dataset))


def test_connected_components_handles_long_chains(spark):
    shuffled = Random(5).sample(range(100), 100)
    chains = {
        "sorted": [range(150)],
        "shuffled": [shuffled[:70], shuffled[70:], [200, 200]],
    }
    edges = [
        {"graph": graph, "source": source, "target": target}
        for graph, paths in chains.items()
        for path in paths
        for source, target in pairwise(path)
    ]
    components = connected_components(
        spark.createDataFrame(pa.Table.from_pylist(edges)), ["graph"]
    )
    expected = {
        (graph, node, min(path))
        for graph in chains
        for path in chains[graph]
        for node in path
    }
    assert sorted(components.collect()) == sorted(expected)


def exact_page_rank(edges: list[dict]) -> dict:
    node_index = defaultdict(lambda: len(node_index))
    indexed_edges = [
        (node_index[edge["source"]], node_index[edge["target"]], edge["weight"])
        for edge in edges
    ]
    weights = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in indexed_edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(node_index), 0.15 / len(node_index))
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix.T, teleport_probs
    )
    return dict(zip(node_index, scores, strict=True))


def test_delay_centrality_matches_exact_page_rank(spark, small_dataset):
    statement = f"""
        SELECT origin AS source, destination AS target,
               (delay > 15 AND origin <> destination)::INT AS weight
        FROM {sql.LEGS}"""
    expected = exact_page_rank(run_sql(statement, small_dataset).to_pylist())
    scores = dict(queries.airport_delay_centrality(spark, small_dataset).collect())
    assert scores == pytest.approx(expected, abs=1e-9)


def test_page_rank_converges_on_a_long_cycle_with_a_tail(spark):
    path = [*range(40), 20]
    edges = [{"source": a, "target": b, "weight": 1} for a, b in pairwise(path)]
    edges.append({"source": 98, "target": 99, "weight": 0})
    scores = page_rank(
        spark.createDataFrame(pa.Table.from_pylist(edges)), tolerance=1e-5
    )
    assert dict(scores.collect()) == pytest.approx(exact_page_rank(edges), abs=1e-5)


@pytest.mark.parametrize(
    ("kpi", "shuffles"), [(on_time_by_airport_day, 1), (delay_by_route_day, 2)]
)
def test_kpis_use_predicate_pushdown_and_column_pruning(
    spark, small_dataset, kpi, shuffles, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        kpi(read_legs(spark, small_dataset)).where("flight_date = '2026-01-15'")
    )
    assert plan.count("Exchange") == shuffles
    assert "EqualTo(flight_date,2026-01-15)" in plan
    assert not [
        name for name in ("airline", "tail_num", "actual_arr_ts") if name in plan
    ]


def test_join_side_is_broadcast_only_within_row_limit(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 10)
    for row_count, is_broadcast in ((10, True), (11, False)):
        joined = spark.range(100).join(
            scratch.materialize_join_side(spark.range(row_count), "side"), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined), joined.count()) == (
            is_broadcast,
            row_count,
        )
