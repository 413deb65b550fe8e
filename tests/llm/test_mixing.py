"""Tests for mix targets (against iterative redistribution) and systematic sampling guarantees."""

from collections import Counter, defaultdict
from itertools import cycle
from math import ceil, floor

import pytest
from pyspark.sql.functions import spark_partition_id

from offblock.llm import mixing, queries
from offblock.llm.mixing import mix, plan_mix
from tests.llm import support
from tests.llm.support import documents
from tests.support import get_physical_plan


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, cycle((5, 2, 1)))), {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        over_cap = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def assert_valid_plan(rows: list) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        group, rate = by_source[source], round(target / max(sizes[source], 1), 9)
        assert {row.source_size for row in group} == {sizes[source]}
        assert [row.target for row in group] == pytest.approx([target] * len(group))
        assert {row.copies for row in group} <= {floor(rate), ceil(rate)}
        assert abs(sum(row.copies for row in group) - rate * len(group)) < 1
        sampled_size = sum(row.size * row.copies for row in group)
        assert abs(sampled_size - target) <= max(row.size for row in group)


@pytest.fixture(scope="module")
def uneven(spark):
    counts = {"Z": 3, "big": 600, "small": 12, "ｚ": 150, "😀": 90, None: 40}
    rows = [
        (doc_id, "word " * (1 + doc_id % 7 * 9), "en", source)
        for source, count in counts.items()
        for doc_id in range(count)
    ]
    edge_cases = [(None, text, None, "big") for text in support.EDGE_CASE_TEXTS] + [
        (1, None, "en", "hollow")
    ]
    return documents(spark, rows + rows[5:25] + edge_cases)


def test_handles_capped_empty_and_null_sources(uneven):
    plan_df = plan_mix(support.with_colliding_columns(uneven), (5, 2, 1))
    rows = plan_df.collect()
    assert len(rows) == uneven.count() and "Python" not in get_physical_plan(plan_df)
    assert all(row.size == len(support.split_words(row.text)) for row in rows)
    assert {row.copies for row in rows if row.source == "Z"} == {3}
    assert_valid_plan(rows)
    support.assert_colliding_columns_unchanged(rows)


def test_mix_matches_plan_after_repartition_and_varies_with_seed(uneven):
    planned = Counter()
    for row in plan_mix(uneven, (5, 2, 1)).collect():
        planned[row[:5]] += row.copies
    assert (
        Counter(map(tuple, mix(uneven.repartition(3), (5, 2, 1)).collect())) == planned
    )
    assert Counter(map(tuple, mix(uneven, (5, 2, 1), seed=1).collect())) != planned


def test_splits_skewed_duplicates_across_partitions_without_changing_sample(
    uneven, monkeypatch, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates_df = documents(
        uneven.sparkSession, [(None, "page not found", "en", "big")] * 2000
    )
    df = support.with_colliding_columns(uneven.union(duplicates_df)).repartition(16)

    def get_plan_and_max_partition_size() -> tuple[Counter, int]:
        rows = (
            plan_mix(df, (5, 2, 1)).withColumn("task", spark_partition_id()).collect()
        )
        return Counter(row[:-1] for row in rows), max(
            Counter(row.task for row in rows).values()
        )

    expected, max_size_before = get_plan_and_max_partition_size()
    monkeypatch.setattr(mixing, "MAX_CELL_ROWS", 100)
    actual, max_size_after = get_plan_and_max_partition_size()
    assert actual == expected and max_size_after < 1000 < max_size_before


def test_supports_named_weights_and_fractional_total(spark):
    rows = [
        (n, "a b c d", "en", source) for source in ("x", "y", None) for n in range(50)
    ]
    plan_df = plan_mix(documents(spark, rows), {"x": 1, None: 2}, total=0.5)
    totals = plan_df.groupBy("source", "target").sum("copies").collect()
    assert set(map(tuple, totals)) == {("x", 100, 25), (None, 200, 50), ("y", 0, 0)}


@pytest.mark.parametrize(
    ("texts", "taken"), [([], 0), ([None, " "], 0), (["ab " * 500_000], 1)]
)
def test_handles_empty_input_and_blank_or_long_texts(spark, texts, taken):
    assert mix(documents(spark, texts), (5, 2, 1)).count() == taken


def test_rejects_negative_weights(uneven):
    with pytest.raises(ValueError):
        plan_mix(uneven, (1, -1))


def test_query_meets_source_targets(spark, medium_dataset):
    rows = queries.source_mix(spark, medium_dataset).collect()
    assert len(rows) == len(support.table_rows(medium_dataset, "documents"))
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_valid_plan(rows)
