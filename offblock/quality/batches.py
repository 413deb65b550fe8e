"""Validate staged batches and preview their changes without applying them."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    struct,
    when,
    xxhash64,
)

from offblock.functions.arithmetic import percentage
from offblock.functions.delays import is_on_time
from offblock.functions.text import ROUTE_SEPARATOR, route_label
from offblock.operators.constraints import (
    count_violations,
    is_out_of_range,
    find_duplicate_keys,
)
from offblock.operators.facts import (
    get_latest_records,
    filter_to_batch_dates,
    upsert,
    with_delays,
)
from offblock.operators.key_filter import KeyBloomFilter
from offblock.plans.transform import KPIS
from offblock.schemas import FACTS, LEG_KEY, ROUTE, ROUTE_KPI, TIME_COLUMNS
from offblock.scratch import materialize_measuring


def find_duplicate_legs(staged_batches: DataFrame) -> DataFrame:
    """Find duplicate leg keys in each batch. ``variants`` counts their distinct timestamp sets."""
    key_columns = ["batch_id", *LEG_KEY]
    return (
        _find_duplicate_candidates(staged_batches, key_columns)
        .groupBy(*key_columns, *TIME_COLUMNS)
        .count()
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .where(col("copies") > 1)
    )


def _find_duplicate_candidates(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return all duplicate-key rows and a few false positives, shuffling only the key hashes."""
    hashed = df.withColumn("key_hash", xxhash64(*key_columns))
    duplicates = find_duplicate_keys(hashed, ["key_hash"]).select("key_hash")
    duplicates, hash_count = materialize_measuring(
        duplicates, "repeated-hashes", count("*")
    )
    return KeyBloomFilter(duplicates, hash_count).candidates(hashed).drop("key_hash")


def find_route_key_collisions(legs: DataFrame) -> DataFrame:
    """Find airport pairs that share a route label on a date, such as (A-B, C) and (A, B-C)."""
    candidates = (
        legs.where(concat(*ROUTE).contains(ROUTE_SEPARATOR)).select(*LEG_KEY).distinct()
    )
    # The number of pairs per label is bounded by its length, so window partitions stay small.
    label_window = Window.partitionBy("flight_date", "route")
    return (
        candidates.groupBy("flight_date", *ROUTE, route_label().alias("route"))
        .agg(count("*").alias("legs"))
        .withColumn("pairs", count("*").over(label_window))
        .where(col("pairs") > 1)
    )


def find_out_of_range_delays(staged_batches: DataFrame) -> DataFrame:
    """Find records whose delay would overflow the ``fact`` table or the route ``kpi`` table."""
    delay = col("dep_delay_min")
    kpi_delay = delay.try_cast(ROUTE_KPI.columns["avg_dep_delay_min"])
    failing_table = when(is_out_of_range(FACTS), "fact").when(
        delay.isNotNull() & kpi_delay.isNull(), "kpi"
    )
    return (
        with_delays(staged_batches)
        .select(
            "id",
            "batch_id",
            "dep_delay_min",
            "arr_delay_min",
            failing_table.alias("breaks"),
        )
        .where(col("breaks").isNotNull())
    )


def dry_run(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Count checked rows and constraint violations per table for a full transform of a batch.

    A real transform stops at the first failed check. This reports all violations at once,
    including those on dates outside the batch.
    """
    staged = with_delays(batch)
    merged = upsert(facts.select(*FACTS.columns), staged)
    rows_by_table = {FACTS: staged, **{kpi.table: kpi.compute(merged) for kpi in KPIS}}
    return reduce(
        DataFrame.union, (count_violations(*pair) for pair in rows_by_table.items())
    )


def preview_upsert(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify each staged row as insert, update or unchanged, and count timestamps it nulls."""
    existing = filter_to_batch_dates(facts, batch).select(
        *LEG_KEY, struct(*TIME_COLUMNS).alias("old"), "dep_delay_min"
    )
    staged = with_delays(batch).withColumnRenamed("dep_delay_min", "new_dep_delay_min")
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("old") == struct(*TIME_COLUMNS), "unchanged")
        .otherwise("update")
    )
    nulled_flags = (
        (col("old")[column].isNotNull() & col(column).isNull()).cast("int")
        for column in TIME_COLUMNS
    )
    return staged.join(existing, list(LEG_KEY), "left").select(
        "id",
        change_type.alias("effect"),
        col("dep_delay_min").cast("bigint").alias("old_dep_delay_min"),
        "new_dep_delay_min",
        sum(nulled_flags).alias("times_erased"),
    )


def preview_restatements(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the old and new values of published airport KPIs that a batch would change."""
    existing = filter_to_batch_dates(facts, batch).select(
        *LEG_KEY, is_on_time().alias("was_on_time")
    )
    staged = get_latest_records(
        with_delays(batch).select(*LEG_KEY, "id", is_on_time().alias("is_on_time")),
        "id",
    )
    old_flights = count("was_on_time")
    new_flights = count("*")
    new_on_time_flights = count_if(coalesce("is_on_time", "was_on_time"))
    return (
        existing.join(staged, list(LEG_KEY), "full")
        .groupBy("flight_date", col("origin").alias("airport"))
        .agg(
            old_flights.cast("int").alias("old_flights"),
            new_flights.cast("int").alias("new_flights"),
            percentage(count_if("was_on_time"), old_flights).alias("old_on_time_pct"),
            percentage(new_on_time_flights, new_flights).alias("new_on_time_pct"),
        )
        .where("old_flights > 0")
        .where("old_flights != new_flights OR old_on_time_pct != new_on_time_pct")
    )
