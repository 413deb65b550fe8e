"""Reconciliation and change history of the facts, based on the archive of staged records.

A leg's records are ordered by ``id``: a higher ``id`` is more recent, regardless of batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from offblock.functions.arithmetic import percentage
from offblock.functions.delays import is_on_time
from offblock.functions.temporal import days_after_flight
from offblock.operators.facts import get_latest_records, with_delays
from offblock.operators.sequences import Sequences
from offblock.schemas import LEG_COLUMNS, LEG_KEY, TIME_COLUMNS, Table

LEG_VERSIONS = Table(
    "leg_versions",
    {
        "id": "bigint",
        **LEG_COLUMNS,
        "version_no": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    key=("id",),
)


def reconcile(facts: DataFrame, records: DataFrame) -> DataFrame:
    """Count matching, differing and missing legs per date between facts and latest records."""
    stored = facts.select(*LEG_KEY, struct(*TIME_COLUMNS).alias("stored"))
    latest_records = get_latest_records(records.select("id", *LEG_COLUMNS), "id")
    archived = latest_records.select(*LEG_KEY, struct(*TIME_COLUMNS).alias("archived"))
    return (
        stored.join(archived, list(LEG_KEY), "full")
        .groupBy("flight_date")
        .agg(
            count_if(col("archived").isNull()).alias("only_in_facts"),
            count_if(col("stored").isNull()).alias("only_in_archive"),
            count_if(col("stored") == col("archived")).alias("agreeing"),
            count_if(col("stored") != col("archived")).alias("differing"),
        )
    )


def leg_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each leg's times, with validity ranges based on load time.

    A record with the same times as the previous one does not create a new version.
    """
    times = struct(*TIME_COLUMNS)
    updates = records.select("id", *LEG_COLUMNS, col("created_at").alias("valid_from"))
    versions = (
        Sequences.of(updates, LEG_KEY, ["id"])
        .with_previous("previous_times", times)
        .where(~col("previous_times").eqNullSafe(times))
        .with_running_sum("version_no", lit(1))
        .with_next("successor", struct("valid_from"))
    )
    validity_columns = {
        "valid_to": col("successor.valid_from"),
        "is_current": isnull("successor"),
    }
    return LEG_VERSIONS.conform(versions.rows.withColumns(validity_columns))


def compare_day_end_and_final_kpis(records: DataFrame) -> DataFrame:
    """Return the airport KPIs as of the end of each service date alongside their final values."""
    id_if_known_by_day_end = when(days_after_flight() <= 0, col("id"))
    legs = (
        with_delays(records)
        .groupBy(*LEG_KEY)
        .agg(
            max_by(is_on_time(), id_if_known_by_day_end).alias("day_end"),
            max_by(is_on_time(), "id").alias("final"),
        )
    )
    return legs.groupBy("flight_date", col("origin").alias("airport")).agg(
        count("day_end").alias("day_end_flights"),
        percentage(count_if("day_end"), count("day_end")).alias("day_end_on_time_pct"),
        count("final").alias("final_flights"),
        percentage(count_if("final"), count("final")).alias("final_on_time_pct"),
    )


def profile_late_data(records: DataFrame) -> DataFrame:
    """Count records and revisions by airline and ingestion lag, in days after the flight.

    Every record after a leg's first is a revision, so revisions equal records minus first records.
    """
    records_with_lag = records.withColumn("lag_days", days_after_flight())
    first_records = records_with_lag.groupBy(*LEG_KEY).agg(
        min_by("lag_days", "id").alias("lag_days")
    )
    is_record = col("is_record")
    counts = (
        records_with_lag.select("airline", "lag_days", lit(True).alias("is_record"))
        .union(first_records.select("airline", "lag_days", lit(False)))
        .where(col("lag_days").isNotNull())
        .groupBy("airline", "lag_days")
        .agg(
            count_if(is_record).alias("records"),
            (count_if(is_record) - count_if(~is_record)).alias("revisions"),
        )
    )
    airline_window = Window.partitionBy("airline")
    running_total = F.sum("records").over(airline_window.orderBy("lag_days"))
    return counts.withColumn(
        "cumulative_pct",
        percentage(running_total, F.sum("records").over(airline_window)),
    )
