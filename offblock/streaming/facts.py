"""Incrementally maintain the fact table and derived KPIs from a stream of leg records.

For each leg, the record with the highest ``id`` wins, however late it arrives. A correction must
therefore retract the previous values, which a watermarked aggregation cannot do. The derived
tables are additive, so updating them only requires the old and new rows of the changed legs.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when, window

from offblock.functions.arithmetic import ratio
from offblock.functions.delays import delay_or_zero, is_late, is_on_time
from offblock.operators.facts import with_delays
from offblock.operators.kpis import departure_delay_stats
from offblock.schemas import AIRPORT_KPI, FACTS, LEG_COLUMNS, ROUTE, Table
from offblock.sources.warehouse import Draft, Warehouse
from offblock.streaming.jobs import StreamJob
from offblock.streaming.tables import ChangeSet, ChangeLog, ChangeHandler

_ROUTE_DAY = {"flight_date": "date", "origin": "string", "destination": "string"}

# Streaming never rejects records, so these tables use wider numeric types and omit the route
# label, which could collide.
LIVE_FACTS = ChangeLog(
    replace(
        FACTS,
        name="live_flight_leg",
        columns={
            **LEG_COLUMNS,
            "dep_delay_min": "bigint",
            "arr_delay_min": "bigint",
            "source_id": "bigint",
        },
    )
)
ROUTE_DELAYS = ChangeLog(
    Table(
        "live_route_delays",
        {**_ROUTE_DAY, "dep_delay_min": "bigint", "legs": "bigint"},
        key=(*_ROUTE_DAY, "dep_delay_min"),
        partition_by="flight_date",
        sort_by=ROUTE,
    ),
    counter="legs",
)
LIVE_ROUTE_KPI = ChangeLog(
    Table(
        "live_delay_by_route_day",
        {
            **_ROUTE_DAY,
            "flights": "int",
            "avg_dep_delay_min": "decimal(18,2)",
            "p90_dep_delay_min": "decimal(18,2)",
        },
        key=tuple(_ROUTE_DAY),
        partition_by="flight_date",
    )
)
LIVE_AIRPORT_KPI = ChangeLog(
    replace(
        AIRPORT_KPI,
        name="live_on_time_by_airport_day",
        columns={**AIRPORT_KPI.columns, "on_time": "int"},
        sort_by=("airport",),
    )
)
DEPARTURE_BOARD = ChangeLog(
    Table(
        "departure_board",
        {
            "window_date": "date",
            "airport": "string",
            "window_start": "timestamp_ntz",
            "departures": "bigint",
            "late_departures": "bigint",
        },
        key=("window_date", "airport", "window_start"),
        partition_by="window_date",
        sort_by=("airport", "window_start"),
    ),
    counter="departures",
)
BOARD_WINDOW = "60 minutes"
BOARD_SLIDE = "30 minutes"


def load_live_history(warehouse: Warehouse, facts: DataFrame) -> None:
    """Seed the live table with historical facts. Streamed records always take precedence."""
    draft = warehouse.draft()
    LIVE_FACTS.record(draft, facts.withColumn("source_id", lit(None)))
    draft.publish()


def live_facts_job(*handlers: ChangeHandler) -> StreamJob:
    """Build the live facts upsert job. ``handlers`` update derived tables in the same release."""

    def get_latest_value(column: str) -> Column:
        return max_by(column, struct("source_id"))

    def upsert_batch(draft: Draft, records: DataFrame) -> None:
        facts = with_delays(records).withColumnRenamed("id", "source_id")
        # Historical rows have a null source_id, so Parquet statistics let lookups skip their files.
        change = LIVE_FACTS.merge(
            draft,
            facts,
            get_latest_value,
            is_followed=bool(handlers),
            prevails=isnotnull("source_id"),
        )
        for handler in handlers:
            handler(change)

    return StreamJob(LIVE_FACTS.table.name, upsert_batch)


def update_route_kpis(change: ChangeSet) -> DataFrame:
    """Merge the changed legs into their routes' delay histograms and return the recomputed KPIs."""
    deltas = change.signed.withColumns(
        {"dep_delay_min": delay_or_zero(), "legs": col("sign")}
    )
    histogram_change = ROUTE_DELAYS.merge(change.draft, deltas, F.sum)
    histograms = ROUTE_DELAYS.matching(
        change.draft, histogram_change.batch, list(_ROUTE_DAY)
    )
    return departure_delay_stats(histograms, list(_ROUTE_DAY), col("legs"))


def update_route_kpi(change: ChangeSet) -> None:
    """Recompute and write the KPIs for each route and day whose delays changed."""
    LIVE_ROUTE_KPI.record(change.draft, update_route_kpis(change))


def update_airport_kpi(change: ChangeSet) -> ChangeSet:
    """Merge the changed legs' count deltas into the daily airport KPIs."""

    def aggregate_column(column: str) -> Column:
        if column != "on_time_pct":
            return F.sum(column)
        # Deltas alone may not give a valid percentage, but they always do with the stored counts.
        return ratio(100 * F.sum("on_time"), F.sum("flights")).try_cast("decimal(5,2)")

    deltas = change.signed.select(
        "flight_date",
        col("origin").alias("airport"),
        col("sign").alias("flights"),
        lit(None).alias("on_time_pct"),
        _sign_if(is_on_time()).alias("on_time"),
    )
    return LIVE_AIRPORT_KPI.merge(change.draft, deltas, aggregate_column)


def update_departure_board(change: ChangeSet) -> None:
    """Retract old departures from the sliding-window counts, on any date, and add the new ones."""
    windows = window("actual_dep_ts", BOARD_WINDOW, BOARD_SLIDE)
    deltas = change.signed.withColumn("window", windows).select(
        col("window.start").cast("date").alias("window_date"),
        col("origin").alias("airport"),
        col("window.start").alias("window_start"),
        col("sign").alias("departures"),
        _sign_if(is_late()).alias("late_departures"),
    )
    DEPARTURE_BOARD.merge(change.draft, deltas, F.sum)


def _sign_if(condition: Column) -> Column:
    return when(condition, col("sign")).otherwise(0)
