"""Daily KPI aggregations over facts, or any flight legs with a ``dep_delay_min`` column.

A leg with a null delay is counted with a delay of 0, and is therefore on time. Results use wide
types, so that a value that would overflow a stored column can be reported instead of failing a
cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from offblock.functions.delays import delay_or_zero, on_time_pct
from offblock.functions.text import route_label
from offblock.operators.distribution import summarize_distribution
from offblock.schemas import ROUTE, ROUTE_KPI


def departure_delay_stats(
    facts: DataFrame, group_cols: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute flight count and mean/p90 departure delay per group. ``weight`` is legs per row."""
    return summarize_distribution(
        facts, group_cols, delay_or_zero(), weight
    ).withColumnsRenamed(
        {"count": "flights", "mean": "avg_dep_delay_min", "p90": "p90_dep_delay_min"}
    )


def delay_by_route_day(facts: DataFrame) -> DataFrame:
    """Aggregate departure delay by service date and directed airport pair, across airlines.

    Grouping happens before labelling, so two pairs with the same route label remain separate rows.
    """
    stats = departure_delay_stats(facts, ["flight_date", *ROUTE])
    return stats.withColumn("route", route_label()).select(*ROUTE_KPI.columns)


def on_time_by_airport_day(facts: DataFrame) -> DataFrame:
    """Compute the departure count and on-time percentage per service date and origin."""
    return facts.groupBy("flight_date", col("origin").alias("airport")).agg(
        count("*").alias("flights"), on_time_pct().alias("on_time_pct")
    )
