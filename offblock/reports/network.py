"""Route network analysis: delay centrality, connected components and daily reachability."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    least,
    lit,
    struct,
    when,
)

from offblock.functions.delays import is_late
from offblock.functions.temporal import minutes
from offblock.operators.graphs import connected_components, page_rank
from offblock.reports.connections import MIN_CONNECTION_MIN
from offblock.schemas import LEG_COLUMNS, ROUTE, Table
from offblock.scratch import (
    broadcast_if_small,
    materialize_join_side,
    materialize,
    materialize_measuring,
)
from offblock.sources.warehouse import round_trip_table

_ROUTE_TO_EDGE_COLUMNS = {"origin": "source", "destination": "target"}
_FLOWN_LEGS = Table(
    "flown_legs",
    {
        name: LEG_COLUMNS[name]
        for name in ("flight_date", *ROUTE, "actual_dep_ts", "actual_arr_ts")
    },
    partition_by="flight_date",
    sort_by=("origin",),
)


def compute_delay_centrality(facts: DataFrame) -> DataFrame:
    """Score each airport by PageRank over the routes, weighted by their late departures."""
    propagates_delay = is_late() & (col("origin") != col("destination"))
    edges = facts.groupBy(*_ROUTE_TO_EDGE_COLUMNS).agg(
        count_if(propagates_delay).alias("weight")
    )
    return page_rank(
        edges.withColumnsRenamed(_ROUTE_TO_EDGE_COLUMNS)
    ).withColumnRenamed("node", "airport")


def find_airline_components(legs: DataFrame) -> DataFrame:
    """Assign each airline's airports to connected components, labeled by lowest airport code."""
    components = connected_components(
        legs.withColumnsRenamed(_ROUTE_TO_EDGE_COLUMNS), ["airline"]
    )
    components = materialize(components, "members")
    sizes = components.groupBy("airline", "component").agg(
        F.count("*").alias("component_airports")
    )
    return components.join(
        materialize_join_side(sizes, "sizes"), ["airline", "component"]
    ).select("airline", col("node").alias("airport"), "component", "component_airports")


def find_busiest_origin(legs: DataFrame) -> str | None:
    """Return the airport with the most departures (lowest code on ties), or None if no legs."""
    top_row = legs.groupBy("origin").count().orderBy(desc("count"), "origin").first()
    return top_row and top_row.origin


def find_earliest_arrivals(legs: DataFrame, hub: str | None) -> DataFrame:
    """Find the earliest arrival and fewest legs from ``hub`` to each airport per service date.

    Each iteration extends journeys by one leg from the frontier: the airports whose arrival time
    improved in the previous iteration. Arriving earlier never loses a connection, so one timestamp
    per airport is enough state. The legs are written once, partitioned by date, and each iteration
    reads only the dates that can still improve.
    """
    is_flown = col("actual_arr_ts") > col("actual_dep_ts")
    flown_legs = round_trip_table(
        _FLOWN_LEGS, legs.where(is_flown & (col("destination") != lit(hub)))
    )
    is_hub_departure = col("origin") == lit(hub)
    reached = (
        flown_legs.where(is_hub_departure)
        .groupBy("flight_date", col("destination").alias("airport"))
        .agg(F.min("actual_arr_ts").alias("earliest_arr_ts"))
        .withColumns({"fewest_legs": lit(1), "improved": lit(True)})
    )
    active_date = when(col("improved"), col("flight_date").cast("string"))
    frontier_metrics = struct(count_if("improved"), collect_set(active_date))
    for leg_count in count(2):
        reached, (frontier_size, active_dates) = materialize_measuring(
            reached, "reached", frontier_metrics
        )
        if not frontier_size:
            break
        frontier = reached.where("improved").withColumnRenamed("airport", "origin")
        connecting_legs = (
            flown_legs.where(~is_hub_departure & col("flight_date").isin(active_dates))
            .join(
                broadcast_if_small(frontier, frontier_size), ["flight_date", "origin"]
            )
            .where(
                col("actual_dep_ts")
                >= col("earliest_arr_ts") + minutes(MIN_CONNECTION_MIN)
            )
        )
        reached = _merge_arrivals(reached, connecting_legs, leg_count)
    return reached.drop("improved")


def _merge_arrivals(
    reached: DataFrame, connecting_legs: DataFrame, leg_count: int
) -> DataFrame:
    """Merge arrivals from ``connecting_legs``, flagging new or earlier ones as ``improved``."""
    arrivals = connecting_legs.select(
        "flight_date", col("destination").alias("airport"), "actual_arr_ts"
    )
    previous_earliest = F.min("earliest_arr_ts")
    earliest = least(previous_earliest, F.min("actual_arr_ts"))
    return (
        reached.unionByName(arrivals, allowMissingColumns=True)
        .groupBy("flight_date", "airport")
        .agg(
            earliest.alias("earliest_arr_ts"),
            coalesce(F.min("fewest_legs"), lit(leg_count)).alias("fewest_legs"),
            (~earliest.eqNullSafe(previous_earliest)).alias("improved"),
        )
    )
