"""Serve the stored KPI tables through date lookups, batch lookups and exports."""

import datetime
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, min_by, struct, when

from offblock.functions.temporal import ISO_DATE, iso_date
from offblock.operators.ranking import with_rank
from offblock.schemas import AIRPORT_KPI, ROUTE_KPI, Table
from offblock.scratch import broadcast_if_small
from offblock.sources.filesystem import Folder
from offblock.sources.jdbc import Database
from offblock.sources.json_lines import write_json_lines
from offblock.sources.warehouse import Release, Warehouse

# Date partitions up to this size are ranked in a single task to avoid a shuffle.
MAX_SINGLE_TASK_BYTES = 16 << 20


@dataclass(frozen=True)
class Lookup:
    """A KPI endpoint that serves one date's ``item`` rows in descending ``score`` order."""

    endpoint: str
    table: Table
    item: str
    score: str

    @property
    def name(self) -> str:
        """The last path segment of the endpoint."""
        return self.endpoint.rpartition("/")[2]


DELAY_BY_ROUTE = Lookup("/kpis/delay-by-route", ROUTE_KPI, "route", "avg_dep_delay_min")
ON_TIME_BY_AIRPORT = Lookup(
    "/kpis/on-time-by-airport", AIRPORT_KPI, "airport", "on_time_pct"
)
LOOKUPS = (DELAY_BY_ROUTE, ON_TIME_BY_AIRPORT)


def service_date(date: datetime.date | str | None) -> datetime.date:
    """Parse a date parameter. Raises ``ValueError`` unless it is a valid ``yyyy-MM-dd`` date."""
    if not re.fullmatch(ISO_DATE, str(date)):
        raise ValueError(f"Expected a date as yyyy-MM-dd, but got {date!r}")
    return datetime.date.fromisoformat(str(date))


def look_up_kpis(
    warehouse: Warehouse, lookup: Lookup, date: datetime.date | str
) -> DataFrame:
    """Return one date's KPI rows sorted by rank (``place``), reading only that date's partition.

    Returns no rows for a date without flights. Raises ``MissingTableError`` if the table is absent.
    """
    dates = [service_date(date).isoformat()]
    release = warehouse.current().require(lookup.table)
    kpis = release.read(lookup.table, dates)
    folders = release.folders(lookup.table, dates)
    if (
        sum(Folder(warehouse.spark, folder).size() for folder in folders)
        > MAX_SINGLE_TASK_BYTES
    ):
        return with_rank(kpis, ["flight_date"], lookup.score).orderBy(
            "place", lookup.item
        )
    rank = F.rank().over(Window.partitionBy("flight_date").orderBy(desc(lookup.score)))
    return kpis.coalesce(1).withColumn("place", rank).orderBy("place", lookup.item)


def get_all_lookup_results(warehouse: Warehouse) -> DataFrame:
    """Return each ``lookup``'s results for all dates, with the route or airport as ``item``."""
    release = _get_serving_release(warehouse)
    routes, airports = (
        with_rank(release.read(lookup.table), ["flight_date"], lookup.score)
        .withColumnRenamed(lookup.item, "item")
        .withColumn("lookup", lit(lookup.name.replace("-", "_")))
        for lookup in LOOKUPS
    )
    results = routes.unionByName(airports, allowMissingColumns=True)
    return results.select("lookup", *results.drop("lookup", "place").columns, "place")


def export_kpis(warehouse: Warehouse, folder: str) -> None:
    """Write both KPI tables from the same release as JSON Lines to ``<folder>/<table name>``."""
    release = _get_serving_release(warehouse)
    for lookup in LOOKUPS:
        write_json_lines(release.read(lookup.table), f"{folder}/{lookup.table.name}")


def copy_kpis(warehouse: Warehouse, database: Database) -> None:
    """Overwrite both KPI tables in a serving database, for downstream services to query."""
    release = _get_serving_release(warehouse)
    for lookup in LOOKUPS:
        database.replace_rows(lookup.table, release.read(lookup.table))


def resolve_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the HTTP status, result row count and top result for each lookup request.

    Results are summarized once per stored date and endpoint, however often they are requested.
    The summaries are small enough to broadcast, so a frequently requested date causes no skew.
    """
    release = _get_serving_release(warehouse)
    results = reduce(
        DataFrame.union,
        (_summarize_lookup_results(release, lookup) for lookup in LOOKUPS),
    )
    result_count = sum(len(release.last_changed(lookup.table)) for lookup in LOOKUPS)

    status = (
        when(~col("endpoint").isin([lookup.endpoint for lookup in LOOKUPS]), 404)
        .when(col("flight_date").isNull(), 400)
        .otherwise(200)
    )
    return (
        requests.withColumn("flight_date", iso_date(col("date_text")))
        .join(
            broadcast_if_small(results, result_count),
            ["endpoint", "flight_date"],
            "left",
        )
        .select(
            "request_id",
            status.alias("status"),
            when(status == 200, coalesce("answer_rows", lit(0))).alias("answer_rows"),
            "top_item",
            "top_value",
        )
    )


def _get_serving_release(warehouse: Warehouse) -> Release:
    return warehouse.current().require(*(lookup.table for lookup in LOOKUPS))


def _summarize_lookup_results(release: Release, lookup: Lookup) -> DataFrame:
    return (
        release.read(lookup.table)
        .groupBy(lit(lookup.endpoint).alias("endpoint"), "flight_date")
        .agg(
            count("*").alias("answer_rows"),
            min_by(lookup.item, struct(-col(lookup.score), lookup.item)).alias(
                "top_item"
            ),
            F.max(lookup.score).cast("decimal(10,2)").alias("top_value"),
        )
    )
