"""Schema definitions for the input datasets and the core warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LEG_KEY = ("flight_date", "airline", "flight_num", "origin", "destination")
TIME_COLUMNS = ("sched_dep_ts", "actual_dep_ts", "sched_arr_ts", "actual_arr_ts")
ROUTE = ("origin", "destination")

KEY_COLUMNS = {"flight_date": "date", **dict.fromkeys(LEG_KEY[1:], "string")}
LEG_COLUMNS = {**KEY_COLUMNS, **dict.fromkeys(TIME_COLUMNS, "timestamp_ntz")}
# The ten fields of a flight CSV line, in order.
FLIGHT_COLUMNS = {**LEG_COLUMNS, "tail_num": "string"}

# Maximum length of each string column, in characters.
MAX_TEXT_LENGTHS = {
    "airline": 10,
    "flight_num": 10,
    "origin": 5,
    "destination": 5,
    "tail_num": 20,
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their Spark SQL types, key and storage layout.

    ``partition_by`` is the date partition column, and ``sort_by`` is the sort order within each
    file of a partition.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order, cast to their declared types."""
        return df.selectExpr(
            [f"CAST({name} AS {dtype})" for name, dtype in self.columns.items()]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        untyped_df = spark.range(0).selectExpr(
            [f"NULL AS {name}" for name in self.columns]
        )
        return self.conform(untyped_df).limit(0)


STAGING = Table(
    "stg_flights",
    {"id": "bigint", **FLIGHT_COLUMNS, "created_at": "timestamp_ntz"},
    key=("id",),
)
FACTS = Table(
    "fact_flight_leg",
    {**LEG_COLUMNS, "dep_delay_min": "int", "arr_delay_min": "int"},
    key=LEG_KEY,
    partition_by="flight_date",
    sort_by=ROUTE,
)
ROUTE_KPI = Table(
    "kpi_delay_by_route_day",
    {
        "flight_date": "date",
        "route": "string",
        "flights": "int",
        "avg_dep_delay_min": "decimal(10,2)",
        "p90_dep_delay_min": "decimal(10,2)",
    },
    key=("flight_date", "route"),
    partition_by="flight_date",
)
AIRPORT_KPI = Table(
    "kpi_on_time_by_airport_day",
    {
        "flight_date": "date",
        "airport": "string",
        "flights": "int",
        "on_time_pct": "decimal(5,2)",
    },
    key=("flight_date", "airport"),
    partition_by="flight_date",
)
CORE_TABLES = (STAGING, FACTS, ROUTE_KPI, AIRPORT_KPI)

FLIGHT_LEGS = Table(
    "flight_legs",
    FLIGHT_COLUMNS,
    key=LEG_KEY,
    partition_by="flight_date",
    sort_by=ROUTE,
)
STAGED_BATCHES = Table(
    "staged_batches",
    {
        "id": "bigint",
        "batch_id": "bigint",
        **FLIGHT_COLUMNS,
        "created_at": "timestamp_ntz",
    },
    key=("id",),
)
FLIGHT_UPLOADS = Table(
    "flight_uploads",
    {"upload_id": "bigint", "file_name": "string", "received_at": "timestamp_ntz"},
    key=("upload_id",),
)
UPLOAD_LINES = Table(
    "upload_lines",
    {"upload_id": "bigint", "line_no": "bigint", "line_text": "string"},
    key=("upload_id", "line_no"),
)
KPI_REQUESTS = Table(
    "kpi_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "endpoint": "string",
        "date_text": "string",
    },
    key=("request_id",),
)
REQUEST_LOGS = Table("request_logs", {"container": "string", "line_text": "string"})
TRANSFORM_LOGS = Table("transform_logs", {"container": "string", "line_text": "string"})
