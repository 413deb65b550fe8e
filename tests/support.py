"""Helpers for building small test inputs and comparing results with DuckDB."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from offblock import schemas
from offblock.schemas import FLIGHT_COLUMNS, Table

DATASET_TABLES = (
    schemas.FLIGHT_LEGS,
    schemas.STAGING,
    schemas.STAGED_BATCHES,
    schemas.FLIGHT_UPLOADS,
    schemas.UPLOAD_LINES,
    schemas.KPI_REQUESTS,
    schemas.REQUEST_LOGS,
    schemas.TRANSFORM_LOGS,
)
CSV_HEADER = "day,carrier,number,from,to,due_out,out,due_in,in,aircraft"

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def leg(
    flight_num: object = 1, delay: float | None = 0, day: str = "2026-02-01", **columns
) -> dict:
    """Build a flight leg scheduled from 08:00 to 10:00 and delayed by ``delay`` minutes."""
    sched_dep_ts = datetime.fromisoformat(f"{day} 08:00")
    sched_arr_ts = sched_dep_ts + timedelta(hours=2)
    return {
        "flight_date": date.fromisoformat(day),
        "airline": "ZZ",
        "flight_num": str(flight_num),
        "origin": "AMS",
        "destination": "BCN",
        "sched_dep_ts": sched_dep_ts,
        "actual_dep_ts": (
            None if delay is None else sched_dep_ts + timedelta(minutes=delay)
        ),
        "sched_arr_ts": sched_arr_ts,
        "actual_arr_ts": (
            None if delay is None else sched_arr_ts + timedelta(minutes=delay)
        ),
        "tail_num": "T1",
        **columns,
    }


def csv_line(flight: Mapping) -> str:
    """Format a flight leg as a line of a CSV upload."""
    return ",".join(
        "" if flight[name] is None else str(flight[name]) for name in FLIGHT_COLUMNS
    )


def write_csv(path: Path, *flights: Mapping) -> str:
    """Write a CSV upload with a header and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([CSV_HEADER, *map(csv_line, flights)]) + "\n")
    return str(path)


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema. A missing ``id`` defaults to the row index."""
    rows_with_ids = [{"id": index, **row} for index, row in enumerate(rows)]
    return spark.createDataFrame(make_arrow_table(table, rows_with_ids), table.ddl)


def write_dataset(data_dir: Path, tables: Mapping[Table, Sequence[Mapping]]) -> str:
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    for table in DATASET_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect rows as sorted tuples of strings (preserving nulls) for concise assertions."""
    selected_df = df.select(*columns) if columns else df
    rows = [
        tuple(None if v is None else str(v) for v in row)
        for row in selected_df.collect()
    ]
    return sorted(rows, key=repr)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables of a dataset."""
    with duckdb.connect() as connection:
        for name in (table.name for table in DATASET_TABLES):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, counting duplicates but ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.schema.names == expected_table.schema.names, actual_table.schema
    assert actual_table.schema.types == expected_table.schema.types, actual_table.schema
    extra = _counted(actual_table) - _counted(expected_table)
    missing = _counted(expected_table) - _counted(actual_table)
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"


def _counted(table: pa.Table) -> Counter:
    return Counter(tuple(row.values()) for row in table.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_shuffle_rows(df: DataFrame) -> int:
    """Run the query and return the maximum number of rows written by any one shuffle."""
    return max(collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten"))


def collect_plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Run the query and return ``metric`` for each physical plan node named ``operator``."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    metric_values = []
    stack = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while stack:
        node = stack.pop()
        if node.nodeName().strip() == operator:
            metric_values.append(node.metrics().apply(metric).value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return metric_values
