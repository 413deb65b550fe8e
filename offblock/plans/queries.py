"""End-to-end runs of the batch jobs on a dataset directory.

Each function creates a new warehouse in the cluster's shared directory, runs a job against it and
returns the published result. The input dataset is never modified.
"""

from collections.abc import Iterable, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from offblock.functions.delays import delay_or_zero
from offblock.operators.csv_lines import EMPTY_TIMES_ALLOWED, FREE_FORM
from offblock.operators.facts import get_latest_records
from offblock.operators.receipts import RECEIPTS, build_receipts
from offblock.plans.backfill import REPLAYED_FACTS, load_backlog, replay_archive
from offblock.plans.ingest import (
    VALID_LINES,
    ingest_files,
    stage_uploads_in_turn,
    stage_valid_lines,
)
from offblock.plans.lookups import (
    DELAY_BY_ROUTE,
    LOOKUPS,
    ON_TIME_BY_AIRPORT,
    resolve_requests,
    export_kpis,
    look_up_kpis,
    service_date,
)
from offblock.plans.repair import repair_codes
from offblock.plans.run_log import Run, Stopped, run_log_events
from offblock.plans.transform import (
    AIRPORT_KPI_SPEC,
    FACT_STEP,
    KPIS,
    ROUTE_KPI_SPEC,
    STEPS,
    KpiSpec,
    create_tables,
    load_history,
    rebuild_kpi,
    refresh_facts,
    transform,
)
from offblock.schemas import (
    AIRPORT_KPI,
    CORE_TABLES,
    FACTS,
    FLIGHT_COLUMNS,
    FLIGHT_LEGS,
    FLIGHT_UPLOADS,
    KPI_REQUESTS,
    ROUTE_KPI,
    STAGED_BATCHES,
    STAGING,
)
from offblock.scratch import new_folder
from offblock.sources.datasets import (
    read_archived_uploads,
    read_legs,
    read_table,
    restore_upload_files,
)
from offblock.sources.jdbc import Database, get_session_database
from offblock.sources.json_lines import read_json_lines
from offblock.sources.uploads import read_uploads
from offblock.sources.warehouse import Warehouse, round_trip_table

DEFAULT_DATE = "2026-01-15"


def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid CSV uploads as one batch and return the staging table."""
    warehouse = Warehouse.scratch(spark)
    ingest_files(warehouse, restore_upload_files(spark, data_dir))
    return warehouse.read(STAGING).select(*FLIGHT_COLUMNS)


def ingest_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging after a load that also accepts dates such as 01/15/2026 or 15-Jan-2026."""
    warehouse = Warehouse.scratch(spark)
    ingest_files(warehouse, restore_upload_files(spark, data_dir), FREE_FORM)
    return warehouse.read(STAGING).select(*FLIGHT_COLUMNS)


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines, treating empty times as null and rejecting bad lines individually."""
    warehouse = Warehouse.scratch(spark)
    uploads = read_uploads(
        spark, restore_upload_files(spark, data_dir), EMPTY_TIMES_ALLOWED
    )
    stage_valid_lines(warehouse, uploads)
    return warehouse.read(VALID_LINES)


def staging_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads sequentially and return staging, which holds only the last accepted file."""
    warehouse = Warehouse.scratch(spark)
    stage_uploads_in_turn(warehouse, read_archived_uploads(spark, data_dir))
    return warehouse.read(STAGING).select(*FLIGHT_COLUMNS)


def load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, rejection reason and loaded row count for each upload."""
    receipts = build_receipts(read_archived_uploads(spark, data_dir))
    return round_trip_table(RECEIPTS, receipts).drop("received_at")


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rows, initialize the core tables twice, and return their columns and row counts."""
    warehouse = Warehouse.scratch(spark)
    warehouse.store(STAGING, read_table(spark, data_dir, STAGING))
    create_tables(warehouse)
    create_tables(warehouse)
    release = warehouse.current().require(*CORE_TABLES)
    tables = {table.name: release.read(table) for table in CORE_TABLES}
    return _union(
        df.agg(
            lit(name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("table_rows"),
        )
        for name, df in tables.items()
    )


def refresh_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch into the history and return the fact table."""
    warehouse = _create_warehouse_with_history(
        spark, data_dir, read_table(spark, data_dir, STAGING), kpis=()
    )
    refresh_facts(warehouse)
    return warehouse.read(FACTS)


def kpi_delay_by_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored route KPIs: flight count, mean and p90 delay per route and day."""
    return _create_warehouse_with_kpis(spark, data_dir, ROUTE_KPI_SPEC).read(ROUTE_KPI)


def kpi_on_time_by_airport_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored airport KPIs: departures and on-time percentage per airport and day."""
    return _create_warehouse_with_kpis(spark, data_dir, AIRPORT_KPI_SPEC).read(
        AIRPORT_KPI
    )


def run_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full transform and return the rows written and published control totals per step."""
    warehouse = _create_warehouse_with_history(
        spark, data_dir, read_table(spark, data_dir, STAGING), kpis=()
    )
    result = transform(warehouse)
    is_published = lit(result.exit_code == 0)
    control_columns = {
        FACTS: "dep_delay_min",
        ROUTE_KPI: "avg_dep_delay_min",
        AIRPORT_KPI: "on_time_pct",
    }
    return _union(
        warehouse.read(table).agg(
            lit(step).alias("step"),
            lit(result.rows_written.get(step)).cast("bigint").alias("rows_written"),
            when(is_published, count("*")).alias("table_rows"),
            when(is_published, coalesce(F.sum(column), lit(0)))
            .cast("decimal(24,2)")
            .alias("control_total"),
            lit(result.exit_code).alias("exit_code"),
        )
        for step, (table, column) in zip(STEPS, control_columns.items(), strict=True)
    )


def incremental_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route KPIs after an incremental transform; ``refreshed`` flags recomputed dates."""
    warehouse = _create_warehouse_with_history(
        spark, data_dir, read_table(spark, data_dir, STAGING)
    )
    before = warehouse.current()
    transform(warehouse, incremental=True)
    after = warehouse.current()
    refreshed_dates = [
        date
        for date, version in after.last_changed(FACTS).items()
        if version > before.number
    ]
    is_refreshed = col("flight_date").cast("string").isin(refreshed_dates)
    return after.read(ROUTE_KPI).withColumn("refreshed", is_refreshed)


def transform_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport KPIs after a simulated restart, with the flight counts visible before it.

    The first transform is aborted after its fact step writes. The second restarts from the
    warehouse location alone.
    """
    warehouse = _create_warehouse_with_history(
        spark, data_dir, read_table(spark, data_dir, STAGING)
    )
    with suppress(Stopped):
        transform(warehouse, stop_after=FACT_STEP)
    kpis_at_abort = warehouse.read(AIRPORT_KPI).select(
        *AIRPORT_KPI.key, col("flights").alias("flights_at_stop")
    )
    restarted = Warehouse(spark, warehouse.location)
    transform(restarted)
    return restarted.read(AIRPORT_KPI).join(
        kpis_at_abort, list(AIRPORT_KPI.key), "left"
    )


def transform_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each leg's latest archived record and return daily fact and KPI row counts.

    If the archive violates a KPI constraint, the counts reflect the unchanged history and the
    exit code is 1.
    """
    batch = get_latest_records(read_table(spark, data_dir, STAGED_BATCHES), "id")
    warehouse = _create_warehouse_with_history(spark, data_dir, batch)
    result = transform(warehouse)
    release = warehouse.current()
    daily_stats = (
        release.read(FACTS)
        .groupBy("flight_date")
        .agg(
            count("*").alias("fact_rows"),
            F.sum(delay_or_zero()).alias("dep_delay_total"),
        )
    )
    for name, table in {"route_rows": ROUTE_KPI, "airport_rows": AIRPORT_KPI}.items():
        counts = release.read(table).groupBy("flight_date").agg(count("*").alias(name))
        daily_stats = daily_stats.join(counts, "flight_date", "left").fillna(0, name)
    return daily_stats.select(
        "flight_date",
        "fact_rows",
        "route_rows",
        "airport_rows",
        "dep_delay_total",
        lit(result.exit_code).alias("exit_code"),
    )


def transform_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log after transforming staging, the full archive and its latest records."""
    archive = read_table(spark, data_dir, STAGED_BATCHES)
    batches = (
        read_table(spark, data_dir, STAGING),
        archive,
        get_latest_records(archive, "id"),
    )
    warehouse = Warehouse.scratch(spark)
    load_history(warehouse, read_table(spark, data_dir, FLIGHT_LEGS), kpis=())
    for run_number, batch in enumerate(batches, start=1):
        warehouse.store(STAGING, batch)
        transform(warehouse, Run(f"run-{run_number}"))
    return run_log_events(warehouse)


def repair_fact_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize airline and airport codes and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    load_history(warehouse, read_table(spark, data_dir, FLIGHT_LEGS), kpis=())
    repair_codes(warehouse)
    return warehouse.read(FACTS)


def uploads_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from all uploads and return the route KPI table."""
    warehouse = Warehouse.scratch(spark)
    upload_metadata = read_table(spark, data_dir, FLIGHT_UPLOADS)
    load_backlog(warehouse, restore_upload_files(spark, data_dir), upload_metadata)
    return warehouse.read(ROUTE_KPI)


def replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived staging batches and return the rebuilt facts with their batch IDs."""
    warehouse = Warehouse.scratch(spark)
    replay_archive(warehouse, read_table(spark, data_dir, STAGED_BATCHES))
    return warehouse.read(REPLAYED_FACTS)


def delay_by_route(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Return the stored route KPIs for ``date``, ordered by mean departure delay descending."""
    day = service_date(date)
    return look_up_kpis(
        _create_warehouse_with_kpis(spark, data_dir, ROUTE_KPI_SPEC),
        DELAY_BY_ROUTE,
        day,
    )


def on_time_by_airport(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE
) -> DataFrame:
    """Return the stored airport KPIs for ``date``, ordered by on-time percentage descending."""
    day = service_date(date)
    return look_up_kpis(
        _create_warehouse_with_kpis(spark, data_dir, AIRPORT_KPI_SPEC),
        ON_TIME_BY_AIRPORT,
        day,
    )


def answer_kpi_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response status, row count and top row for each recorded KPI request."""
    requests = read_table(spark, data_dir, KPI_REQUESTS)
    return resolve_requests(
        _create_warehouse_with_kpis(spark, data_dir, *KPIS), requests
    )


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the KPI tables and return the JSON object written for each row."""
    export_dir = new_folder(spark, "export")
    export_kpis(_create_warehouse_with_kpis(spark, data_dir, *KPIS), export_dir)
    return _union(
        read_json_lines(
            spark, f"{export_dir}/{lookup.table.name}", lookup.table
        ).select(
            lit(lookup.table.name).alias("kpi"),
            "flight_date",
            col(lookup.item).alias("item"),
            "json_text",
        )
        for lookup in LOOKUPS
    )


def date_route_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legs partitioned by date, with each file sorted by route, and read them back."""
    return round_trip_table(FLIGHT_LEGS, read_table(spark, data_dir, FLIGHT_LEGS))


def jdbc_roundtrip(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table_name: str = STAGING.name,
) -> DataFrame:
    """Overwrite a database table with the staged batch twice, then read it back."""
    database = database or get_session_database(spark)
    staged = read_table(spark, data_dir, STAGING)
    database.replace_rows(STAGING, staged, table_name)
    database.replace_rows(STAGING, staged, table_name)
    return database.read(spark, STAGING, table_name)


def _create_warehouse_with_history(
    spark: SparkSession, data_dir: str, batch: DataFrame, kpis: Sequence[KpiSpec] = KPIS
) -> Warehouse:
    """Create a warehouse with the dataset's history published and ``batch`` in staging."""
    warehouse = Warehouse.scratch(spark)
    load_history(warehouse, read_table(spark, data_dir, FLIGHT_LEGS), kpis)
    warehouse.store(STAGING, batch)
    return warehouse


def _create_warehouse_with_kpis(
    spark: SparkSession, data_dir: str, *kpis: KpiSpec
) -> Warehouse:
    """Create a warehouse with only the given KPI tables, built from the dataset's history."""
    warehouse = Warehouse.scratch(spark)
    create_tables(warehouse, [kpi.table for kpi in kpis])
    for kpi in kpis:
        rebuild_kpi(warehouse, kpi, read_legs(spark, data_dir))
    return warehouse


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
