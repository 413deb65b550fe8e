"""Transform job: atomically upsert staging into the facts and rebuild both KPI tables."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from offblock.functions.text import ROUTE_SEPARATOR
from offblock.operators.constraints import (
    Refused,
    enforce_constraints,
    enforce_and_count_by_date,
    filter_by_routes,
    find_at_risk_routes,
)
from offblock.operators.facts import upsert, with_delays
from offblock.operators.kpis import delay_by_route_day, on_time_by_airport_day
from offblock.plans.run_log import Run, RunLog, Stopped
from offblock.schemas import AIRPORT_KPI, CORE_TABLES, FACTS, ROUTE_KPI, STAGING, Table
from offblock.scratch import cached
from offblock.sources.warehouse import Draft, Release, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class KpiSpec:
    """A KPI table, its aggregation over the facts, and a predicate for possible duplicate keys.

    A spec without ``may_repeat`` skips constraint checks, because its table holds only counts and
    percentages grouped by its own key.
    """

    table: Table
    compute: Callable[[DataFrame], DataFrame]
    may_repeat: Callable[[], Column] | None = None


# Two airport pairs can only share a route label if one of their codes contains the separator.
ROUTE_KPI_SPEC = KpiSpec(
    ROUTE_KPI,
    delay_by_route_day,
    may_repeat=lambda: col("route").like(f"%{ROUTE_SEPARATOR}%{ROUTE_SEPARATOR}%"),
)
AIRPORT_KPI_SPEC = KpiSpec(AIRPORT_KPI, on_time_by_airport_day)
KPIS = (ROUTE_KPI_SPEC, AIRPORT_KPI_SPEC)

FACT_STEP = "refresh_fact"
STEPS = (FACT_STEP, *(kpi.table.name for kpi in KPIS))

# Name of the stream that maintains a warehouse's KPI tables from its own separate facts.
KPI_STREAM = "upload_service"

Steps = dict[str, Callable[[Draft], int]]


@dataclass(frozen=True)
class TransformResult:
    """Result of a transform: the rows written per step, or the failed step and its cause."""

    run_id: str | None
    rows_written: dict[str, int] = field(default_factory=dict)
    failed_step: str | None = None
    cause: str | None = None

    @property
    def exit_code(self) -> int:
        """0 if the run was published and 1 if its data was rejected."""
        return 0 if self.cause is None else 1


def create_tables(warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES) -> None:
    """Create any missing ``tables``, by default the staging, fact and KPI tables."""
    draft = warehouse.draft()
    missing = [table for table in tables if not draft.has(table)]
    for table in missing:
        draft.create(table)
    if missing:
        draft.publish()


def load_history(
    warehouse: Warehouse, legs: DataFrame, kpis: Sequence[KpiSpec] = KPIS
) -> None:
    """Load historical legs, one row per leg key, as the fact table and build ``kpis`` from it.

    The history is not validated. If a KPI table's constraints fail, the error is logged and that
    table is left empty.
    """
    draft = warehouse.draft()
    facts = with_delays(legs)
    draft.replace(FACTS, facts)
    for kpi in kpis:
        try:
            write_kpi(draft, kpi, facts)
        except Refused as error:
            logger.error("Refused: %s", error)
            draft.replace(kpi.table, kpi.table.empty(warehouse.spark))
    draft.publish()


def upsert_staged(draft: Draft, check_routes: bool = False) -> int:
    """Upsert staging into the facts and return the number of rows inserted or updated.

    Only the staged date partitions are rewritten. Raises ``Refused`` before writing if a key is
    null or duplicated, or a delay overflows int. With ``check_routes``, also raises if a staged or
    stale date would violate the route KPI constraints.
    """
    batch = with_delays(draft.read(STAGING))
    counts_by_date = enforce_and_count_by_date(FACTS, batch)
    batch = FACTS.conform(batch)
    if check_routes:
        affected_facts = upsert(
            draft.read(FACTS, {*counts_by_date, *find_stale_dates(draft, ROUTE_KPI)}),
            batch,
        )
        if (at_risk_routes := find_at_risk_routes(affected_facts)) is not None:
            enforce_constraints(
                ROUTE_KPI,
                delay_by_route_day(filter_by_routes(affected_facts, at_risk_routes)),
            )
    draft.replace(
        FACTS, upsert(draft.read(FACTS, counts_by_date), batch), counts_by_date
    )
    return sum(counts_by_date.values())


def write_kpi(
    draft: Draft, kpi: KpiSpec, facts: DataFrame, dates: Collection[str] | None = None
) -> int:
    """Overwrite a KPI table, or only its ``dates`` partitions, with KPIs computed from ``facts``.

    Returns the number of rows written. Raises ``Refused`` before writing if a key is duplicated or
    a value overflows its column type.
    """
    if kpi.may_repeat is None:
        return draft.replace(kpi.table, kpi.compute(facts), dates)
    with cached(kpi.compute(facts)) as kpi_df:
        enforce_constraints(kpi.table, kpi_df, kpi.may_repeat())
        return draft.replace(kpi.table, kpi_df, dates)


def find_stale_dates(release: Release, table: Table) -> list[str]:
    """Return the dates whose facts changed or were deleted since their KPIs were computed."""
    kpi_versions = release.last_changed(table)
    fact_versions = release.last_changed(FACTS)
    changed_dates = {
        date
        for date, version in fact_versions.items()
        if version > kpi_versions.get(date, 0)
    }
    return sorted(changed_dates | (kpi_versions.keys() - fact_versions.keys()))


def refresh_kpi(draft: Draft, kpi: KpiSpec, incremental: bool = False) -> int:
    """Rebuild a KPI table from the draft's facts, or only its stale dates if ``incremental``.

    Both modes produce the same table, because a date's KPIs depend only on that date's facts.
    """
    dates = find_stale_dates(draft, kpi.table) if incremental else None
    return write_kpi(draft, kpi, draft.read(FACTS, dates), dates)


def build_kpi_steps(incremental: bool = False) -> Steps:
    """Build the steps that refresh both KPI tables from the facts."""
    return {
        kpi.table.name: partial(refresh_kpi, kpi=kpi, incremental=incremental)
        for kpi in KPIS
    }


def run_steps(
    draft: Draft, steps: Steps, run: Run | None = None, stop_after: str | None = None
) -> TransformResult:
    """Apply named steps to a draft, record them in the run log, and publish if all succeed.

    A constraint violation is returned as a failed result. Any other error is logged and re-raised.
    For restart testing, ``Stopped`` is raised after the ``stop_after`` step has written.
    """
    if KPI_STREAM in draft.stream_batches:
        raise ValueError(
            f"The KPIs at {draft.warehouse.location} belong to a stream of uploads."
        )
    run = run or Run()
    log = RunLog(draft.warehouse, run)
    try:
        with log:
            for name, step in steps.items():
                log.step(name, partial(step, draft))
                if name == stop_after:
                    raise Stopped(run.run_id)
            draft.publish()
    except Refused as error:
        return TransformResult(run.run_id, failed_step=log.open_step, cause=str(error))
    return TransformResult(run.run_id, log.rows_written)


def transform(
    warehouse: Warehouse,
    run: Run | None = None,
    incremental: bool = False,
    stop_after: str | None = None,
) -> TransformResult:
    """Upsert staging into the facts, rebuild both KPI tables, and publish all three atomically.

    A failed or killed run publishes nothing and is safe to rerun. With ``incremental``, the cost
    scales with the dates in the batch rather than the size of the history, and all constraints
    are checked before anything is written.
    """
    steps = {
        FACT_STEP: partial(upsert_staged, check_routes=incremental),
        **build_kpi_steps(incremental),
    }
    return run_steps(warehouse.draft(), steps, run, stop_after)


def refresh_facts(warehouse: Warehouse, run: Run | None = None) -> TransformResult:
    """Upsert staging into the facts, deferring the KPI refresh to a later transform."""
    return run_steps(warehouse.draft(), {FACT_STEP: upsert_staged}, run)


def rebuild_kpi(
    warehouse: Warehouse, kpi: KpiSpec, facts: DataFrame
) -> TransformResult:
    """Rebuild one KPI table from ``facts``. A constraint violation leaves the table unchanged."""
    return run_steps(
        warehouse.draft(), {kpi.table.name: partial(write_kpi, kpi=kpi, facts=facts)}
    )
