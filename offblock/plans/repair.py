"""Normalize airline and airport codes in the fact table to their canonical spelling.

A corrected upload cannot do this, because an upsert never deletes the key with the old spelling.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    min_by,
    struct,
)

from offblock.plans.run_log import Run
from offblock.plans.transform import TransformResult, build_kpi_steps, run_steps
from offblock.quality.legs import CODE_KINDS, find_spelling_variants
from offblock.schemas import FACTS, LEG_KEY, TIME_COLUMNS
from offblock.scratch import (
    broadcast_if_small,
    materialize_join_side,
    materialize_measuring,
)
from offblock.sources.warehouse import Draft, Warehouse

logger = logging.getLogger(__name__)

REPAIR_STEP = "repair_codes"
CODE_COLUMNS = ("airline", "origin", "destination")


@dataclass(frozen=True)
class RepairResult:
    """Repair outcome, with counts of legs normalized (``respelled``) and duplicates ``merged``."""

    outcome: TransformResult
    respelled: int = 0
    merged: int = 0


def repair_codes(warehouse: Warehouse, run: Run | None = None) -> RepairResult:
    """Replace each code with its most frequent spelling and publish the facts with rebuilt KPIs.

    Legs that then share a key are deduplicated, keeping the one with the most non-null times and
    breaking ties by the lowest original codes. If a KPI constraint fails, nothing is published.
    """
    counts: dict[str, int] = {}

    def rewrite_facts(draft: Draft) -> int:
        counts["respelled"], counts["merged"] = _normalize_fact_codes(draft)
        return counts["respelled"]

    result = run_steps(
        warehouse.draft(), {REPAIR_STEP: rewrite_facts, **build_kpi_steps()}, run
    )
    if result.exit_code:
        return RepairResult(result)
    logger.info("Respelled %(respelled)d legs and merged %(merged)d", counts)
    return RepairResult(result, **counts)


def _normalize_fact_codes(draft: Draft) -> tuple[int, int]:
    """Normalize codes in the draft's facts and return the normalized and merged leg counts.

    Only changed legs and those they collide with are shuffled, and only their date partitions
    are rewritten.
    """
    count_and_dates = struct(count("*"), collect_set(col("flight_date").cast("string")))
    normalized = _get_normalized_legs(draft.read(FACTS))
    normalized, (normalized_count, dates) = materialize_measuring(
        normalized, "moved", count_and_dates
    )
    facts = draft.read(FACTS, dates)
    key = list(LEG_KEY)
    new_keys = normalized.select(*key)
    old_keys = normalized.withColumns(
        {column: col("original")[column] for column in CODE_COLUMNS}
    ).select(*key)

    colliding_legs = facts.join(
        broadcast_if_small(new_keys, normalized_count), key, "left_semi"
    )
    null_time_count = sum(isnull(column).cast("int") for column in TIME_COLUMNS)
    preferred_leg = min_by(struct(*FACTS.columns), struct(null_time_count, "original"))
    deduplicated, merged_count = materialize_measuring(
        normalized.unionByName(
            colliding_legs.withColumn("original", struct(*CODE_COLUMNS))
        )
        .groupBy(*key)
        .agg(preferred_leg.alias("leg"), (count("*") - 1).alias("merged")),
        "survivors",
        coalesce(F.sum("merged"), lit(0)),
    )
    replaced_keys = broadcast_if_small(old_keys.union(new_keys), 2 * normalized_count)
    unchanged = facts.join(replaced_keys, key, "left_anti")
    draft.replace(FACTS, unchanged.unionByName(deduplicated.select("leg.*")), dates)
    return normalized_count, merged_count


def _get_normalized_legs(facts: DataFrame) -> DataFrame:
    """Return only the legs changed by normalization, with their previous codes in ``original``."""
    variants = find_spelling_variants(
        facts.withColumn("tail_num", lit(None).cast("string"))
    )
    non_canonical = materialize_join_side(
        variants.where("spelling != usual_spelling"), "spellings"
    )
    legs = facts.withColumn("original", struct(*CODE_COLUMNS))
    for column in CODE_COLUMNS:
        code_mapping = non_canonical.where(col("kind") == CODE_KINDS[column]).select(
            col("spelling").alias(column), "usual_spelling"
        )
        legs = legs.join(code_mapping, column, "left")
        legs = legs.withColumn(column, coalesce("usual_spelling", column)).drop(
            "usual_spelling"
        )
    return legs.where(struct(*CODE_COLUMNS) != col("original"))
