"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two fixed base rules reject texts that are too short or too repetitive. Every other rule computes
a ratio from 0 to 1 and rejects texts above a cutoff. Cutoffs are calibrated per stratum on a
labelled holdout, as in "Learn then Test" (Angelopoulos et al., 2021): an exact binomial test must
show that a cutoff rejects at most ``risk`` of the stratum's good documents. Cutoffs are tested in
a fixed sequence from lenient to strict, with a Bonferroni correction across all rules and strata.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offblock.llm.columns import unique_column_name
from offblock.llm.text_counts import labelled_counts, ratio, text_counts
from offblock.scratch import materialize_join_side, materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Cutoffs are multiples of 1 / STEPS.
STEPS = 200
# Cutoffs within this relative tolerance of the minimum cost are treated as tied.
COST_TOLERANCE = 0.01

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

RULES = {
    "symbols": lambda counts: ratio(counts, "n_symbols", "word_chars"),
    "non_letters": lambda counts: 1 - ratio(counts, "n_letters", "word_chars"),
    "capitals": lambda counts: ratio(counts, "n_capitals", "n_letters"),
    "top_word": lambda counts: ratio(counts, "n_top_word", "n_words"),
    "duplicate_lines": lambda counts: ratio(counts, "n_dup_lines", "n_lines"),
}

_CUTOFFS = pa.schema(
    {
        "pooled": pa.bool_(),
        "stratum": pa.string(),
        "rule": pa.string(),
        "cutoff": pa.float64(),
        "n_good": pa.int64(),
        "good_rejected": pa.int64(),
        "bad_rejected": pa.int64(),
    }
)


def calibrate_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.02,
    confidence: float = 0.9,
    rejection_cost: float = 100,
) -> DataFrame:
    """Calibrate a ``cutoff`` for each ``rule``, per ``stratum`` and ``pooled`` across strata.

    With probability ``confidence``, no cutoff rejects more than ``risk`` of the good documents in
    its stratum, so all rules combined reject at most ``len(RULES) * risk``. Among cutoffs that meet
    this bound, the one with the lowest holdout cost is selected, where one false rejection costs as
    much as ``rejection_cost`` false acceptances. The actual rate is therefore usually far lower.

    All labelled documents are used (see ``labelled_counts``), and null is treated as its own
    stratum. A stratum with too few good documents to establish the bound produces no rows.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1.")
    holdout = labelled_counts(
        documents, labels, col(stratum).cast("string").alias("stratum")
    )
    counts = col("counts")
    is_good = col("is_good")
    # Documents that fail the base rules are rejected anyway, so they must not affect cutoff costs.
    step = when(_fails_base_rules(counts), 0).otherwise(col("step")).alias("step")
    histograms = materialize(
        holdout.select(
            "stratum",
            is_good,
            counts,
            explode(_cutoff_steps_by_rule(counts)).alias("rule", "step"),
        )
        .groupBy("stratum", "rule", step)
        .agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad")),
        "histograms",
    )
    num_tests = (histograms.select("stratum").distinct().count() + 1) * len(RULES)

    def select_cutoff(histogram: pa.Table) -> pa.Table:
        good_counts, bad_counts = (
            np.bincount(histogram["step"], histogram[label], STEPS + 1).astype(np.int64)
            for label in ("good", "bad")
        )
        max_rejections = allowed_rejections(
            int(good_counts.sum()), risk, (1 - confidence) / num_tests
        )
        group = histogram.slice(0, 1).to_pylist()[0]
        rows = (
            []
            if max_rejections < 0
            else [
                group
                | _best_cutoff(good_counts, bad_counts, max_rejections, rejection_cost)
            ]
        )
        return pa.Table.from_pylist(rows, _CUTOFFS)

    return (
        histograms.withColumn("pooled", explode(lit([False, True])))
        .withColumn("stratum", when(~col("pooled"), col("stratum")))
        .groupBy("pooled", "stratum", "rule", "step")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .groupBy("pooled", "stratum", "rule")
        .applyInArrow(select_cutoff, from_arrow_schema(_CUTOFFS))
    )


def apply_rules(
    documents: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add the ``REPORTED_COUNTS``, ``base_failed``, ``failed_rules`` (rule names) and ``kept``.

    Strata without their own cutoffs fall back to the pooled ones, whose guarantee only covers the
    corpus as a whole. Omit the pooled rows from ``cutoffs`` to apply only the base rules to them.

    Null and empty texts have no words and fail the base rules. A ratio equal to its cutoff passes.
    Each row is evaluated only on its full text and stratum, regardless of its id or any
    duplicates. Empty input produces empty output.
    """
    cutoffs = materialize(cutoffs, "cutoffs")
    entry = struct("rule", F.round(col("cutoff") * STEPS).cast("long"))
    limits = map_from_entries(collect_list(entry)).alias("limits")
    pooled_limits = cutoffs.where("pooled").agg(limits).first().limits
    per_stratum = cutoffs.where("NOT pooled").groupBy("stratum").agg(limits)

    counts_col = unique_column_name(documents, "counts")
    cutoffs_col = unique_column_name(documents, "cutoffs")
    counts = col(counts_col)
    stratum_cutoffs = col(cutoffs_col)

    def rule_name_if_failed(rule: str) -> Column:
        limit = coalesce(
            stratum_cutoffs.limits[rule], lit(pooled_limits.get(rule, STEPS))
        )
        return when(_to_cutoff_step(RULES[rule](counts)) > limit, rule)

    failed_rules = array_compact(array(*map(rule_name_if_failed, RULES)))
    output_columns = {name: counts[name] for name in REPORTED_COUNTS} | {
        "base_failed": _fails_base_rules(counts),
        "failed_rules": failed_rules,
        "kept": ~_fails_base_rules(counts) & (size(failed_rules) == 0),
    }
    per_stratum = materialize_join_side(
        per_stratum.select(struct("*").alias(cutoffs_col)), "strata"
    )
    return (
        documents.withColumn(counts_col, text_counts("text"))
        .join(
            per_stratum,
            stratum_cutoffs.stratum.eqNullSafe(col(stratum).cast("string")),
            "left",
        )
        .withColumns(output_columns)
        .drop(counts_col, cutoffs_col)
    )


def allowed_rejections(trials: int, risk: float, alpha: float) -> int:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if there is none.

    At most k false rejections rule out a true rate of ``risk`` or more at significance ``alpha``.
    """
    outcomes = np.arange(min(trials, int(trials * risk + 10 * trials**0.5)))
    log_ratios = np.log((trials - outcomes) / (outcomes + 1) * risk / (1 - risk))
    log_pmf = trials * np.log1p(-risk) + np.append(0, np.cumsum(log_ratios))
    return int((np.logaddexp.accumulate(log_pmf) <= np.log(alpha)).sum()) - 1


def _best_cutoff(
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
    max_rejections: int,
    rejection_cost: float,
) -> dict:
    good_rejected = good_counts.sum() - np.cumsum(good_counts)
    bad_rejected = bad_counts.sum() - np.cumsum(bad_counts)
    cost = np.where(
        good_rejected <= max_rejections,
        rejection_cost * good_rejected - bad_rejected,
        np.inf,
    )
    # Near-optimal cutoffs span the gap between good and bad texts; the middle has the most margin.
    best_steps = np.flatnonzero(cost <= cost.min() * (1 - COST_TOLERANCE))
    step = best_steps[len(best_steps) // 2] if cost.min() < 0 else STEPS
    return {
        "cutoff": step / STEPS,
        "n_good": good_counts.sum(),
        "good_rejected": good_rejected[step],
        "bad_rejected": bad_rejected[step],
    }


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | is_repetitive


def _to_cutoff_step(metric: Column) -> Column:
    """Return the lowest cutoff step that ``metric`` passes. The epsilon absorbs rounding errors."""
    return ceil(metric * STEPS - 1e-9)


def _cutoff_steps_by_rule(counts: Column) -> Column:
    steps = [_to_cutoff_step(metric_fn(counts)) for metric_fn in RULES.values()]
    return map_from_arrays(lit(list(RULES)), array(steps))
