"""Airline on-time performance, controlling for origin airport and service date.

A leg scores 100 if it is on time and 0 otherwise. Ridge regression models the mean-centered score
as the sum of three effects: airline, origin and service date.

The normal equations are solved by preconditioned conjugate gradients. The matrix and all vectors
are DataFrames keyed by factor *level* (an airline, origin or date), so the number of levels is
unbounded. Each iteration runs one join and one aggregation, and collects only a few scalars.
"""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from offblock.functions.delays import is_on_time
from offblock.scratch import broadcast_if_small, materialize, materialize_measuring

FACTORS = ("airline", "origin", "flight_date")


def adjusted_on_time(
    facts: DataFrame, penalty: float = 10.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return airline on-time percentages, raw and adjusted to the overall airport and date mix.

    ``penalty`` is the L2 regularization strength. The solver stops when refitting any single effect
    would change it by at most ``tolerance`` percentage points.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive.")
    cells, mean = materialize_measuring(
        facts.groupBy(*FACTORS).agg(
            count("*").alias("legs"), (100 * count_if(is_on_time())).alias("points")
        ),
        "cells",
        F.sum("points") / F.sum("legs"),
    )
    levels = (
        cells.select(
            explode(array(*map(_factor_level, FACTORS))).alias("level"),
            "legs",
            "points",
        )
        .groupBy("level")
        .agg(F.sum("legs").alias("legs"), F.sum("points").alias("points"))
        .withColumn("residual", col("points") - col("legs") * (mean or 0.0))
    )
    effects = _solve_effects(
        levels,
        materialize(_cooccurrence_counts(cells), "shared-legs"),
        penalty,
        tolerance,
    )

    is_airline = col("level.factor") == "airline"
    legs = col("legs")
    other_effects = F.sum(when(~is_airline, legs * col("effect")))
    baseline = effects.agg(
        other_effects / F.sum(when(is_airline, legs)) + mean
    ).first()[0]
    return effects.where(is_airline).select(
        col("level.name").alias("airline"),
        legs.alias("flights"),
        (col("points") / legs).alias("raw_pct"),
        (col("effect") + baseline).alias("adjusted_pct"),
    )


def _factor_level(factor: str) -> Column:
    return struct(lit(factor).alias("factor"), col(factor).cast("string").alias("name"))


def _cooccurrence_counts(cells: DataFrame) -> DataFrame:
    """Count the legs per ``level`` and ``other`` pair, giving the off-diagonal matrix entries."""
    pairs = [
        struct(
            _factor_level(first).alias("level"), _factor_level(second).alias("other")
        )
        for first, second in permutations(FACTORS, 2)
    ]
    exploded = cells.select(inline(array(pairs)), "legs")
    return exploded.groupBy("level", "other").agg(F.sum("legs").alias("shared"))


def _solve_effects(
    levels: DataFrame, cooccurrences: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each level's ``effect`` using the recurrence of Chronopoulos and Gear (1989).

    This conjugate gradient variant computes all inner products in one pass. ``z`` (the ``move``
    column) is the preconditioned residual. Columns ending in ``image`` are matrix-vector products.
    """
    residual = col("residual")
    z_matvec = col("move_image")
    z = residual / (col("legs") + penalty)
    metrics = struct(F.max(F.abs(z)), F.sum(z * residual), F.sum(z * z_matvec))
    zeros = dict.fromkeys(("effect", "direction", "direction_image"), lit(0.0))
    state, num_levels = materialize_measuring(
        levels.withColumns(zeros), "levels", count("*")
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in state.columns if name != "level"
    ]

    prev_norm, step_size = float("inf"), 1.0
    while True:
        z_df = state.select(col("level").alias("other"), z.alias("move"))
        off_diag_terms = cooccurrences.join(
            broadcast_if_small(z_df, num_levels), "other"
        ).select("level", (col("shared") * col("move")).alias("move_image"))
        state, (max_update, norm, curvature) = materialize_measuring(
            state.withColumn("move_image", residual)
            .unionByName(off_diag_terms, allowMissingColumns=True)
            .groupBy("level")
            .agg(*passthrough_aggs, F.sum(z_matvec).alias("move_image")),
            "levels",
            metrics,
        )
        if not num_levels or max_update <= tolerance:
            return state

        momentum = norm / prev_norm
        prev_norm = norm
        step_size = norm / (curvature - momentum * norm / step_size)
        direction = z + momentum * col("direction")
        direction_matvec = z_matvec + momentum * col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        )
