"""Exact mean and 90th percentile per group, without collecting a group's rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from offblock.functions.arithmetic import from_hundredths, ratio

PERCENTILE = 90


def summarize_distribution(
    df: DataFrame,
    group_columns: Sequence[str],
    value: Column,
    weight: Column | None = None,
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the ``count``, ``mean`` and ``p90`` of an integer ``value`` per group.

    Each row is weighted by ``weight`` (default 1). ``tallies`` adds a named count per condition.

    Rows are pre-aggregated into a histogram before the shuffle, so a group of any size reduces to
    one row per distinct value. The percentile interpolates linearly between the two sorted values
    around position 0.9 * (count - 1).
    """
    weight = lit(1) if weight is None else weight
    tallies = tallies or {}
    histogram = df.groupBy(*group_columns, value.alias("value")).agg(
        F.sum(weight).alias("frequency"),
        *(
            F.sum(when(condition, weight).otherwise(0)).alias(name)
            for name, condition in tallies.items()
        ),
    )

    value_window = Window.partitionBy(*group_columns).orderBy("value")
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("frequency").over(cumulative_window),
            "total": F.sum("frequency").over(full_window),
        }
    )
    return cumulative_histogram.groupBy(*group_columns).agg(
        F.sum("frequency").alias("count"),
        ratio(F.sum(col("value") * col("frequency")), F.sum("frequency")).alias("mean"),
        from_hundredths(F.sum(col("value") * _percentile_weight())).alias("p90"),
        *(F.sum(name).alias(name) for name in tallies),
    )


def _percentile_weight() -> Column:
    """Return a histogram row's interpolation weight for the percentile, in hundredths.

    Each sorted value occupies a unit interval of ranks. The interpolated percentile is their mean
    over the unit interval starting at its position, so a row's weight is its overlap with that
    interval.
    """
    position = (col("total") - 1) * PERCENTILE
    overlap_start = greatest((col("reached") - col("frequency")) * 100, position)
    overlap_end = least(col("reached") * 100, position + 100)
    return greatest(overlap_end - overlap_start, lit(0))
