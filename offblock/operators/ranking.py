"""Ranking within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit


def with_rank(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Add ``place``, the SQL ``RANK`` within each group by descending, non-null ``score``.

    Only a group's distinct scores are sorted in one task. KPIs are rounded to two decimals, so
    cardinality stays low regardless of row count: a percentage has at most 10,001 distinct values.
    """
    higher_scores_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(score))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1
    score_counts = df.groupBy(*keys, score).count()
    ranks = score_counts.select(*keys, score, rank.cast("int").alias("place"))
    return df.join(ranks, [*keys, score]).select(*df.columns, "place")
