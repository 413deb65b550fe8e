"""Bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def hash_sample(
    df: DataFrame, row_count: int, limit: int, *key_cols: str, seed: int = 0
) -> DataFrame:
    """Sample at most ``limit`` of ``row_count`` rows by hashing the unique key ``key_cols``.

    The sample is deterministic under any partitioning. Prefiltering to about twice ``limit`` rows
    avoids having every task send a full sample of its own.
    """
    hash_bucket = pmod(xxhash64(*key_cols, lit(seed)), lit(max(row_count, 1)))
    return (
        df.where(hash_bucket < 2 * limit + 100)
        .orderBy(hash_bucket, *key_cols)
        .limit(limit)
    )
