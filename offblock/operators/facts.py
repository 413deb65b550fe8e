"""Build facts from leg records: compute delays, upsert, and keep the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by

from offblock.functions.delays import arrival_delay, departure_delay
from offblock.schemas import LEG_KEY


def with_delays(legs: DataFrame) -> DataFrame:
    """Add ``dep_delay_min`` and ``arr_delay_min`` as bigint to avoid overflow."""
    return legs.withColumns(
        {"dep_delay_min": departure_delay(), "arr_delay_min": arrival_delay()}
    )


def upsert(
    existing: DataFrame, batch: DataFrame, key_columns: Sequence[str] = LEG_KEY
) -> DataFrame:
    """Upsert ``batch`` by key: fully replace matching rows, insert new rows, and keep the rest."""
    unchanged = existing.join(
        batch.select(*key_columns), list(key_columns), "left_anti"
    )
    return batch.select(*existing.columns).unionByName(unchanged)


def get_latest_records(
    records: DataFrame, order_by: Column | str, key_columns: Sequence[str] = LEG_KEY
) -> DataFrame:
    """Deduplicate by key, keeping the record with the greatest ``order_by`` value.

    That value must be non-null and must differ between distinct records of a key. Records are
    pre-aggregated before the shuffle, so a key with millions of duplicates causes no skew.
    """
    value_columns = [name for name in records.columns if name not in key_columns]
    return records.groupBy(*key_columns).agg(
        *(max_by(name, order_by).alias(name) for name in value_columns)
    )


def count_rows_by_date(
    df: DataFrame, date_column: str = "flight_date"
) -> dict[str, int]:
    """Count rows by ISO date. Only one row per date is collected, regardless of data volume."""
    counts = df.groupBy(date_column).count()
    return dict(counts.select(col(date_column).cast("string"), "count").collect())


def filter_to_batch_dates(legs: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``legs`` to the service dates in ``batch``, pushing the predicate down to the scan."""
    return legs.where(col("flight_date").isin(list(count_rows_by_date(batch))))
