"""Count scheduled connections and those missed because of delays.

A station is one airline's operation at one airport. When it has few legs on a day, each arrival
matches a bounded number of departures and a range join is cheapest. At a busy station connections
grow quadratically with the legs, so two sweeps compute the same exact counts without building pairs.

The first sweep sorts by scheduled time, so the departures in an arrival's connection window form a
contiguous range. The second counts those in each range that actually departed too early. Return
flights to the arrival's origin are subtracted by repeating both sweeps per remote airport. For n
legs this takes O(n log n) time and O(n) memory.

A station that is too large for one task is salted into *tiles*, each pairing one bucket of arrivals
with one bucket of departures. Every pair falls in exactly one tile, so tile counts can be summed.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from offblock.functions.temporal import minutes
from offblock.scratch import broadcast_if_small, materialize_measuring
from offblock.session import get_shuffle_partitions

MIN_CONNECTION_MIN = 30
MAX_CONNECTION_MIN = 120

# Target number of arrivals and departures per task, regardless of input size.
MOVEMENTS_PER_TASK = 500_000

_WINDOW_MICROS = (MAX_CONNECTION_MIN - MIN_CONNECTION_MIN) * 60_000_000
_STATION_DAY_KEY = ["flight_date", "airport", "airline"]
_TILE_KEY = [*_STATION_DAY_KEY, "arrival_part", "departure_part"]
_COUNT_COLUMNS = ["connections", "unknown_connections", "missed"]

# Pickle the sweep functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_connections(legs: DataFrame, sweep_threshold: int = 500) -> DataFrame:
    """Count scheduled, unknown and missed connections per date, airport and airline.

    A connection is an arrival and a departure scheduled 30 to 120 minutes later, excluding return
    flights. It is unknown if an actual time is null, and missed if under 30 minutes were left.
    Stations with more than ``sweep_threshold`` legs on a day use the sweep algorithm instead of
    the range join; the result is the same.
    """
    departures = _select_departures(legs)
    arrivals = _select_arrivals(legs)
    movements = departures.select(_STATION_DAY_KEY).union(
        arrivals.select(_STATION_DAY_KEY)
    )
    station_size = col("count")
    is_busy = station_size > sweep_threshold
    metrics = struct(
        count_if(is_busy), F.sum(when(is_busy, station_size)), F.sum(station_size)
    )
    station_sizes, (busy_station_count, busy_movements, total_movements) = (
        materialize_measuring(
            movements.groupBy(_STATION_DAY_KEY).count(), "station-sizes", metrics
        )
    )
    if not busy_station_count:
        return _count_by_join(arrivals, departures, total_movements or 0)

    def join_busy_stations(how: str) -> list[DataFrame]:
        busy_stations = broadcast_if_small(
            station_sizes.where(is_busy), busy_station_count
        )
        return [
            df.join(busy_stations, _STATION_DAY_KEY, how)
            for df in (arrivals, departures)
        ]

    join_counts = _count_by_join(
        *join_busy_stations("left_anti"), total_movements - busy_movements
    )
    return join_counts.union(
        _count_by_sweep(*join_busy_stations("inner"), busy_movements)
    )


def _select_departures(legs: DataFrame) -> DataFrame:
    return legs.where(isnotnull("sched_dep_ts")).select(
        "flight_date",
        col("origin").alias("airport"),
        "airline",
        "flight_num",
        "destination",
        "sched_dep_ts",
        "actual_dep_ts",
    )


def _select_arrivals(legs: DataFrame) -> DataFrame:
    """Select arrivals with their connection window and earliest feasible departure (``ready``)."""
    min_connection = minutes(MIN_CONNECTION_MIN)
    max_connection = minutes(MAX_CONNECTION_MIN)
    return legs.where(isnotnull("sched_arr_ts")).select(
        "flight_date",
        col("destination").alias("airport"),
        "airline",
        "flight_num",
        "origin",
        (col("sched_arr_ts") + min_connection).alias("opens"),
        (col("sched_arr_ts") + max_connection).alias("closes"),
        (col("actual_arr_ts") + min_connection).alias("ready"),
    )


def _repartition_by_key(
    df: DataFrame, key_columns: Sequence[str], movement_count: int
) -> DataFrame:
    """Repartition ``df`` by ``key_columns`` if ``movement_count`` is too large for one task."""
    if movement_count <= MOVEMENTS_PER_TASK:
        return df
    num_partitions = max(
        movement_count // MOVEMENTS_PER_TASK + 1,
        get_shuffle_partitions(df.sparkSession),
    )
    return df.repartition(num_partitions, *key_columns)


def _count_by_join(
    arrivals: DataFrame, departures: DataFrame, movement_count: int
) -> DataFrame:
    is_missed = col("actual_dep_ts") < col("ready")
    return (
        _repartition_by_key(arrivals, _STATION_DAY_KEY, movement_count)
        .join(
            _repartition_by_key(departures, _STATION_DAY_KEY, movement_count),
            _STATION_DAY_KEY,
        )
        .where("sched_dep_ts BETWEEN opens AND closes AND destination != origin")
        .groupBy(_STATION_DAY_KEY)
        .agg(
            count("*").alias("connections"),
            count_if(is_missed.isNull()).alias("unknown_connections"),
            count_if(is_missed).alias("missed"),
        )
    )


def _count_by_sweep(
    arrivals: DataFrame, departures: DataFrame, movement_count: int
) -> DataFrame:
    """Sweep each tile and sum by station. Input rows need their station's movement ``count``."""
    num_buckets = ceil(col("count") / MOVEMENTS_PER_TASK)

    def assign_tiles(
        df: DataFrame,
        is_arrival: bool,
        remote_col: str,
        scheduled_col: str,
        actual_col: str,
    ) -> DataFrame:
        salt = pmod(xxhash64("flight_num", remote_col, scheduled_col), num_buckets)
        other_salt = col("other")
        return df.withColumn(
            "other", explode(sequence(lit(0), num_buckets - 1))
        ).select(
            *_STATION_DAY_KEY,
            (salt if is_arrival else other_salt).alias("arrival_part"),
            (other_salt if is_arrival else salt).alias("departure_part"),
            lit(is_arrival).alias("arrives"),
            col(remote_col).alias("far_end"),
            col(scheduled_col).alias("scheduled"),
            col(actual_col).alias("actual"),
        )

    tiles = assign_tiles(arrivals, True, "origin", "opens", "ready").union(
        assign_tiles(departures, False, "destination", "sched_dep_ts", "actual_dep_ts")
    )
    output_template = tiles.select(
        *_STATION_DAY_KEY,
        *(lit(None).cast("long").alias(name) for name in _COUNT_COLUMNS),
    )
    return (
        _repartition_by_key(tiles, _TILE_KEY, movement_count)
        .groupBy(_TILE_KEY)
        .applyInArrow(_count_tile, output_template.schema)
        .groupBy(_STATION_DAY_KEY)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .where(col("connections") > 0)
    )


def _count_tile(tile: pa.Table) -> pa.Table:
    """Return one row with the tile's station key and connection counts."""
    is_arrival = tile["arrives"].to_numpy()
    has_actual = tile["actual"].is_valid().to_numpy()
    scheduled = tile["scheduled"].cast(pa.int64()).to_numpy()
    actual = tile["actual"].cast(pa.int64()).fill_null(0).to_numpy()
    remote_airport_ids = (
        tile["far_end"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    distinct_times, ranks = np.unique(scheduled, return_inverse=True)
    windows = np.stack(
        [ranks, distinct_times.searchsorted(scheduled + _WINDOW_MICROS, "right")]
    )
    # Offset each remote airport into its own rank range so that windows match only return flights.
    return_windows = windows + remote_airport_ids.astype(np.int64) * len(distinct_times)
    counts = _sweep(windows, is_arrival, has_actual, actual) - _sweep(
        return_windows, is_arrival, has_actual, actual
    )
    station_key = [tile[name].take([0]) for name in _STATION_DAY_KEY]
    return pa.table(
        [*station_key, *counts[:, None]], names=[*_STATION_DAY_KEY, *_COUNT_COLUMNS]
    )


def _sweep(
    windows: np.ndarray,
    is_arrival: np.ndarray,
    has_actual: np.ndarray,
    actual: np.ndarray,
) -> np.ndarray:
    """Count scheduled, unknown and missed connections to departures in each arrival's window.

    ``windows`` has two rows: each movement's rank in the schedule, which is also the start of its
    window, and the exclusive end rank of that window.
    """
    ranks = windows[0]
    start, end = np.sort(ranks[~is_arrival]).searchsorted(windows[:, is_arrival])
    departed_indices = np.flatnonzero(has_actual & ~is_arrival)
    has_arrived = has_actual & is_arrival
    departed_indices = departed_indices[ranks[departed_indices].argsort()]
    ranges = ranks[departed_indices].searchsorted(windows[:, has_arrived])
    scheduled_count = (end - start).sum()
    known_count = (ranges[1] - ranges[0]).sum()
    missed_count = _count_below(actual[departed_indices], ranges, actual[has_arrived])
    return np.array(
        [scheduled_count, scheduled_count - known_count, missed_count], np.int64
    )


def _count_below(values: np.ndarray, ranges: np.ndarray, limits: np.ndarray) -> int:
    """Count the ``values`` in each index range that are below its limit, and return the total.

    Ranks are compared from the most significant bit down, as in a wavelet matrix. Each bit stably
    partitions the values, so those that share a prefix with a limit remain a contiguous range.
    """
    distinct_values, ranks = np.unique(values, return_inverse=True)
    limits = distinct_values.searchsorted(limits)
    total = 0
    for bit in reversed(range(len(distinct_values).bit_length())):
        is_zero = (ranks >> bit) & 1 == 0
        is_limit_bit_set = (limits >> bit) & 1 == 1
        zero_prefix_counts = np.concatenate([[0], is_zero.cumsum()])
        zero_ranges = zero_prefix_counts[ranges]
        total += int((zero_ranges[1] - zero_ranges[0])[is_limit_bit_set].sum())
        ranges = np.where(
            is_limit_bit_set, zero_prefix_counts[-1] + ranges - zero_ranges, zero_ranges
        )
        ranks = np.concatenate([ranks[is_zero], ranks[~is_zero]])
    return total
