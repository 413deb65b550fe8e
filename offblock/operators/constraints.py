"""Table constraints as explicit checks, since Parquet enforces neither keys nor limits."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    length,
    lit,
    struct,
    to_json,
    when,
)

from offblock.functions.delays import delay_or_zero
from offblock.functions.text import ROUTE_SEPARATOR, route_label
from offblock.operators.facts import with_delays
from offblock.schemas import FACTS, LEG_KEY, ROUTE, ROUTE_KPI, MAX_TEXT_LENGTHS, Table
from offblock.scratch import broadcast_if_small, materialize_measuring


class Refused(Exception):
    """Raised when rows violate a constraint of the target table. Nothing has been published."""


def _any(conditions: Iterable[Column]) -> Column:
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def has_null_key(table: Table) -> Column:
    """Check whether any key column is null."""
    return _any(col(name).isNull() for name in table.key)


def has_overlong_text(table: Table) -> Column:
    """Check whether any text column exceeds its maximum length."""
    text_columns = [name for name in table.columns if name in MAX_TEXT_LENGTHS]
    return _any(length(name) > MAX_TEXT_LENGTHS[name] for name in text_columns)


def is_out_of_range(table: Table) -> Column:
    """Check whether any value overflows its int or decimal column in the table."""
    return _any(
        col(name).isNotNull() & col(name).try_cast(data_type).isNull()
        for name, data_type in table.columns.items()
        if data_type.startswith(("int", "decimal"))
    )


ROW_CHECKS = {
    "null_key": has_null_key,
    "too_long": has_overlong_text,
    "out_of_range": is_out_of_range,
}


def _row_violation(table: Table) -> Column:
    return coalesce(*(when(check(table), name) for name, check in ROW_CHECKS.items()))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )


def find_violations(
    table: Table, df: DataFrame, may_be_duplicate: Column | bool = True
) -> DataFrame:
    """Return the keys of rows that violate the table's constraints, each with its ``problem``.

    Detecting duplicate keys requires a shuffle. Callers that know which rows can share a key
    can pass that predicate as ``may_be_duplicate`` to avoid shuffling the other valid rows.
    """
    row_violation = _row_violation(table)
    duplicate_violation = when(F.count("*") > 1, "repeated_key")
    violations = array_compact(
        array_append(collect_set(row_violation), duplicate_violation)
    )
    candidates = df.where(lit(may_be_duplicate) | row_violation.isNotNull())
    violations_by_key = candidates.groupBy(*table.key).agg(violations.alias("problems"))
    return violations_by_key.select(*table.key, explode("problems").alias("problem"))


def count_violations(table: Table, df: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the count of each violation type."""
    count_exprs = {"rows_checked": F.count("*")}
    count_exprs |= {name: count_if(check(table)) for name, check in ROW_CHECKS.items()}
    counts_by_key = df.groupBy(*table.key).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return counts_by_key.agg(
        lit(table.name).alias("table_name"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_exprs),
        count_if(col("rows_checked") > 1).alias("repeated_key"),
    )


def enforce_constraints(
    table: Table, df: DataFrame, may_be_duplicate: Column | bool = True
) -> None:
    """Raise ``Refused`` on any violation, with a count and an example key per violation type."""
    violations = (
        find_violations(table, df, may_be_duplicate)
        .groupBy("problem")
        .agg(F.count("*"), F.min(to_json(struct(*table.key))))
        .collect()
    )
    if violations:
        details = (
            f"{count} x {violation}, such as {key}"
            for violation, count, key in sorted(violations)
        )
        raise Refused(f"{table.name}: {'; '.join(details)}")


def enforce_and_count_by_date(table: Table, df: DataFrame) -> dict[str, int]:
    """Validate like ``enforce_constraints`` and count rows per ISO date, in one scan if valid."""
    counts_by_key = df.groupBy(*table.key).agg(
        F.count("*").alias("copies"), F.count(_row_violation(table)).alias("unfit")
    )
    date_stats = (
        counts_by_key.groupBy(col(table.partition_by).cast("string"))
        .agg(F.sum("copies"), bool_or((col("copies") > 1) | (col("unfit") > 0)))
        .collect()
    )
    if any(has_violation for _, _, has_violation in date_stats):
        enforce_constraints(table, df)
    return {date: count for date, count, _ in date_stats}


def find_at_risk_routes(facts: DataFrame) -> DataFrame | None:
    """Return the route KPI keys where a subset of ``facts`` could violate a constraint, or None.

    Such keys are rare: two airport pairs share the route label, or a delay overflows a KPI column.
    """
    delay_overflows = (
        delay_or_zero().try_cast(ROUTE_KPI.columns["avg_dep_delay_min"]).isNull()
    )
    is_at_risk = (F.min("origin") != F.max("origin")) | bool_or(delay_overflows)
    at_risk_routes = (
        facts.where(delay_overflows | concat(*ROUTE).contains(ROUTE_SEPARATOR))
        .groupBy("flight_date", route_label().alias("route"))
        .agg(is_at_risk.alias("is_risky"))
        .where("is_risky")
    )
    at_risk_routes, count = materialize_measuring(
        at_risk_routes, "risky-routes", F.count("*")
    )
    return broadcast_if_small(at_risk_routes, count) if count else None


def filter_by_routes(facts: DataFrame, routes: DataFrame) -> DataFrame:
    """Filter ``facts`` to rows whose ``flight_date`` and ``route`` appear in ``routes``."""
    facts_with_route = facts.withColumn("route", route_label())
    return facts_with_route.join(routes, list(ROUTE_KPI.key), "left_semi").select(
        *facts.columns
    )


def refused_batches(records: DataFrame, batch_column: str) -> DataFrame:
    """Validate all batches at once and return those the fact table rejects, with a ``reason``."""
    leg_checks = (
        with_delays(records)
        .groupBy(batch_column, *LEG_KEY)
        .agg(
            (F.count("*") > 1).alias("repeated"),
            bool_or(is_out_of_range(FACTS)).alias("huge"),
        )
    )
    return (
        leg_checks.where(col("repeated") | col("huge"))
        .groupBy(batch_column)
        .agg(
            when(bool_or("repeated"), "repeated_key")
            .otherwise("out_of_range")
            .alias("reason"),
            F.count("*").alias("faulty_legs"),
        )
    )
