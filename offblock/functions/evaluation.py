"""Helpers that prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap the named ``columns`` of a ``select`` in a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining each referenced column's expression, which
    would reparse a line for every reference. Filters on generator output are not pushed down.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
