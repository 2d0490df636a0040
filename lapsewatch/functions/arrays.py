"""Helpers for building array expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode, expr, get, transform


def int_array(values: Iterable[int]) -> Column:
    """Build an integer array literal with a single ``expr`` call, regardless of its length."""
    return expr(f"array({', '.join(f'{value:d}' for value in values)})")


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array as a bigint."""
    return aggregate(values, expr("0L"), lambda acc, x: acc + x)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return get(transform(array(value), func), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, so downstream filters reuse its result.

    Spark pushes a filter below a plain projection by inlining the expression once per reference.
    It does not do so through a generator, and this one yields exactly one row.
    """
    return explode(array(value))
