"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division; ``/`` would cast the operands to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once per row however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters don't recompute it.

    Predicate pushdown inlines the expressions of a plain projection into the filter, but never
    pushes a filter through the generator that produces its input.
    """
    return F.explode(F.array(value))


def range_index(col_name: str, upper_bounds: Sequence[int]) -> Column:
    """Return the index of the first upper bound >= the column value, using binary search.

    ``upper_bounds`` must be ascending. Values above every bound get ``len(upper_bounds)``.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        left_sql = build_search_sql(low, mid)
        right_sql = build_search_sql(mid + 1, high)
        return f"if({col_name} <= {upper_bounds[mid]}, {left_sql}, {right_sql})"

    return F.expr(build_search_sql(0, len(upper_bounds)))
