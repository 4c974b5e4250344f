"""Validation errors as arrays of ``(path, problem)``, the format shared by all rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBLEMS_TYPE = "array<struct<path:string,problem:string>>"


def empty_problems() -> Column:
    return F.expr(f"cast(array() AS {PROBLEMS_TYPE})")


def first_problem(path: Column, checks: Mapping[str, Column]) -> Column:
    """Return an array with the first problem whose condition is true, or an empty array."""
    result = empty_problems()
    for problem, condition in reversed(list(checks.items())):
        entry = F.named_struct(F.lit("path"), path, F.lit("problem"), F.lit(problem))
        result = F.when(condition, F.array(entry)).otherwise(result)
    return result


def has_problems() -> Column:
    return F.expr("size(problems) > 0")
