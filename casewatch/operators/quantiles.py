"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` collects a group's values in the memory of one task. This module
instead derives each distinct value's rank range from a running sum, so a quantile becomes an
ordinary aggregate over those ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.operators.ordered import prepare_ordered_rows, sum_before, sum_over_key


def rank_values(
    df: DataFrame, keys: Sequence[str], value: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and distinct ``value``, with rank counts and the given aggregates.

    Within a key, ``ties`` counts occurrences of the value, ``below`` counts smaller values and
    ``total`` counts all values. Null gets its own row but is excluded from every count.
    """
    value_counts = df.groupBy(*keys, value).agg(
        F.count(value).alias("ties"), *aggregates
    )
    ordered = prepare_ordered_rows(value_counts, keys, [value])
    return ordered.scan(below=sum_before("ties"), total=sum_over_key("ties")).rows


def quantile(value: str, percent: int) -> Column:
    """Aggregate ``rank_values`` output to a nearest-rank percentile.

    This is the smallest value that is greater than or equal to at least ``percent`` % of all values.
    """
    return F.expr(f"min(if((below + ties) * 100 >= total * {percent}, {value}, NULL))")


def median(value: str) -> Column:
    """Aggregate ``rank_values`` output to the middle value, or the mean of the middle two."""
    upper_median = F.expr(f"min(if((below + ties) * 2 > total, {value}, NULL))")
    return (quantile(value, 50) + upper_median) / 2
