"""Skew-safe window functions that stay parallel when one key holds a large share of the rows.

``Window.partitionBy("case_id")`` sends a looping case's entire history to one task. This module
range-partitions each hot key into consecutive slices instead. The window runs within each slice,
then over one summary row per slice, and the two results combine to match a plain window exactly.
Other keys are not split, and the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casewatch.functions.columns import ColumnOrName, column
from casewatch.operators.skew import HotKeys
from casewatch.sources.scratch import materialize_with_metric

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed per slice and then merged.

    ``over`` applies it to a named column, ``summary`` aggregates a slice given each row's sort key,
    and ``combine`` merges the within-slice result with the cross-slice result.
    """

    value: ColumnOrName
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    combine: Callable[[str, str], Column]


def previous_non_null(value: ColumnOrName) -> WindowScan:
    """Build a scan for the nearest preceding non-null value."""
    return WindowScan(
        value,
        lambda name, window: F.expr(f"lag({name}) IGNORE NULLS").over(window),
        lambda name, sort_key: F.max_by(name, F.when(F.isnotnull(name), sort_key)),
        F.coalesce,
    )


def next_non_null(value: ColumnOrName) -> WindowScan:
    """Build a scan for the nearest following non-null value."""
    return WindowScan(
        value,
        lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        lambda name, sort_key: F.min_by(name, F.when(F.isnotnull(name), sort_key)),
        F.coalesce,
    )


def max_before(value: ColumnOrName) -> WindowScan:
    """Build a scan for the running maximum, excluding the current row."""
    return WindowScan(
        value,
        lambda name, window: F.max(name).over(window.rowsBetween(*_PRECEDING_FRAME)),
        lambda name, _: F.max(name),
        F.greatest,
    )


def sum_before(value: ColumnOrName) -> WindowScan:
    """Build a scan for the running sum, excluding the current row; 0 for the first row."""
    return WindowScan(
        value,
        lambda name, window: F.sum(name).over(window.rowsBetween(*_PRECEDING_FRAME)),
        lambda name, _: F.sum(name),
        lambda within_slice, cross_slice: F.zeroifnull(within_slice)
        + F.zeroifnull(cross_slice),
    )


def sum_over_key(value: ColumnOrName) -> WindowScan:
    """Build a scan for the sum over all rows with the same key."""
    return WindowScan(
        value,
        lambda name, window: F.sum(name).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        lambda name, _: F.sum(name),
        lambda within_slice, cross_slice: F.coalesce(cross_slice, within_slice),
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys`` and ordered by ``order``, reusable across window scans."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_all", "_hot", "_slice")

    def scan(self, **scans: WindowScan) -> OrderedRows:
        """Add one column per scan. Chained calls can read these columns without another shuffle."""
        slice_window = Window.partitionBy(*self.keys, "_hot", "_slice").orderBy(
            *self.order
        )
        inputs = self.sliced.withColumns(
            {name: column(s.value) for name, s in scans.items()}
        )
        within_slice = inputs.withColumns(
            {name: s.over(name, slice_window) for name, s in scans.items()}
        )
        # There is one row per slice of a hot key, so the fixed sample size bounds this broadcast.
        cross_slice = F.broadcast(self._across_slices(inputs, scans))
        combined = within_slice.join(
            cross_slice, [*self.keys, "_slice"], "left"
        ).withColumns(
            {name: s.combine(name, f"_outside_{name}") for name, s in scans.items()}
        )
        return replace(
            self, sliced=combined.drop(*(f"_outside_{name}" for name in scans))
        )

    def _across_slices(
        self, inputs: DataFrame, scans: dict[str, WindowScan]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        key_window = Window.partitionBy(*self.keys, "_hot").orderBy("_slice")
        return (
            inputs.filter("_hot")
            .groupBy("_slice", "_hot", *self.keys)
            .agg(*(s.summary(name, sort_key).alias(name) for name, s in scans.items()))
            .select(
                *self.keys,
                "_slice",
                *(
                    s.over(name, key_window).alias(f"_outside_{name}")
                    for name, s in scans.items()
                ),
            )
        )


def prepare_ordered_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedRows:
    """Materialize ``df`` and slice its hot keys in preparation for window scans.

    Keys must be non-null, and ``order_by`` must be unique within a key. If ``keys`` is empty, all
    rows form a single window partition.
    """
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    df, row_count = materialize_with_metric(df, "count(*)")
    sliced = HotKeys(df, keys, order_by, row_count).slice(df)
    return OrderedRows(
        sliced.withColumn("_hot", F.isnotnull("_cuts")).drop("_cuts"), keys, order_by
    )
