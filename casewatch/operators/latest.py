"""Select the latest row per key, using partial aggregation to reduce hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.states import precedence_key

_REMINDER_RESET_VALUES = {
    "needs_recompute": "false",
    "reminder_count": "0",
    "next_reminder_at": "NULL",
    "last_sent_at": "NULL",
}


def get_latest_per_key(
    changes: DataFrame, key: str, *arrival_order: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Return each ``key`` with its latest row as the struct ``newest``, plus the ``also`` aggregates.

    Ties are broken by earliest arrival.
    """
    row_struct = F.expr(
        f"struct({', '.join(name for name in changes.columns if name != key)})"
    )
    return changes.groupBy(key).agg(
        F.max_by(row_struct, precedence_key(*arrival_order)).alias("newest"), *also
    )


def build_update_exprs(
    columns: Sequence[str], new_values: Mapping[str, str]
) -> list[str]:
    """Build SQL expressions for ``columns`` that apply ``new_values`` where ``wins`` is true.

    Any reminder tracking columns in ``columns`` are also reset in those rows.
    """
    assignments = {**_REMINDER_RESET_VALUES, **new_values}
    return [
        (
            f"if(wins, {assignments[name]}, {name}) AS {name}"
            if name in assignments
            else name
        )
        for name in columns
    ]


def get_latest_field_exprs(*names: str) -> dict[str, str]:
    return {name: f"newest.{name}" for name in names}
