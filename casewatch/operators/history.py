"""Case histories in event time, built only from valid changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.states import is_terminal
from casewatch.operators.ordered import next_non_null, prepare_ordered_rows, sum_before

ENTRY_KEY = ("case_id", "state", "changed_at", "changed_nanos")
HISTORY_ORDER = ("changed_at", "changed_nanos", "seq")


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by case, state and change time, keeping the one with the lowest ``seq``."""
    return changes.groupBy(*ENTRY_KEY).agg(
        F.expr("min(seq) AS seq"), F.expr("min_by(arrived_at, seq) AS arrived_at")
    )


def stays(changes: DataFrame) -> DataFrame:
    """Return one row per history entry, numbered by ``step``, with the time spent in that state.

    ``left_at``, ``next_state`` and ``length_micros`` are null for a case's latest entry.
    """
    entries = deduplicate_changes(changes).drop("arrived_at")
    scanned = prepare_ordered_rows(entries, ["case_id"], HISTORY_ORDER).scan(
        earlier=sum_before(F.lit(1)),
        next=next_non_null(F.expr("struct(state, changed_at)")),
    )
    return scanned.rows.selectExpr(
        *ENTRY_KEY,
        "seq",
        "earlier + 1 AS step",
        "next.changed_at AS left_at",
        "next.state AS next_state",
    ).withColumn("length_micros", clock.micros_between("changed_at", "left_at"))


def moves(changes: DataFrame) -> DataFrame:
    """Return one state transition per pair of consecutive entries, including self-transitions."""
    return (
        stays(changes)
        .filter("next_state IS NOT NULL")
        .selectExpr(
            "case_id",
            "state AS from_state",
            "next_state AS to_state",
            "left_at AS moved_at",
        )
    )


def summarize_case_lifecycles(mutations: DataFrame) -> DataFrame:
    """Return one lifecycle summary row per case with at least one history entry.

    ``first_state``, ``first_at``, ``person_id`` and ``employer_id`` come from the first entry.
    ``finished_at`` is the time of the first terminal entry and ``last_at`` that of the last entry.
    ``discarded`` is true if the case has any delete.
    """
    entry_struct = (
        "struct(changed_at, changed_nanos, seq, state, person_id, employer_id)"
    )
    terminal_at = F.when(F.expr("kind = 'change'") & is_terminal(), F.col("changed_at"))
    return (
        mutations.filter("kind = 'change' OR action = 'delete'")
        .groupBy("case_id")
        .agg(
            F.expr(f"min(if(kind = 'change', {entry_struct}, NULL)) AS first"),
            F.expr("max(changed_at) AS last_at"),
            F.min(terminal_at).alias("finished_at"),
            F.expr("bool_or(action = 'delete') AS discarded"),
        )
        .filter("first IS NOT NULL")
        .selectExpr(
            "case_id",
            "first.person_id",
            "first.employer_id",
            "first.state AS first_state",
            "first.changed_at AS first_at",
            "last_at",
            "finished_at",
            "discarded",
        )
    )
