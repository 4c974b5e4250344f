"""As-of joins between sent reminders and the events of their cases.

An equi-join on ``case_id`` would pair every reminder of a looping case with each of its changes.
Instead, both inputs are unioned into one timeline per case and scanned for the nearest match.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.operators.ordered import (
    OrderedRows,
    next_non_null,
    prepare_ordered_rows,
    max_before,
    previous_non_null,
)

ANSWER_WINDOW = timedelta(hours=1)


def with_answers(reminders: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``answer``, a nullable struct of seq, state and change time, to each distinct reminder.

    The answer is the case's first change to a different state within an hour after the reminder.
    That is the next change or, if it repeats the reminder's state, the next state transition.
    """
    transition = F.expr("if(next_change.state <> change.state, next_change, NULL)")
    projected_changes = changes.select(
        "case_id", "seq", "state", "changed_at", "changed_nanos"
    )
    scanned = (
        _interleave_with_changes(reminders, projected_changes)
        .scan(next_change=next_non_null("change"))
        .scan(next_turn=next_non_null(transition))
    )
    first_transition = F.expr(
        "if(next_change.state <> reminder.state, next_change, next_turn)"
    )
    within_window = clock.micros_between("at", "answer.changed_at") <= clock.length(
        ANSWER_WINDOW
    )
    return (
        scanned.rows.filter("is_reminder")
        .withColumn("answer", first_transition)
        .select(
            "case_id",
            "reminder.*",
            F.when(within_window, F.col("answer")).alias("answer"),
        )
    )


def with_entry_as_of(reminders: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``entry``, the case's latest history entry as of send time, to each distinct reminder."""
    scanned = _interleave_with_changes(reminders, entries).scan(
        entry=previous_non_null("change")
    )
    return scanned.rows.filter("is_reminder").select("case_id", "reminder.*", "entry")


def with_last_arrived_mutation(reminders: DataFrame, mutations: DataFrame) -> DataFrame:
    """Add ``mutation`` to each distinct reminder: the last in log order to arrive by send time."""
    arrivals = mutations.withColumn("at", clock.to_wall_clock("arrived_at")).selectExpr(
        "case_id",
        "at",
        "false AS is_reminder",
        "seq AS id",
        "position",
        "struct(seq, position, action, kind, at) AS arrival",
    )
    events = _to_reminder_events(reminders).unionByName(
        arrivals, allowMissingColumns=True
    )
    ordered = prepare_ordered_rows(
        events, ["case_id"], ["at", "is_reminder", "id", "position"]
    )
    scanned = ordered.scan(mutation=max_before("arrival"))
    return scanned.rows.filter("is_reminder").select(
        "case_id", "reminder.*", "mutation"
    )


def with_first_reply(reminders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add ``replied_at``, the time of its first reply, to each distinct reminder.

    A reply is attributed to its case's latest reminder, so the first reply is always the next event
    on the timeline.
    """
    replies = (
        feedback.filter("case_id IS NOT NULL")
        .selectExpr("case_id", "received_at AS at", "true AS is_reply")
        .distinct()
    )
    reminder_events = _to_reminder_events(reminders).withColumn(
        "is_reply", F.lit(False)
    )
    events = reminder_events.unionByName(replies, allowMissingColumns=True)
    scanned = prepare_ordered_rows(events, ["case_id"], ["at", "is_reply", "id"]).scan(
        next=next_non_null(F.expr("struct(at, is_reply)"))
    )
    return scanned.rows.filter("NOT is_reply").selectExpr(
        "case_id", "reminder.*", "if(next.is_reply, next.at, NULL) AS replied_at"
    )


def _interleave_with_changes(reminders: DataFrame, changes: DataFrame) -> OrderedRows:
    """Order reminders and changes by time per case. Within a microsecond, changes sort first."""
    change_events = changes.selectExpr(
        "case_id",
        "changed_at AS at",
        "false AS is_reminder",
        "changed_nanos AS nanos",
        "seq AS id",
        "struct(* EXCEPT (case_id)) AS change",
    )
    events = _to_reminder_events(reminders).unionByName(
        change_events, allowMissingColumns=True
    )
    return prepare_ordered_rows(
        events, ["case_id"], ["at", "is_reminder", "nanos", "id"]
    )


def _to_reminder_events(reminders: DataFrame) -> DataFrame:
    return reminders.distinct().selectExpr(
        "case_id",
        "sent_at AS at",
        "true AS is_reminder",
        "reminder_id AS id",
        "struct(* EXCEPT (case_id)) AS reminder",
    )
