"""Streaming inactivity reminders for persons with no recent case activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewatch.functions import clock
from casewatch.operators.messages import project_state_changes
from casewatch.operators.persons import activity_spells
from casewatch.operators.reminders import PERSON_REMINDER
from casewatch.plans.reminders import publish_events
from casewatch.schemas import Table
from casewatch.sources.locations import Locations
from casewatch.sources.store import TableStore, Transaction
from casewatch.streaming.keepers.persons import ActivitySessionProcessor
from casewatch.streaming.keyed import KeyedTable, build_stateful_operator
from casewatch.streaming.runner import StreamSettings, advance_clock, start_committing

_SESSION_TYPE = "struct<first_micros:bigint,last_micros:bigint,changes:bigint,reminded_micros:bigint>"
# Sessions are separated by more than the idle timeout, so elapsed time bounds the array size.
PERSON_SESSIONS = Table(
    "person_spells",
    {"person_id": "string", "spells": f"array<{_SESSION_TYPE}>"},
    key=("person_id",),
)


def start_idle_reminders(
    site: Locations, idle: timedelta, log: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that emits one reminder when a person has no state change for longer than ``idle``.

    Any message advances the stream clock, so the reminder fires without further messages for that
    person. A late message may extend a session that already triggered a reminder, but only activity
    after that reminder can trigger another.
    """
    processor = ActivitySessionProcessor(clock.length(idle))
    person_state = KeyedTable(
        site.store,
        build_stateful_operator(processor, PERSON_SESSIONS, last_micros="bigint"),
    )

    def process_batch(txn: Transaction, messages: DataFrame) -> None:
        if (now := advance_clock(txn, messages)) is None:
            return
        closed_sessions = person_state.apply(
            txn, activity_spells(project_state_changes(messages), idle), now
        )
        due_reminders = _add_session_timestamps(closed_sessions, idle).withColumns(
            {
                "last_activity_at": clock.to_wall_clock("last_arrived_at"),
                "due_at": clock.to_wall_clock("due_at"),
            }
        )
        publish_events(txn, site, due_reminders, PERSON_REMINDER)

    return start_committing(
        log, site.store, process_batch, settings, keyed=[person_state]
    )


def read_closed_sessions(store: TableStore, idle: timedelta) -> DataFrame:
    """Return the sessions closed as of the stream clock, including corrections from late messages."""
    sessions = store.read(PERSON_SESSIONS).select("person_id", F.inline("spells"))
    is_closed = F.col("last_micros") + clock.length(idle) < F.lit(
        store.position("clock")
    )
    return _add_session_timestamps(sessions.filter(is_closed), idle).select(
        "person_id", "due_at", "last_arrived_at", "changes"
    )


def _add_session_timestamps(sessions: DataFrame, idle: timedelta) -> DataFrame:
    return sessions.selectExpr(
        "*",
        "timestamp_micros(last_micros) AS last_arrived_at",
        f"timestamp_micros(last_micros + {clock.length(idle)}) AS due_at",
    )
