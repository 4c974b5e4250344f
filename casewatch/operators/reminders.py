"""Apply reminder runs to cases and payments, and build the outgoing messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock, schedule
from casewatch.functions.columns import bind_once, with_pushdown_barrier
from casewatch.functions.states import is_terminal
from casewatch.operators.deadlines import Rules, assign_deadlines, with_policy

CASE_REMINDER = "case_reminder"
PERSON_REMINDER = "person_reminder"
PAYMENT_REMINDER = "payment_reminder"
RECONCILIATION_REQUEST = "reconciliation_request"

# Columns included in each outgoing message, in addition to the event name and person id.
_COMMON_MESSAGE_FIELDS = (
    "changed_at",
    "changed_nanos",
    "reminder_count",
    "last_sent_at AS sent_at",
    "next_reminder_at",
)
_MESSAGE_FIELDS = {
    CASE_REMINDER: ("case_id", "employer_id", "state", *_COMMON_MESSAGE_FIELDS),
    PAYMENT_REMINDER: (
        "payment_id",
        "employer_id",
        "payment_type",
        "status",
        *_COMMON_MESSAGE_FIELDS,
    ),
    PERSON_REMINDER: ("last_activity_at", "due_at"),
    RECONCILIATION_REQUEST: ("request_day",),
}


def is_due(run_at: datetime) -> Column:
    """Return whether the deadline has been reached and no reminder was sent at or after ``run_at``."""
    now = clock.at(run_at)
    not_yet_sent = F.isnull("last_sent_at") | (F.col("last_sent_at") < now)
    return (F.col("next_reminder_at") <= now) & not_yet_sent


def is_due_case(run_at: datetime) -> Column:
    return is_due(run_at) & ~is_terminal()


def get_due_cases(cases: DataFrame, run_at: datetime) -> DataFrame:
    """Return the cases due for a reminder. The predicate is pushed down to the Parquet scan."""
    return cases.filter(is_due_case(run_at))


def advance_case_reminders(
    cases: DataFrame, rules: Rules, run_at: datetime
) -> DataFrame:
    """Return the full case table after a reminder run; see ``apply_reminder_run``."""
    return apply_reminder_run(cases, is_due_case(run_at), rules, run_at)


def advance_payment_reminders(
    payments: DataFrame, rules: Rules, run_at: datetime
) -> DataFrame:
    """Return the full payment table after a reminder run; see ``apply_reminder_run``."""
    return apply_reminder_run(payments, is_due(run_at), rules, run_at)


def apply_reminder_run(
    df: DataFrame, due_condition: Column, rules: Rules, run_at: datetime
) -> DataFrame:
    """Flag due rows as ``reminded``, increment their count, and reschedule them from ``run_at``.

    A row gets one reminder no matter how overdue it is. ``due_at`` is the deadline before the run.
    """
    flagged = df.withColumns(
        {
            "reminded": F.coalesce(due_condition, F.lit(False)),
            "due_at": F.col("next_reminder_at"),
        }
    )
    reminded = F.col("reminded")
    return assign_deadlines(flagged, rules, run_at, where=reminded).withColumns(
        {
            "reminder_count": F.expr("reminder_count + int(reminded)"),
            "last_sent_at": F.when(reminded, clock.at(run_at)).otherwise(
                F.col("last_sent_at")
            ),
        }
    )


def advance_through_runs(
    cases: DataFrame, rules: Rules, run_times: Sequence[datetime]
) -> DataFrame:
    """Return the case table after several runs, with each case's reminders in the array ``sent``.

    Cases are independent, so this is equivalent to calling ``advance_case_reminders`` once per run,
    but reads and writes the table only once.
    """
    sent_schema = (
        "array<struct<last_sent_at: timestamp_ntz, next_reminder_at: timestamp_ntz>>"
    )

    def append_if_due(acc: Column, run_at: Column) -> Column:
        deadline = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["next_reminder_at"], "next_reminder_at"
        )
        due = (deadline <= run_at) & (
            F.isnull("last_sent_at") | (F.col("last_sent_at") < run_at)
        )
        next_deadline = bind_once(
            schedule.build_schedule(run_at, F.lit(0)),
            lambda schedule_col: schedule.pick_deadline(
                schedule_col, *rules.draws(run_at)
            ),
        )
        reminder = F.struct(
            run_at.alias("last_sent_at"), next_deadline.alias("next_reminder_at")
        )
        return F.when(due, F.concat(acc, F.array(reminder))).otherwise(acc)

    empty_array = F.array().cast(sent_schema)
    sorted_runs = F.array(*map(clock.at, sorted(set(run_times)))).cast(
        "array<timestamp_ntz>"
    )
    due_by_last_run = is_due_case(max(run_times, default=datetime.min))
    sent = F.when(
        due_by_last_run, F.aggregate(sorted_runs, empty_array, append_if_due)
    ).otherwise(empty_array)
    last_reminder = "try_element_at(sent, -1)"
    return (
        with_policy(cases, rules)
        .withColumn("sent", with_pushdown_barrier(sent))
        .withColumns(
            {
                "reminder_count": F.expr("reminder_count + size(sent)"),
                "last_sent_at": F.expr(
                    f"coalesce({last_reminder}.last_sent_at, last_sent_at)"
                ),
                "next_reminder_at": F.expr(
                    f"coalesce({last_reminder}.next_reminder_at, next_reminder_at)"
                ),
            }
        )
    )


def explode_sent_reminders(advanced_cases: DataFrame) -> DataFrame:
    """Explode ``advance_through_runs`` output to one row per reminder, with the case just after it."""
    return advanced_cases.selectExpr(
        "*", "posexplode(sent) AS (nth, sending)"
    ).withColumns(
        {
            "reminder_count": F.expr("reminder_count - size(sent) + nth + 1"),
            "last_sent_at": F.col("sending.last_sent_at"),
            "next_reminder_at": F.col("sending.next_reminder_at"),
        }
    )


def build_message_json(event_name: str, *extra_fields: str) -> Column:
    """Build an outgoing message's JSON. It is identical on reruns, so consumers can deduplicate."""
    fields = ", ".join(
        [
            f"'{event_name}' AS `@event_name`",
            "person_id",
            *_MESSAGE_FIELDS[event_name],
            *extra_fields,
        ]
    )
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.to_json(F.expr(f"struct({fields})"), json_options)


def with_message_key_value(
    df: DataFrame, event_name: str, *extra_fields: str
) -> DataFrame:
    """Add each row's message ``key`` and ``value``, including any ``extra_fields`` in the value."""
    return df.withColumns(
        {
            "key": F.col("person_id"),
            "value": build_message_json(event_name, *extra_fields),
        }
    )
