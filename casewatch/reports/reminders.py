"""Reports on the correctness, timeliness and effectiveness of sent reminders."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock, schedule
from casewatch.functions.clock import MINUTE, SECOND
from casewatch.functions.states import is_terminal
from casewatch.operators.deadlines import Rules, with_schedule
from casewatch.operators.ordered import prepare_ordered_rows, previous_non_null
from casewatch.operators.skew import lookup
from casewatch.operators.timeline import (
    with_answers,
    with_entry_as_of,
    with_first_reply,
    with_last_arrived_mutation,
)

# How long after its deadline a reminder still counts as on time.
GRACE_PERIOD = 5 * MINUTE
SERIES_KEY = ("case_id", "state", "changed_at")


def reminder_effectiveness(
    reminders: DataFrame, changes: DataFrame, max_attempt: int = 10
) -> DataFrame:
    """Compute the response rate and mean response time of reminders by state and attempt.

    Attempts beyond ``max_attempt`` are grouped with it.
    """
    sent = reminders.select(
        "reminder_id", "case_id", "state", "reminder_number", "sent_at"
    )
    response_micros = clock.micros_between("sent_at", "answer.changed_at")
    return (
        with_answers(sent, changes)
        .groupBy("state", F.expr(f"least(reminder_number, {max_attempt}) AS attempt"))
        .agg(
            F.expr("count(*) AS reminders"),
            F.expr("count(answer) AS answered"),
            F.expr("count(answer) / count(*) AS answer_rate"),
            (F.avg(response_micros) / SECOND).alias("mean_answer_seconds"),
        )
    )


def stale_reminders(reminders: DataFrame, entries: DataFrame) -> DataFrame:
    """Return reminders sent for a state the case had left, and whether that change had arrived."""
    sent = reminders.select("reminder_id", *SERIES_KEY, "sent_at")
    return (
        with_entry_as_of(sent, entries)
        .filter("entry.changed_at > changed_at AND entry.state <> state")
        .withColumn(
            "had_arrived", clock.to_wall_clock("entry.arrived_at") <= F.col("sent_at")
        )
        .selectExpr(
            "reminder_id",
            "case_id",
            "sent_at",
            "state AS reminded_state",
            "entry.state AS actual_state",
            "entry.changed_at AS actual_since",
            "had_arrived",
        )
    )


def reminders_after_discard(reminders: DataFrame, mutations: DataFrame) -> DataFrame:
    """Return reminders sent when the last mutation received for the case was a delete."""
    sent = reminders.select("reminder_id", "case_id", "state", "sent_at")
    return (
        with_last_arrived_mutation(sent, mutations)
        .filter("mutation.action = 'delete'")
        .selectExpr(
            *sent.columns,
            "mutation.seq AS delete_seq",
            "mutation.kind AS delete_kind",
            "mutation.at AS deleted_at",
        )
    )


def missed_reminders(
    stays: DataFrame,
    reminders: DataFrame,
    deleted_cases: DataFrame,
    rules: Rules,
    archive_start: datetime,
    now: datetime,
) -> DataFrame:
    """Return stays that exceeded their latest possible deadline with no archived reminder."""
    eligible_stays = stays.filter(
        (F.col("changed_at") >= clock.at(archive_start)) & ~is_terminal()
    )
    overdue = (
        with_schedule(eligible_stays, rules, "changed_at", "changed_nanos")
        .filter("policy <> 'never'")
        .select(
            "seq",
            *SERIES_KEY,
            schedule.latest_deadline(F.col("schedule")).alias("latest_due_at"),
            F.coalesce("left_at", clock.at(now)).alias("ended_at"),
        )
        .filter(clock.micros_between("latest_due_at", "ended_at") > GRACE_PERIOD)
    )
    return (
        lookup(overdue, deleted_cases, ["case_id"], "left_anti")
        .join(reminders.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_anti")
        .selectExpr(
            "seq",
            "case_id",
            "state",
            "changed_at AS entered_at",
            "latest_due_at",
            "ended_at",
        )
    )


def reminder_sequence_audit(reminders: DataFrame, rules: Rules) -> DataFrame:
    """Flag reminders as repeated, skipped, early or late relative to the previous in the series."""
    sent = reminders.select(
        *SERIES_KEY, "reminder_id", "reminder_number", "sent_at"
    ).distinct()
    with_previous = prepare_ordered_rows(
        sent, SERIES_KEY, ["sent_at", "reminder_id"]
    ).scan(
        previous=previous_non_null(
            F.expr("struct(reminder_id, reminder_number, sent_at)")
        )
    )
    schedule_col = F.col("schedule")
    sent_at = F.col("sent_at")
    finding = (
        F.when(F.expr("reminder_number <= previous.reminder_number"), "repeated")
        .when(F.expr("reminder_number > previous.reminder_number + 1L"), "skipped")
        .when(sent_at < schedule.earliest_deadline(schedule_col), "early")
        .when(
            sent_at
            > clock.add_micros(schedule.latest_deadline(schedule_col), GRACE_PERIOD),
            "late",
        )
    )
    return (
        with_schedule(
            with_previous.rows.filter("previous IS NOT NULL"), rules, "previous.sent_at"
        )
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .selectExpr(
            "reminder_id", "case_id", "previous.reminder_id AS previous_id", "finding"
        )
    )


def reminder_outages(
    reminders: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=30),
    burst_window: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find archive gaps longer than ``gap_threshold`` and count the reminders sent just after each.

    The count covers the ``burst_window`` starting at the end of the gap. Reminders are grouped
    into time buckets of size ``gap_threshold``. No such gap fits inside one bucket, so only the
    first and last reminder of each bucket need to be sorted.
    """
    if burst_window > gap_threshold:
        raise ValueError("the burst can't be longer than the silence")
    threshold_micros = clock.length(gap_threshold)
    sent = reminders.select(
        "reminder_id",
        "sent_at",
        clock.truncate_to_period("sent_at", threshold_micros).alias("period"),
    )
    bucket_bounds = sent.groupBy("period").agg(
        F.expr("min(sent_at) AS silent_until"), F.expr("max(sent_at) AS last")
    )
    gap_micros = clock.micros_between("silent_from", "silent_until")
    outages = (
        prepare_ordered_rows(bucket_bounds, [], ["period"])
        .scan(silent_from=previous_non_null("last"))
        .rows.filter(gap_micros > threshold_micros)
        .select(
            "silent_from",
            "silent_until",
            F.explode(
                F.array("period", clock.add_micros("period", threshold_micros))
            ).alias("period"),
        )
    )
    return (
        lookup(sent, outages, ["period"], "inner")
        .filter(
            clock.micros_between("silent_until", "sent_at") < clock.length(burst_window)
        )
        .groupBy(
            "silent_from", "silent_until", (gap_micros / SECOND).alias("silent_seconds")
        )
        .agg(F.expr("count(DISTINCT reminder_id) AS burst"))
    )


def feedback_rates(
    reminders: DataFrame,
    feedback: DataFrame,
    reply_window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compute the rate of "not applicable" replies within ``reply_window``, by week and state."""
    sent = reminders.select("reminder_id", "case_id", "state", "sent_at")
    is_refused = clock.micros_between("sent_at", "replied_at") <= clock.length(
        reply_window
    )
    return (
        with_first_reply(sent, feedback)
        .groupBy(clock.truncate_to_week("sent_at").alias("week"), "state")
        .agg(F.expr("count(*) AS reminders"), F.count_if(is_refused).alias("refused"))
        .withColumn("refusal_rate", F.expr("refused / reminders"))
    )
