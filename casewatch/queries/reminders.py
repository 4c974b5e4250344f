"""Queries that send reminders, preview reminder runs and audit sent reminders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators import persons, reminders
from casewatch.operators.history import stays
from casewatch.operators.messages import mutations, parse_batch
from casewatch.operators.reminders import CASE_REMINDER
from casewatch.plans import reminders as jobs
from casewatch.queries.dataset import (
    ARCHIVE_START,
    FEED_END,
    FEED_START,
    Dataset,
    format_deadline,
)
from casewatch.reports import reminders as reports
from casewatch.schemas import (
    CASES,
    PAYMENTS,
    PERSONS,
    REMINDER_FEEDBACK,
    SENT_REMINDERS,
)

CASE_RUN_AT = FEED_START.replace(hour=12)
PAYMENT_RUN_AT = FEED_START.replace(hour=21, minute=30)
PERSON_RUN_AT = FEED_START.replace(day=23)
WORKING_DAY_RUNS = tuple(FEED_START.replace(hour=hour) for hour in range(8, 19))

_PAYMENT_COLUMNS = (
    "payment_id",
    "person_id",
    "payment_type",
    "status",
    "due_at",
    "reminder_count",
)


def send_case_reminders(
    spark: SparkSession, data_dir: str, run_at: datetime = CASE_RUN_AT
) -> DataFrame:
    """Send reminders for due cases, and return one row per reminder with its published message."""
    data = Dataset(spark, data_dir)
    cases_df = jobs.send_case_reminders(data.new_site(CASES), data.case_rules(), run_at)
    return cases_df.filter("reminded").select(
        "case_id",
        "person_id",
        "employer_id",
        "state",
        "changed_at",
        "due_at",
        "reminder_count",
        format_deadline(),
        reminders.build_message_json(CASE_REMINDER).alias("message"),
    )


def send_person_reminders(
    spark: SparkSession, data_dir: str, run_at: datetime = PERSON_RUN_AT
) -> DataFrame:
    """Send reminders for idle persons, and return the full person table after the run."""
    persons_df = jobs.send_person_reminders(
        Dataset(spark, data_dir).new_site(PERSONS), run_at
    )
    return persons_df.select(
        "person_id", "last_activity_at", "reminded", "next_reminder_at"
    )


def send_payment_reminders(
    spark: SparkSession, data_dir: str, run_at: datetime = PAYMENT_RUN_AT
) -> DataFrame:
    """Send reminders for due payments, and return one row per reminder."""
    data = Dataset(spark, data_dir)
    payments_df = jobs.send_payment_reminders(
        data.new_site(PAYMENTS), data.payment_rules(), run_at
    )
    return payments_df.filter("reminded").select(*_PAYMENT_COLUMNS, format_deadline())


def hourly_reminder_runs(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = WORKING_DAY_RUNS
) -> DataFrame:
    """Execute a day's scheduled runs in sequence, and return one row per reminder.

    Each run starts from the state left by the previous run.
    """
    data = Dataset(spark, data_dir)
    return jobs.make_scheduled_runs(
        data.new_site(CASES), data.case_rules(), runs
    ).select(
        "case_id",
        F.col("last_sent_at").alias("run_at"),
        "state",
        "reminder_count",
        format_deadline(),
    )


def publish_events(
    spark: SparkSession, data_dir: str, run_at: datetime = CASE_RUN_AT
) -> DataFrame:
    """Send case reminders and return the keyed JSON records written to the outbox."""
    data = Dataset(spark, data_dir)
    locations = data.new_site(CASES)
    jobs.send_case_reminders(locations, data.case_rules(), run_at)
    return locations.messages(CASE_REMINDER).read(spark)


def due_case_reminders(
    spark: SparkSession, data_dir: str, run_at: datetime = CASE_RUN_AT
) -> DataFrame:
    """Preview the cases that are due for a reminder at ``run_at``."""
    due_df = reminders.get_due_cases(Dataset(spark, data_dir).table(CASES), run_at)
    return due_df.selectExpr(
        "case_id", "person_id", "state", "reminder_count", "next_reminder_at AS due_at"
    )


def advance_case_reminders(
    spark: SparkSession, data_dir: str, run_at: datetime = CASE_RUN_AT
) -> DataFrame:
    """Preview each case's reminder count and deadline after a run."""
    data = Dataset(spark, data_dir)
    cases_df = reminders.advance_case_reminders(
        data.table(CASES), data.case_rules(), run_at
    )
    return cases_df.select(
        "case_id", "state", "reminded", "reminder_count", format_deadline()
    )


def due_person_reminders(
    spark: SparkSession, data_dir: str, run_at: datetime = PERSON_RUN_AT
) -> DataFrame:
    """Preview the persons that are due for a reminder at ``run_at``."""
    persons_df = persons.due_person_reminders(
        Dataset(spark, data_dir).table(PERSONS), run_at
    )
    return persons_df.filter("reminded").select(
        "person_id", "last_activity_at", "due_at"
    )


def due_payment_reminders(
    spark: SparkSession, data_dir: str, run_at: datetime = PAYMENT_RUN_AT
) -> DataFrame:
    """Preview the payments that are due for a reminder at ``run_at``, with updated counts."""
    data = Dataset(spark, data_dir)
    payments_df = reminders.advance_payment_reminders(
        data.table(PAYMENTS), data.payment_rules(), run_at
    )
    return payments_df.filter("reminded").select(*_PAYMENT_COLUMNS)


def reminder_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often reminders lead to a state change, by state and attempt number."""
    data = Dataset(spark, data_dir)
    return reports.reminder_effectiveness(data.table(SENT_REMINDERS), data.changes())


def stale_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reminders sent for a state that the case had already left."""
    data = Dataset(spark, data_dir)
    return reports.stale_reminders(data.table(SENT_REMINDERS), data.entries())


def reminders_after_discard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reminders sent for already discarded cases, which indicate a missed discard."""
    data = Dataset(spark, data_dir)
    return reports.reminders_after_discard(
        data.table(SENT_REMINDERS), mutations(data.log())
    )


def missed_reminders(
    spark: SparkSession,
    data_dir: str,
    archive_start: datetime = ARCHIVE_START,
    now: datetime = FEED_END,
) -> DataFrame:
    """Find service-level breaches: state intervals that passed their deadline with no reminder."""
    data = Dataset(spark, data_dir)
    sent_df = data.table(SENT_REMINDERS)
    batch = parse_batch(data.log())
    return reports.missed_reminders(
        stays(batch.changes),
        sent_df,
        batch.deleted_cases,
        data.case_rules(),
        archive_start,
        now,
    )


def reminder_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reminders that were duplicated, skipped, or sent in violation of their policy."""
    data = Dataset(spark, data_dir)
    return reports.reminder_sequence_audit(
        data.table(SENT_REMINDERS), data.case_rules()
    )


def reminder_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes between reminders, and the burst after each gap."""
    return reports.reminder_outages(Dataset(spark, data_dir).table(SENT_REMINDERS))


def feedback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many reminders received "not applicable" feedback, by week and state."""
    data = Dataset(spark, data_dir)
    return reports.feedback_rates(
        data.table(SENT_REMINDERS), data.table(REMINDER_FEEDBACK)
    )
