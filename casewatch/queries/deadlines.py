"""Queries for deadline assignment, policy audits and reminder load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from casewatch.operators import deadlines
from casewatch.operators.messages import extract_upserts
from casewatch.queries.dataset import FEED_START, Dataset, format_deadline
from casewatch.reports import deadlines as reports
from casewatch.schemas import CASES, PAYMENTS, PERSONS


def assign_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy and deadline for each valid state change."""
    data = Dataset(spark, data_dir)
    return deadlines.assign_deadlines(data.changes(), data.case_rules()).select(
        "seq",
        "case_id",
        "state",
        "changed_at",
        "changed_nanos",
        "policy",
        format_deadline(),
    )


def spread_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deadlines for long-wait states, jittered within their ranges to avoid bursts."""
    data = Dataset(spark, data_dir)
    return deadlines.get_spread_deadlines(data.entries(), data.case_rules()).select(
        "seq",
        "case_id",
        "state",
        "changed_at",
        "earliest_at",
        "latest_at",
        "next_reminder_at",
    )


def business_hours_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deadlines for payment states, deferred to the payment system's business hours."""
    data = Dataset(spark, data_dir)
    return deadlines.get_business_hours_deadlines(
        data.entries(), data.case_rules()
    ).select(
        "seq", "case_id", "changed_at", "is_open", "reminder_day", "next_reminder_at"
    )


def night_window_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evening or night deadlines assigned to states without a rule."""
    data = Dataset(spark, data_dir)
    return deadlines.get_night_window_deadlines(
        data.entries(), data.case_rules()
    ).select("seq", "case_id", "state", "changed_at", "drawn_hour", "next_reminder_at")


def unknown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states in the log that have no policy, so they can be added to the policy table."""
    data = Dataset(spark, data_dir)
    return deadlines.find_unknown_states(extract_upserts(data.log()), data.case_rules())


def deadline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored deadlines against the current policies to find cases to recompute."""
    data = Dataset(spark, data_dir)
    return reports.deadline_audit(data.table(CASES), data.case_rules()).select(
        "case_id", "state", "policy", "needs_recompute", format_deadline(), "verdict"
    )


def scheduled_reminder_load(
    spark: SparkSession, data_dir: str, start: datetime = FEED_START, hours: int = 168
) -> DataFrame:
    """Count scheduled reminders per hour for capacity planning, over one week by default."""
    table_dfs = map(Dataset(spark, data_dir).table, (CASES, PERSONS, PAYMENTS))
    return reports.scheduled_reminder_load(*table_dfs, start, hours)


def expected_reminder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly each policy distributes first deadlines over the hours of the week."""
    data = Dataset(spark, data_dir)
    return reports.expected_reminder_load(data.entries(), data.case_rules())
