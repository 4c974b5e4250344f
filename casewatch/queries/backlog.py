"""Backlog queries for pending cases and payments, by state, employer and person."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from casewatch.operators.messages import mutations, extract_upserts
from casewatch.operators.payments import split_valid_changes
from casewatch.queries.dataset import FEED_END, FEED_START, Dataset
from casewatch.reports import backlog
from casewatch.schemas import CASES, PAYMENT_CHANGES, PAYMENTS, PERSONS

FIRST_DAY = FEED_START.date()
LAST_DAY = FEED_END.date() - timedelta(days=1)


def daily_state_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count cases by state at the end of each day, to show where backlogs build up."""
    dataset = Dataset(spark, data_dir)
    log = dataset.log()
    return backlog.daily_state_backlog(
        dataset.table(CASES), log, mutations(log), first_day, last_day
    )


def backlog_aging(
    spark: SparkSession, data_dir: str, now: datetime = FEED_END
) -> DataFrame:
    """Report how long the open cases in each state have been waiting."""
    return backlog.backlog_aging(Dataset(spark, data_dir).final_cases(), now)


def employer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employers by open cases, and count the cases awaiting the employer's income report."""
    return backlog.employer_backlog(Dataset(spark, data_dir).final_cases())


def stuck_payments(
    spark: SparkSession, data_dir: str, now: datetime = FEED_END
) -> DataFrame:
    """List the payments that have waited far longer than is usual for their status."""
    dataset = Dataset(spark, data_dir)
    valid_changes, _ = split_valid_changes(dataset.table(PAYMENT_CHANGES))
    return backlog.stuck_payments(
        dataset.table(PAYMENTS), valid_changes, dataset.payment_rules(), now
    )


def most_reminded_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten cases with the most reminders in each state, to identify stuck cases."""
    return backlog.most_reminded_cases(Dataset(spark, data_dir).table(CASES))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of twenty open cases per state for manual review."""
    return backlog.audit_sample(Dataset(spark, data_dir).table(CASES))


def person_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's cases, payments and next reminder for support staff."""
    return backlog.person_overview(
        *map(Dataset(spark, data_dir).table, (CASES, PERSONS, PAYMENTS))
    )


def linked_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the person ids that share cases, to detect id changes and misassigned ids."""
    dataset = Dataset(spark, data_dir)
    case_records = dataset.table(CASES).unionByName(
        extract_upserts(dataset.log()), allowMissingColumns=True
    )
    return backlog.linked_person_ids(case_records)
