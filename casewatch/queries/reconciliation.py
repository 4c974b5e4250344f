"""Queries that request reconciliation and report on its coverage and discrepancies."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from casewatch.functions.wire import CHANGE, SNAPSHOT
from casewatch.operators import messages
from casewatch.operators.payments import split_valid_changes
from casewatch.plans import persons as jobs
from casewatch.queries.dataset import FEED_END, RECONCILIATION_CYCLE_DAYS, Dataset
from casewatch.reports import reconciliation as reports
from casewatch.schemas import CASES, PAYMENT_CHANGES, PAYMENTS, PERSONS

TODAY = FEED_END.date()
INCIDENT_TIME = datetime(2024, 3, 13, 14)


def request_reconciliation(
    spark: SparkSession,
    data_dir: str,
    day: date = TODAY,
    cycle_days: int = RECONCILIATION_CYCLE_DAYS,
) -> DataFrame:
    """Schedule and publish a full cycle of snapshot requests, and return one row per person."""
    data = Dataset(spark, data_dir)
    return jobs.request_reconciliation(
        data.new_site(PERSONS), data.log(), day, cycle_days, days_to_publish=cycle_days
    )


def reconciliation_coverage(
    spark: SparkSession,
    data_dir: str,
    day: date = TODAY,
    cycle_days: int = RECONCILIATION_CYCLE_DAYS,
) -> DataFrame:
    """Report who was not reconciled in the last cycle, and their activity since last reconciled."""
    data = Dataset(spark, data_dir)
    batch = messages.parse_batch(data.log(), (CHANGE, SNAPSHOT))
    cutoff_date = day - timedelta(days=cycle_days)
    return reports.reconciliation_coverage(
        data.table(PERSONS), batch.changes, batch.snapshots, cutoff_date
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the case table had drifted when each snapshot arrived."""
    data = Dataset(spark, data_dir)
    batch = messages.parse_batch(data.log())
    return reports.snapshot_drift(data.table(CASES), batch.mutations, batch.snapshots)


def cases_omitted_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that are still stored but missing from their person's latest snapshot."""
    data = Dataset(spark, data_dir)
    batch = messages.parse_batch(data.log())
    return reports.cases_omitted_by_snapshot(
        data.table(CASES), batch.mutations, batch.snapshots
    )


def resurrected_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discarded cases that were reinserted by a late or redelivered message.

    These cases keep getting reminders indefinitely.
    """
    return reports.resurrected_cases(
        messages.materialize_mutations(Dataset(spark, data_dir).log())
    )


def cases_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = INCIDENT_TIME
) -> DataFrame:
    """Compare each case's recorded and actual state as of ``moment``, for incident analysis."""
    data = Dataset(spark, data_dir)
    return reports.cases_as_of(
        data.table(CASES), messages.materialize_mutations(data.log()), moment
    )


def payment_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that differ between the snapshots and the payment feed."""
    data = Dataset(spark, data_dir)
    valid_changes_df, _ = split_valid_changes(data.table(PAYMENT_CHANGES))
    snapshot_payments_df = messages.flatten_snapshot_payments(data.log())
    return reports.payment_snapshot_drift(
        data.table(PAYMENTS), valid_changes_df, snapshot_payments_df
    )
