"""Queries for the person and payment tables, backups, and legacy database exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators import constraints, legacy, payments, persons
from casewatch.operators.reminders import PERSON_REMINDER, RECONCILIATION_REQUEST
from casewatch.plans import maintenance
from casewatch.plans import payments as payment_jobs
from casewatch.plans import persons as person_jobs
from casewatch.queries.dataset import (
    FEED_START,
    IDLE_PERIOD,
    RECONCILIATION_CYCLE_DAYS,
    Dataset,
    format_deadline,
)
from casewatch.schemas import PAYMENT_CHANGES, PAYMENTS, PERSONS, TOPIC_RECORDS, Table
from casewatch.sources.locations import Locations

TOPIC_DAYS = tuple(FEED_START.date() + timedelta(days=n) for n in range(21))

_PAYMENT_COLUMNS = (
    "payment_id",
    "person_id",
    "employer_id",
    "payment_type",
    "status",
    "changed_at",
    "changed_nanos",
    "change_id",
)


def track_person_activity(
    spark: SparkSession, data_dir: str, idle: timedelta = IDLE_PERIOD
) -> DataFrame:
    """Apply the log and return the person table with latest activity and idle deadlines."""
    data = Dataset(spark, data_dir)
    return person_jobs.track_person_activity(
        data.new_site(PERSONS).store, data.log(), idle
    )


def daily_person_runs(
    spark: SparkSession, data_dir: str, days: Sequence[date] = TOPIC_DAYS
) -> DataFrame:
    """Run the daily job on the topic and return the person table with per-person message stats."""
    data = Dataset(spark, data_dir)
    cycle_days = RECONCILIATION_CYCLE_DAYS
    site = data.new_site(PERSONS)
    records = data.table(TOPIC_RECORDS)
    for day in days:
        person_jobs.run_daily_person_job(
            site, records, day, IDLE_PERIOD, cycle_days, day == days[-1]
        )
    next_request_day = persons.next_turn(days[-1] + timedelta(days=1), cycle_days)
    return (
        site.store.read(PERSONS)
        .join(
            _count_messages_per_person(site, PERSON_REMINDER, "run_day").alias(
                "reminded"
            ),
            "person_id",
            "left",
        )
        .join(
            _count_messages_per_person(site, RECONCILIATION_REQUEST, "request_day"),
            "person_id",
            "left",
        )
        .select(
            *PERSONS.columns,
            F.zeroifnull("reminded.messages").alias("reminders"),
            F.col("run_day").alias("last_reminded_day"),
            F.col("request_day").alias("last_requested_day"),
            next_request_day.alias("next_request_day"),
        )
    )


def person_last_activity(
    spark: SparkSession, data_dir: str, idle: timedelta = IDLE_PERIOD
) -> DataFrame:
    """Preview the person rows that the log would insert or update."""
    data = Dataset(spark, data_dir)
    merged = persons.person_last_activity(data.table(PERSONS), data.changes(), idle)
    return merged.filter("outcome <> 'kept'")


def track_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge status changes into the payment table; ``change_id`` identifies a new row's source."""
    data = Dataset(spark, data_dir)
    changes = data.table(PAYMENT_CHANGES)
    merged = payment_jobs.merge_payment_changes(
        data.new_site(PAYMENTS), changes, data.payment_rules()
    )
    return merged.select(*_PAYMENT_COLUMNS, "reminder_count", format_deadline())


def latest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the payment rows that the status changes would upsert."""
    data = Dataset(spark, data_dir)
    valid_changes, _ = payments.split_valid_changes(data.table(PAYMENT_CHANGES))
    existing = data.table(PAYMENTS).drop("payload")
    merged = payments.upsert_payments(
        existing, valid_changes.drop("payload"), data.payment_rules()
    )
    return merged.filter("change_id IS NOT NULL").select(
        *_PAYMENT_COLUMNS, format_deadline()
    )


def save_and_restore_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the three state tables as one version, restore them and return the restored rows."""
    return _union_state_tables(_backup_and_restore(Dataset(spark, data_dir)))


def state_table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify a backup, returning each table's restored row count and whether checksums match."""
    data = Dataset(spark, data_dir)
    row_hashes = (
        df.selectExpr(
            f"'{_short_name(table)}' AS table_name",
            f"{sign} AS sign",
            "xxhash64(*) AS digest",
        )
        for table, restored in _backup_and_restore(data).items()
        for sign, df in ((1, restored), (-1, data.table(table)))
    )
    return (
        reduce(DataFrame.union, row_hashes)
        .groupBy("table_name")
        .agg(
            F.expr("count_if(sign = 1) AS row_count"),
            F.expr("sum(sign * cast(digest AS decimal(19))) = 0 AS intact"),
        )
    )


def migrate_legacy_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the case table from the valid rows of the legacy export."""
    migrated = _migrate_table(Dataset(spark, data_dir), legacy.OLD_CASES)
    return migrated.withColumn("next_reminder_at", format_deadline())


def migrate_legacy_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person table from the legacy export, restoring leading zeros in IDs."""
    return _migrate_table(Dataset(spark, data_dir), legacy.OLD_PERSONS)


def migrate_legacy_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment table from the valid rows of the legacy export."""
    migrated = _migrate_table(Dataset(spark, data_dir), legacy.OLD_PAYMENTS)
    return migrated.withColumn("next_reminder_at", format_deadline())


def upgrade_legacy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview every exported row in the current schema, before invalid rows are rejected."""
    data = Dataset(spark, data_dir)
    return _union_state_tables(
        {
            layout.present: legacy.upgrade_legacy_table(data.table(layout.old), layout)
            for layout in legacy.OLD_LAYOUTS
        }
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported rows that violate database constraints, with the reasons."""
    data = Dataset(spark, data_dir)
    violations = (
        constraints.check_constraints(
            data.table(layout.old), layout.constraints
        ).selectExpr(f"'{layout.old.name}' AS table_name", "*")
        for layout in legacy.OLD_LAYOUTS
    )
    return reduce(DataFrame.union, violations)


def _backup_and_restore(data: Dataset) -> dict[Table, DataFrame]:
    backup_store = data.new_site().store
    tables = {table: data.table(table) for table in maintenance.STATE_TABLES}
    return maintenance.restore_tables(
        backup_store, maintenance.save_tables(backup_store, tables)
    )


def _migrate_table(data: Dataset, layout: legacy.LegacyLayout) -> DataFrame:
    migrated = maintenance.migrate_legacy_export(
        data.new_site(), data.path(layout.old), layout
    )
    return migrated.drop(*layout.present.optional)


def _union_state_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Project the three state tables onto a common schema and union them."""
    state_cols = (
        "changed_at",
        "changed_nanos",
        "next_reminder_at",
        "reminder_count",
        "payload",
    )
    person_exprs = ("last_activity_at", "NULL", "next_reminder_at", "NULL", "NULL")
    aligned_dfs = (
        df.selectExpr(
            f"'{_short_name(table)}'",
            *table.key,
            "person_id",
            *(person_exprs if table is PERSONS else state_cols),
        ).toDF("table_name", "row_key", "person_id", *state_cols)
        for table, df in tables.items()
    )
    return reduce(DataFrame.union, aligned_dfs).withColumn(
        "next_reminder_at", format_deadline()
    )


def _short_name(table: Table) -> str:
    return table.name.removeprefix("stored_")


def _count_messages_per_person(site: Locations, event_name: str, day: str) -> DataFrame:
    """Count each person's ``event_name`` outbox messages and get the latest ``day`` field value."""
    messages = (
        site.messages(event_name)
        .read(site.store.spark)
        .withColumnRenamed("key", "person_id")
    )
    last_day = F.max(F.from_json("value", f"{day} date")[day]).alias(day)
    return messages.groupBy("person_id").agg(F.expr("count(*) AS messages"), last_day)
