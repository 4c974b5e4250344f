"""Queries that run the streaming jobs as batched backfills, each with a restart midway."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casewatch.operators.reminders import CASE_REMINDER
from casewatch.queries.cases import CASE_COLUMNS
from casewatch.queries.dataset import IDLE_PERIOD, Dataset, format_deadline
from casewatch.schemas import (
    CASES,
    PAYMENT_CHANGES,
    PAYMENTS,
    PERSONS,
    REMINDER_FEEDBACK,
    SENT_REMINDERS,
)
from casewatch.sources.feeds import Feed
from casewatch.sources.files import HadoopFiles
from casewatch.sources.locations import Locations
from casewatch.sources.scratch import new_temp_path
from casewatch.sources.tables import read_table
from casewatch.streaming import answers, cases, handlers, messages, payments, persons
from casewatch.streaming.backfill import backfill, assign_batches, align_to_log_batches


def run_case_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case table after the service has consumed the log and sent its reminders."""
    cases_df = _run_service(Dataset(spark, data_dir)).store.read(CASES.schedule)
    return cases_df.select(
        *CASE_COLUMNS, "reminder_count", "last_sent_at", format_deadline()
    )


def run_all_handlers(
    spark: SparkSession, data_dir: str, idle: timedelta = IDLE_PERIOD
) -> DataFrame:
    """Process messages, feedback and reminders in one stream, and return all cases and persons."""
    data = Dataset(spark, data_dir)
    locations = data.new_site(CASES, PERSONS)
    log_df = _read_batched_log(data)
    handler = handlers.CombinedBatchHandler(locations, data.case_rules(), idle)
    backfill(
        handler.start,
        log_df,
        align_to_log_batches(data.table(REMINDER_FEEDBACK), "received_at", log_df),
    )
    handler.finish()
    cases_df = (
        locations.store.read(cases.LIVE_CASES)
        .withColumn("next_reminder_at", format_deadline())
        .selectExpr(
            "'cases' AS table_name",
            "case_id AS row_key",
            "state",
            "changed_at",
            "changed_nanos",
            "feedback_id",
            "cast(NULL AS timestamp_ntz) AS idle_due_at",
            "reminder_count",
            "next_reminder_at",
        )
    )
    persons_df = locations.store.read(PERSONS).selectExpr(
        "'persons' AS table_name",
        "person_id AS row_key",
        "last_activity_at AS changed_at",
        "next_reminder_at AS idle_due_at",
    )
    return cases_df.unionByName(persons_df, allowMissingColumns=True)


def stream_case_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed JSON reminders that the service publishes while consuming the log."""
    return _run_service(Dataset(spark, data_dir)).messages(CASE_REMINDER).read(spark)


def stream_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case table changes published for downstream consumers, excluding no-ops."""
    data = Dataset(spark, data_dir)
    locations = data.new_site()
    locations.store.adopt({cases.CASE_STATES: data.path(CASES)})
    backfill(
        partial(cases.start_case_updates, locations.store, locations.outbox),
        _read_batched_log(data),
    )
    return Feed(locations.outbox, cases.CASE_UPDATES).read(spark)


def stream_route_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination and mutation counts of each change, discard and snapshot."""
    data = Dataset(spark, data_dir)
    locations = data.new_site()
    backfill(partial(messages.start_routing, locations), _read_batched_log(data))
    accepted_df = messages.accepted_feed(locations).read(spark)
    rejected_df = locations.rejected(messages.ROUTED_MESSAGES).read(spark)
    routed_df = accepted_df.selectExpr(
        "seq", "kind", "'accepted' AS destination", "upserts", "deletes"
    )
    return routed_df.union(
        rejected_df.selectExpr("seq", "kind", "'quarantine'", "0", "0")
    )


def stream_change_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upsert with the policy and deadline that the stream assigned to it."""
    data = Dataset(spark, data_dir)
    output_path = new_temp_path(spark, "change-deadlines")
    HadoopFiles(spark).make_folder(output_path)
    backfill(
        partial(messages.start_change_deadlines, output_path, data.case_rules()),
        _read_batched_log(data),
    )
    deadlines_df = read_table(spark, messages.CHANGE_DEADLINES, output_path)
    return deadlines_df.withColumn("next_reminder_at", format_deadline())


def stream_distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once topic into a feed with one record per state change."""
    data = Dataset(spark, data_dir)
    locations = data.new_site()
    backfill(
        partial(messages.start_distinct_changes, locations.store, locations.outbox),
        _read_batched_log(data),
    )
    return Feed(locations.outbox, messages.DISTINCT_CHANGES).read(spark)


def stream_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change counts per state and hour, after all late changes have been applied."""
    data = Dataset(spark, data_dir)
    store = data.new_site().store
    backfill(partial(messages.start_state_rates, store), _read_batched_log(data))
    return store.read(messages.STATE_RATES)


def stream_unknown_state_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published for states without a reminder rule, one per state and day."""
    data = Dataset(spark, data_dir)
    locations = data.new_site()
    start_stream = partial(
        messages.start_unknown_state_alerts,
        locations.store,
        locations.outbox,
        data.case_rules(),
    )
    backfill(start_stream, _read_batched_log(data))
    return Feed(locations.outbox, messages.STATE_ALERTS).read(spark)


def stream_idle_persons(
    spark: SparkSession, data_dir: str, idle: timedelta = IDLE_PERIOD
) -> DataFrame:
    """Return the activity sessions that ended with the person going idle and being reminded."""
    data = Dataset(spark, data_dir)
    locations = data.new_site()
    backfill(
        partial(persons.start_idle_reminders, locations, idle), _read_batched_log(data)
    )
    return persons.read_closed_sessions(locations.store, idle)


def stream_payment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running payment counts by type and status at the end of the payment feed."""
    data = Dataset(spark, data_dir)
    locations = data.new_site()
    locations.store.adopt({payments.PAYMENT_STATUSES: data.path(PAYMENTS)})
    changes_df = assign_batches(
        data.table(PAYMENT_CHANGES), "change_id", data.batch_rows
    )
    backfill(partial(payments.start_payment_backlog, locations), changes_df)
    return locations.store.read(payments.PAYMENT_BACKLOG)


def stream_reminder_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reminder with the state change that answered it, matched across two streams."""
    data = Dataset(spark, data_dir)
    store = data.new_site().store
    start_stream = partial(answers.start_answer_matching, store)
    reminders_df = assign_batches(
        data.table(SENT_REMINDERS), "reminder_id", data.batch_rows
    )
    backfill(start_stream, reminders_df, _read_batched_log(data))
    return store.read(answers.REMINDER_ANSWERS).drop("state")


def _run_service(data: Dataset) -> Locations:
    locations = data.new_site(CASES)
    backfill(
        partial(cases.start_case_service, locations, data.case_rules()),
        _read_batched_log(data),
    )
    return locations


def _read_batched_log(data: Dataset) -> DataFrame:
    return assign_batches(data.log(), "seq", data.batch_rows)
