"""Queries that run the case table jobs or preview their results without writing."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.states import is_terminal
from casewatch.functions.wire import CHANGE, DISCARD
from casewatch.operators import cases, constraints, messages
from casewatch.operators.change_feed import build_change_feed
from casewatch.plans import cases as jobs
from casewatch.plans.topic_merge import merge_topic_by_week
from casewatch.plans.weekly_merge import merge_log_by_week
from casewatch.queries.dataset import FEED_END, FEED_START, Dataset, format_deadline
from casewatch.schemas import CASES, REMINDER_FEEDBACK, TOPIC_RECORDS
from casewatch.sources.scratch import new_temp_path

CASE_COLUMNS = (
    "case_id",
    "person_id",
    "employer_id",
    "state",
    "changed_at",
    "changed_nanos",
)
ARCHIVE_CUTOFF = FEED_START - timedelta(weeks=2)


def catch_up_and_remind(
    spark: SparkSession, data_dir: str, run_at: datetime = FEED_END
) -> DataFrame:
    """Apply the full log, run reminders once, and return the result for each non-terminal case."""
    data = Dataset(spark, data_dir)
    cases_df = jobs.catch_up_and_remind(
        data.new_site(CASES), data.log(), data.case_rules(), run_at
    )
    return cases_df.filter(~is_terminal()).select(
        "case_id",
        "person_id",
        "state",
        "changed_at",
        "policy",
        F.expr("reminder_count - int(reminded) AS count_before"),
        format_deadline("due_at"),
        "reminded",
        format_deadline(),
    )


def store_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the state changes and return the case table.

    ``source_seq`` identifies the message that produced each new row.
    """
    data = Dataset(spark, data_dir)
    cases_df = jobs.store_state_changes(
        data.new_site(CASES), data.log(), data.case_rules()
    )
    return cases_df.select(
        *CASE_COLUMNS,
        "source_seq",
        "needs_recompute",
        "reminder_count",
        "payload",
        format_deadline(),
    )


def apply_discards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the discards and return the case table."""
    data = Dataset(spark, data_dir)
    cases_df = jobs.apply_discards(data.new_site(CASES), data.log())
    return cases_df.select(*CASE_COLUMNS, "reminder_count", format_deadline())


def reconcile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the case table with the person snapshots and return it."""
    data = Dataset(spark, data_dir)
    cases_df = jobs.reconcile_snapshots(
        data.new_site(CASES), data.log(), data.case_rules()
    )
    return cases_df.select(
        *CASE_COLUMNS, "source_seq", "reminder_count", format_deadline()
    )


def rebuild_cases_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the case table from the message log alone and return it."""
    data = Dataset(spark, data_dir)
    cases_df = jobs.rebuild_cases(data.new_site(), data.log(), data.case_rules())
    return cases.flag_terminal_states(cases_df).select(
        *CASE_COLUMNS,
        "source_seq",
        "source_kind",
        "is_terminal",
        "policy",
        format_deadline(),
    )


def merge_log_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit one table version per week of the log, and report each week's changes."""
    data = Dataset(spark, data_dir)
    return merge_log_by_week(data.new_site(CASES), data.log(), data.case_rules())


def merge_partitioned_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a partitioned topic in weekly batches, and report each partition's progress."""
    data = Dataset(spark, data_dir)
    return merge_topic_by_week(
        data.new_site(CASES), data.table(TOPIC_RECORDS), data.case_rules()
    )


def resume_handlers_on_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each handler on a topic up to its own cutoff, then process the remaining records.

    Return each case with the run and the topic record that last updated it.
    """
    data = Dataset(spark, data_dir)
    locations = data.new_site(CASES)
    topic_df = data.table(TOPIC_RECORDS)
    rules = data.case_rules()
    jobs_by_name = {
        "changes": partial(
            jobs.store_state_changes, rules=rules, until=datetime(2024, 3, 4)
        ),
        "snapshots": partial(
            jobs.reconcile_snapshots, rules=rules, until=datetime(2024, 3, 1)
        ),
        "discards": partial(jobs.apply_discards, until=datetime(2024, 2, 26)),
        "catch_up": partial(jobs.catch_up, rules=rules),
    }
    job_index = F.col("origin.version") - locations.store.latest_version() - 1
    for job in jobs_by_name.values():
        job(locations, topic_df)
    return locations.store.read(CASES.schedule).select(
        *CASE_COLUMNS,
        F.get(F.lit(list(jobs_by_name)), job_index).alias("set_by"),
        "origin.topic_partition",
        F.col("origin.number").alias("topic_offset"),
        "reminder_count",
        format_deadline(),
    )


def apply_not_reminded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections from reminder feedback and return the case table.

    ``feedback_id`` identifies the feedback record that caused each correction.
    """
    data = Dataset(spark, data_dir)
    feedback_df = data.table(REMINDER_FEEDBACK)
    cases_df = jobs.apply_not_reminded(
        data.new_site(CASES), feedback_df, data.case_rules()
    )
    return cases_df.select(
        *CASE_COLUMNS, "feedback_id", "reminder_count", format_deadline()
    )


def flag_outdated_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cases whose deadline follows an outdated rule, and return the newly flagged ones."""
    data = Dataset(spark, data_dir)
    cases_df = jobs.flag_outdated_deadlines(
        data.new_site(CASES).store, data.case_rules()
    )
    return cases_df.filter("newly_flagged").select(
        "case_id", "state", "policy", format_deadline()
    )


def recompute_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the deadlines of flagged cases and return the case table."""
    data = Dataset(spark, data_dir)
    return jobs.recompute_flagged(data.new_site(CASES).store, data.case_rules()).select(
        "case_id",
        "state",
        "changed_at",
        "policy",
        "recomputed",
        "needs_recompute",
        "reminder_count",
        format_deadline(),
    )


def archive_terminal_cases(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive terminal cases older than ``cutoff``, and return each case with its destination."""
    store = Dataset(spark, data_dir).new_site(CASES).store
    archive = jobs.archive_terminal_cases(
        store, new_temp_path(spark, "archive"), cutoff
    )
    archived_df = archive.read(spark).selectExpr("*", "'archive' AS destination")
    live_df = store.read(CASES).selectExpr("*", "'live' AS destination")
    return cases.flag_terminal_states(archived_df.unionByName(live_df)).select(
        "case_id", "state", "changed_at", "is_terminal", "destination"
    )


def case_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the effect of each upsert and delete, including no-ops."""
    data = Dataset(spark, data_dir)
    return build_change_feed(
        data.table(CASES), messages.mutations(data.log())
    ).selectExpr(
        "* EXCEPT (before, after)",
        "before.state AS state_before",
        "after.state AS state_after",
    )


def upsert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that the state changes would insert or replace."""
    data = Dataset(spark, data_dir)
    changes_df = messages.mutations(data.log(), (CHANGE,))
    merged_df = cases.upsert_cases(
        data.table(CASES).drop("payload"), changes_df, data.case_rules()
    )
    return merged_df.filter("outcome <> 'kept'").select(
        *CASE_COLUMNS, "outcome", format_deadline()
    )


def delete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored cases that would remain after applying the discards."""
    data = Dataset(spark, data_dir)
    discards_df = messages.mutations(data.log(), (DISCARD,))
    return cases.delete_cases(data.table(CASES), discards_df).select(*CASE_COLUMNS)


def current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each case's state after applying all changes, discards and snapshots."""
    return Dataset(spark, data_dir).final_cases()


def flag_terminal_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the stored cases that are in a terminal state and therefore never get reminders."""
    return cases.flag_terminal_states(
        Dataset(spark, data_dir).table(CASES).select("case_id", "state")
    )


def apply_defaults(
    spark: SparkSession, data_dir: str, now: datetime = FEED_END
) -> DataFrame:
    """Return each change with column defaults applied, as if inserted at ``now``."""
    changes_df = Dataset(spark, data_dir).changes().drop("arrived_at")
    return constraints.apply_defaults(changes_df, CASES, now)
