"""Queries that read, route, validate and flatten the message log, and monitor topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions import wire
from casewatch.operators import cases, messages
from casewatch.queries.dataset import Dataset
from casewatch.reports import topic
from casewatch.sources.scratch import new_temp_path, scratch_scope
from casewatch.sources.tables import write_table


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered message with its sequence number in the log."""
    return Dataset(spark, data_dir).log()


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes, discards and snapshots on the shared topic, including invalid ones."""
    return messages.route_events(Dataset(spark, data_dir).log()).select(
        "seq", "msg_key", "kind"
    )


def validate_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each change has all three IDs, a state and a valid local timestamp."""
    return _get_validation_results(
        Dataset(spark, data_dir), wire.CHANGE, case_id="vedtaksperiodeId"
    )


def validate_discards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each discard has a case ID. Other fields are ignored."""
    return _get_validation_results(
        Dataset(spark, data_dir), wire.DISCARD, case_id="vedtaksperiodeId"
    )


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot, including all nested elements."""
    return _get_validation_results(
        Dataset(spark, data_dir), wire.SNAPSHOT, person_id="fødselsnummer"
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages in full to a dead-letter table, and list each error for producers."""
    rejected_df = messages.get_dead_letters(Dataset(spark, data_dir).log())
    dead_letters_df = write_table(rejected_df, new_temp_path(spark, "dead-letters"))
    return dead_letters_df.select("seq", "kind", F.inline("problems"))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the validation errors in rejected messages so producers can prioritize fixes."""
    return topic.dead_letter_summary(
        messages.get_dead_letters(Dataset(spark, data_dir).log())
    )


def project_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid state changes as typed rows with nanosecond-precision timestamps."""
    return cases.flag_terminal_states(
        Dataset(spark, data_dir).changes().drop("arrived_at")
    )


def flatten_snapshot_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active and discarded cases from valid snapshots, in the order they are applied."""
    mutations_df = messages.extract_mutations_with_payloads(
        Dataset(spark, data_dir).log(), (wire.SNAPSHOT,)
    )
    return mutations_df.drop("kind", "arrived_at")


def flatten_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts contained in snapshots."""
    return messages.flatten_active_cases(Dataset(spark, data_dir).log()).drop(
        "kind", "action"
    )


def flatten_discarded_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deletes contained in snapshots."""
    return messages.flatten_discarded_cases(Dataset(spark, data_dir).log()).drop(
        "kind", "action"
    )


def compact_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted log with only the mutations each case still needs, for fast rebuilds."""
    with scratch_scope(spark):
        effects_df = cases.compute_batch_effects_with_payloads(
            messages.parse_batch(Dataset(spark, data_dir).log())
        )
        compacted_df = write_table(
            cases.compact_mutations(effects_df), new_temp_path(spark, "compacted-log")
        )
    return compacted_df.drop("kind", "payload", "arrived_at")


def message_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily topic volume, including rejected, duplicate, late and out-of-order messages."""
    return topic.message_delivery_report(Dataset(spark, data_dir).log())


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of every event to detect schema drift."""
    return topic.message_field_profile(Dataset(spark, data_dir).log())


def approx_active_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily person sketches, and estimate daily, weekly and monthly active persons."""
    sketches_df = topic.daily_person_sketches(Dataset(spark, data_dir).changes())
    return topic.estimate_active_persons(
        write_table(sketches_df, new_temp_path(spark, "daily-persons"))
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily delivery delay percentiles, to tune how long consumers wait for late changes."""
    return topic.delivery_delay_percentiles(Dataset(spark, data_dir).changes())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the persons, cases and employers that account for at least 1% of all changes."""
    return topic.find_hot_keys(Dataset(spark, data_dir).changes())


def _get_validation_results(
    data: Dataset, kind: str, **fields_by_alias: str
) -> DataFrame:
    return messages.validate_events(data.log(), (kind,)).select(
        "seq",
        *(
            wire.get_field(field_name).alias(alias)
            for alias, field_name in fields_by_alias.items()
        ),
        F.expr("size(problems) = 0 AS is_valid"),
        F.expr("array_join(problems.path, ',') AS failed_fields"),
    )
