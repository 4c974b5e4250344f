"""Jobs that maintain the case table.

Each job consumes only the input after its committed position, so reruns are idempotent.
``messages`` is either a log or topic records; ``until`` limits a job to the messages available
before that time. Jobs rewrite the schedule columns and append the payloads of new rows. Each
returns the table it wrote, with extra columns describing the changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from casewatch.functions.problems import has_problems
from casewatch.functions.wire import ALL_KINDS, CHANGE, DISCARD, SNAPSHOT, Kinds
from casewatch.operators import cases
from casewatch.operators.deadlines import Rules
from casewatch.operators.messages import ParsedBatch
from casewatch.operators.reminders import CASE_REMINDER, advance_case_reminders
from casewatch.plans.intake import CASE_READERS, store_payloads, take_in_for_cases
from casewatch.plans.positions import reset_offsets, consume_unread
from casewatch.plans.reminders import publish_events
from casewatch.schemas import CASES, REMINDER_FEEDBACK
from casewatch.sources.feeds import Feed
from casewatch.sources.locations import Locations
from casewatch.sources.store import TableStore, Transaction
from casewatch.sources.tables import empty_table


def merge_batch(
    txn: Transaction,
    batch: ParsedBatch,
    rules: Rules,
    remind_at: datetime | None = None,
) -> DataFrame:
    """Merge a batch into the table, optionally run reminders, and return the written schedule."""
    merged = cases.apply_effects(
        txn.read(CASES.schedule), cases.compute_batch_effects(batch), rules
    )
    if remind_at:
        merged = advance_case_reminders(merged, rules, remind_at)
    written = txn.write(CASES.schedule, merged)
    store_payloads(txn, batch, written)
    return written


def catch_up_and_remind(
    site: Locations, messages: DataFrame, rules: Rules, run_at: datetime
) -> DataFrame:
    """Run the service as a scheduled job: apply new messages, then send reminders for due cases."""
    with site.store.transaction() as txn:
        written = merge_batch(
            txn, take_in_for_cases(txn, site, messages), rules, run_at
        )
        publish_events(txn, site, written.filter("reminded"), CASE_REMINDER)
    return txn.with_payloads(CASES, written)


def catch_up(
    site: Locations,
    messages: DataFrame,
    rules: Rules,
    until: datetime | None = None,
    kinds: Kinds = ALL_KINDS,
) -> DataFrame:
    """Apply, in order, the messages of the given kinds that no handler has consumed yet."""
    with site.store.transaction() as txn:
        written = merge_batch(
            txn, take_in_for_cases(txn, site, messages, kinds, until), rules
        )
    return txn.with_payloads(CASES, written)


def store_state_changes(
    site: Locations, messages: DataFrame, rules: Rules, until: datetime | None = None
) -> DataFrame:
    """Merge state changes into the table, skipping discards and snapshots."""
    return catch_up(site, messages, rules, until, (CHANGE,))


def reconcile_snapshots(
    site: Locations, messages: DataFrame, rules: Rules, until: datetime | None = None
) -> DataFrame:
    """Reconcile the table with person snapshots. Cases missing from a snapshot are unchanged."""
    return catch_up(site, messages, rules, until, (SNAPSHOT,))


def apply_discards(
    site: Locations, messages: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Delete discarded cases so that they get no further reminders."""
    with site.store.transaction() as txn:
        discards = take_in_for_cases(txn, site, messages, (DISCARD,), until).mutations
        written = txn.write(
            CASES.schedule, cases.delete_cases(txn.read(CASES.schedule), discards)
        )
    return txn.with_payloads(CASES, written)


def rebuild_cases(site: Locations, messages: DataFrame, rules: Rules) -> DataFrame:
    """Rebuild the table from scratch by replaying all messages, for disaster recovery."""
    with site.store.transaction() as txn:
        reset_offsets(txn, CASE_READERS)
        batch = take_in_for_cases(txn, site, messages)
        empty_schedule = empty_table(messages.sparkSession, CASES.schedule)
        rebuilt = cases.apply_effects(
            empty_schedule, cases.compute_batch_effects(batch), rules
        )
        written = txn.write(CASES.schedule, rebuilt)
        store_payloads(txn, batch, written)
    return txn.with_payloads(CASES, written)


def apply_not_reminded(site: Locations, feedback: DataFrame, rules: Rules) -> DataFrame:
    """Correct cases from replies reporting that the actual state differed from the reminder's."""
    with site.store.transaction() as txn:
        replies = consume_unread(txn, "last feedback id", feedback, "feedback_id")
        invalid_replies = cases.validate_feedback(replies).filter(has_problems())
        txn.publish(site.rejected(REMINDER_FEEDBACK), invalid_replies)
        return _rewrite_cases(
            txn, cases.apply_not_reminded(txn.read(CASES.schedule), replies, rules)
        )


def flag_outdated_deadlines(store: TableStore, rules: Rules) -> DataFrame:
    """Flag the cases whose deadline no longer matches their policy after a rule change."""
    with store.transaction() as txn:
        return _rewrite_cases(
            txn, cases.flag_outdated_deadlines(txn.read(CASES.schedule), rules)
        )


def recompute_flagged(store: TableStore, rules: Rules) -> DataFrame:
    """Recompute the deadlines of flagged cases and clear their flags."""
    with store.transaction() as txn:
        return _rewrite_cases(
            txn, cases.recompute_flagged(txn.read(CASES.schedule), rules)
        )


def archive_terminal_cases(
    store: TableStore, archive_root: str, cutoff: datetime
) -> Feed:
    """Move the cases that finished before ``cutoff`` to an archive and return the archive.

    The remaining rows are rewritten in full, so no later version depends on earlier payload files.
    """
    archive = Feed(archive_root, CASES)
    is_archivable = cases.is_archivable(cutoff)
    with store.transaction() as txn:
        cases_df = txn.read(CASES)
        txn.publish(archive, cases_df.filter(is_archivable))
        txn.write(CASES, cases_df.filter(~is_archivable))
    return archive


def _rewrite_cases(txn: Transaction, schedule: DataFrame) -> DataFrame:
    return txn.with_payloads(CASES, txn.write(CASES.schedule, schedule))
