"""The combined service, which handles cases, replies, persons and reminders on shared tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewatch.functions import clock
from casewatch.functions.problems import has_problems
from casewatch.operators import feedback
from casewatch.operators.cases import (
    explode_net_actions,
    validate_feedback,
    compute_net_effects,
)
from casewatch.operators.latest import get_latest_per_key
from casewatch.operators.reminders import CASE_REMINDER, PERSON_REMINDER
from casewatch.plans.intake import store_payloads, take_in_batch
from casewatch.plans.reminders import publish_events
from casewatch.schemas import CASES, PERSONS, REMINDER_FEEDBACK, Table
from casewatch.sources.locations import Locations
from casewatch.sources.scratch import materialize
from casewatch.sources.store import Transaction
from casewatch.streaming.cases import build_live_case_table, to_wall_clock_micros
from casewatch.streaming.keepers.persons import PersonProcessor
from casewatch.streaming.keyed import KeyedTable, build_stateful_operator
from casewatch.streaming.runner import StreamSettings, advance_clock, start_committing

PENDING_REPLIES = Table("waiting_replies", REMINDER_FEEDBACK.columns)
# A projection of the case table: the reply, if any, that last overwrote each row.
CORRECTED_CASES = Table(CASES.name, {"case_id": "string", "feedback_id": "bigint"})


class CombinedBatchHandler:
    """Commits each batch's cases, persons, quarantined rows and reminders in one transaction.

    A reply is buffered in the store until a later message arrives, so it is never applied ahead of
    a lagging log. A late-arriving reply is applied in the batch that reads it.
    """

    def __init__(self, site: Locations, rules: Rules, idle_timeout: timedelta):
        self._site = site
        self._cases = build_live_case_table(site.store, rules)
        person_operator = build_stateful_operator(
            PersonProcessor(clock.length(idle_timeout)), PERSONS, due_at="timestamp_ntz"
        )
        self._persons = KeyedTable(site.store, person_operator)

    def start(
        self, log: DataFrame, replies: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
            # Spark does not prune micro-batch columns, so every use would read all message text.
            required_columns = sorted({"is_reply", "arrived_at", *replies.columns})
            pruned = materialize(batch_df.select(required_columns))
            latest_arrival = advance_clock(txn, pruned.filter("NOT is_reply"))
            messages = batch_df.filter("NOT is_reply").select(log.columns)
            self._step(
                txn,
                messages,
                pruned.filter("is_reply").select(replies.columns),
                latest_arrival,
            )

        combined = log.withColumn("is_reply", F.lit(False)).unionByName(
            replies.withColumn("is_reply", F.lit(True)), allowMissingColumns=True
        )
        keyed_tables = [self._cases, self._persons]
        return start_committing(
            combined, self._site.store, process_batch, settings, keyed=keyed_tables
        )

    def finish(self) -> None:
        """Flush the replies that are still pending once the log has ended."""
        with self._site.store.transaction() as txn:
            pending = txn.read(PENDING_REPLIES)
            now = to_wall_clock_micros(txn.position.get("clock"))
            if pending.isEmpty():
                return
            latest = get_latest_per_key(pending, "case_id", "feedback_id")
            try:
                replies = latest.selectExpr("case_id", "newest.*", "'reply' AS action")
                updated = self._cases.apply(txn, replies, now)
            finally:
                self._cases.stop()
            publish_events(txn, self._site, updated.filter("reminded"), CASE_REMINDER)
            txn.write(PENDING_REPLIES, pending.limit(0))

    def _step(
        self,
        txn: Transaction,
        messages: DataFrame,
        replies: DataFrame,
        latest_arrival: int | None,
    ) -> None:
        intake = take_in_batch(txn, self._site, messages)
        now = to_wall_clock_micros(latest_arrival)
        last_activity = F.expr("max(changed_at) AS last_activity_at")
        self._persons.deliver(
            txn, intake.changes.groupBy("person_id").agg(last_activity), now
        )

        ready_replies = self._ready_replies(txn, replies, latest_arrival)
        if ready_replies.isEmpty():
            actions = explode_net_actions(compute_net_effects(intake.mutations))
        else:
            sequenced_replies = materialize(
                feedback.assign_reply_seq(ready_replies, intake.arrivals)
            )
            actions = feedback.interleave_replies(intake.mutations, sequenced_replies)
        updated = self._cases.apply(txn, actions, now)
        publish_events(txn, self._site, updated.filter("reminded"), CASE_REMINDER)
        publish_events(txn, self._site, self._persons.collect(txn), PERSON_REMINDER)
        store_payloads(txn, intake, updated)

    def _ready_replies(
        self, txn: Transaction, replies: DataFrame, latest_arrival: int | None
    ) -> DataFrame:
        validated = validate_feedback(replies)
        txn.publish(
            self._site.rejected(REMINDER_FEEDBACK), validated.filter(has_problems())
        )
        candidates = materialize(
            txn.read(PENDING_REPLIES).unionByName(replies.dropna()).distinct()
        )
        now = (
            datetime.min
            if latest_arrival is None
            else clock.unix_micros_to_wall_clock(latest_arrival)
        )
        is_ready = F.col("received_at") < clock.at(now)
        txn.write(PENDING_REPLIES, candidates.filter(~is_ready))
        return candidates.filter(is_ready)
