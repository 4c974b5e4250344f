"""Message-level streaming jobs: routing, deadlines, deduplication and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewatch.functions import clock, wire
from casewatch.functions.columns import with_pushdown_barrier
from casewatch.functions.problems import has_problems
from casewatch.functions.states import is_late
from casewatch.operators.deadlines import Rules, assign_deadlines
from casewatch.operators.history import ENTRY_KEY
from casewatch.operators.messages import (
    project_state_changes,
    extract_upserts,
    validate_events,
)
from casewatch.schemas import CASES, MESSAGE_LOG, Table
from casewatch.sources.feeds import Feed
from casewatch.sources.locations import Locations
from casewatch.sources.scratch import materialize
from casewatch.sources.store import TableStore, Transaction
from casewatch.streaming.runner import StreamSettings, start_committing

ROUTED_MESSAGES = Table("routed_messages", {**MESSAGE_LOG.columns, "kind": "string"})
ACCEPTED_MESSAGES = Table(
    "accepted_messages", {**ROUTED_MESSAGES.columns, "upserts": "int", "deletes": "int"}
)
CHANGE_DEADLINES = Table(
    "change_deadlines",
    {
        "seq": "bigint",
        "position": "int",
        "case_id": "string",
        "state": "string",
        "changed_at": "timestamp_ntz",
        "policy": "string",
        "next_reminder_at": "timestamp_ntz",
    },
)
DISTINCT_CHANGES = Table(
    "distinct_changes",
    {
        **{name: CASES.columns[name] for name in ENTRY_KEY},
        "seq": "bigint",
        "person_id": "string",
    },
)
STATE_RATES = Table(
    "state_rates",
    {
        "hour_start": "timestamp_ntz",
        "state": "string",
        "changes": "bigint",
        "late_changes": "bigint",
    },
    key=("hour_start", "state"),
)
STATE_ALERTS = Table(
    "unknown_state_alerts",
    {
        "state": "string",
        "arrival_day": "date",
        "seq": "bigint",
        "position": "int",
        "case_id": "string",
        "is_new": "boolean",
    },
)
# The array has at most one entry per calendar day, which bounds its length.
ALERTED_DAYS = Table(
    "alerted_days", {"state": "string", "days": "array<date>"}, key=("state",)
)


def accepted_feed(site: Locations) -> Feed:
    return Feed(site.outbox, ACCEPTED_MESSAGES, divide_by="kind")


def start_routing(
    site: Locations, log: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Validate relevant messages and route each to the folder for its kind, or to quarantine."""

    def process_batch(txn: Transaction, messages: DataFrame) -> None:
        actions = F.when(
            ~has_problems(), wire.message_mutations(wire.ALL_KINDS)["action"]
        )
        validated = materialize(
            validate_events(messages)
            .withColumn("actions", with_pushdown_barrier(actions))
            .selectExpr(
                *ROUTED_MESSAGES.columns,
                "problems",
                "size(array_remove(actions, 'delete')) AS upserts",
                "size(array_remove(actions, 'upsert')) AS deletes",
            )
        )
        txn.publish(accepted_feed(site), validated.filter(~has_problems()))
        txn.publish(site.rejected(ROUTED_MESSAGES), validated.filter(has_problems()))

    return start_committing(log, site.store, process_batch, settings)


def start_change_deadlines(
    output: str, rules: Rules, log: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Append every upsert with its policy and deadline to a Parquet folder."""
    scheduled = assign_deadlines(extract_upserts(log), rules)
    writer = scheduled.selectExpr(*CHANGE_DEADLINES.columns).writeStream
    return settings.start(writer.format("parquet").option("path", output))


def start_distinct_changes(
    store: TableStore, output: str, log: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate changes and publish each first occurrence, however late its duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle every duplicate. An
    aggregation keeps the first, and a group is new exactly when it has appeared in only one batch.
    """
    deduplicated = (
        project_state_changes(log)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*ENTRY_KEY)
        .agg(
            F.expr("min(struct(seq, person_id)) AS first"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
    )

    def process_batch(txn: Transaction, changes: DataFrame) -> None:
        txn.publish(
            Feed(output, DISTINCT_CHANGES),
            changes.filter("is_new").select("*", "first.*"),
        )

    return start_committing(deduplicated, store, process_batch, settings)


def start_state_rates(
    store: TableStore, log: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Maintain change counts per state and hour. A late change updates its event-time hour.

    The table has at most one row per hour and state, so each batch rewrites it in full.
    """
    counts = (
        project_state_changes(log)
        .groupBy(
            clock.truncate_to_period("changed_at", clock.HOUR).alias("hour_start"),
            "state",
        )
        .agg(F.expr("count(*) AS changes"), F.count_if(is_late()).alias("late_changes"))
    )

    def process_batch(txn: Transaction, updates: DataFrame) -> None:
        _upsert_small_table(txn, STATE_RATES, materialize(updates))

    return start_committing(counts, store, process_batch, settings)


def start_unknown_state_alerts(
    store: TableStore,
    output: str,
    rules: Rules,
    log: DataFrame,
    settings: StreamSettings,
) -> StreamingQuery:
    """Publish an alert for the first upsert of each day in each state that has no policy.

    ``is_new`` marks a state's first-ever alert. Alerts are published with their batch and are
    never revised.
    """

    def process_batch(txn: Transaction, messages: DataFrame) -> None:
        first_upsert_expr = "min(struct(seq, position, case_id, arrival_day)) AS first"
        unknown_states = (
            rules.join(extract_upserts(messages), "left_anti")
            .withColumn("arrival_day", clock.to_local_date("arrived_at"))
            .groupBy("state", "arrival_day")
            .agg(F.expr(first_upsert_expr))
            .groupBy("state")
            .agg(F.expr("sort_array(collect_list(first)) AS firsts"))
        )
        not_yet_alerted = "first -> array_contains(days, first.arrival_day) IS NOT TRUE"
        merged = unknown_states.join(
            txn.read(ALERTED_DAYS), "state", "left"
        ).selectExpr(
            "state",
            "days IS NULL AS is_new",
            f"filter(firsts, {not_yet_alerted}) AS alerts",
            "array_union(coalesce(days, array()), firsts.arrival_day) AS days",
        )
        updates = materialize(merged.filter("size(alerts) > 0"))
        _upsert_small_table(txn, ALERTED_DAYS, updates)
        exploded = updates.selectExpr(
            "state", "is_new", "posexplode(alerts) AS (nth, alert)"
        )
        alerts = exploded.selectExpr("state", "alert.*", "is_new AND nth = 0 AS is_new")
        txn.publish(Feed(output, STATE_ALERTS), alerts)

    return start_committing(log, store, process_batch, settings)


def _upsert_small_table(txn: Transaction, table: Table, updates: DataFrame) -> None:
    """Upsert ``updates`` into a small table by key, rewriting the whole table."""
    unchanged = txn.read(table).join(updates, list(table.key), "left_anti")
    txn.write(
        table, unchanged.unionByName(updates.select(*table.columns)).hint("rebalance")
    )
