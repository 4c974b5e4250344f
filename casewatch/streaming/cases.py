"""The streaming case service and the change feed of the case table.

Each case is a row of keyed state with a timer set to its deadline. Each micro-batch is reduced to
its net effect per case before the state is updated, so a looping case cannot cause task skew.
Payloads are not kept in state: those of the applied upserts are copied from the batch afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casewatch.functions import clock
from casewatch.operators.cases import explode_net_actions, compute_net_effects
from casewatch.operators.change_feed import get_case_updates
from casewatch.operators.deadlines import Rules
from casewatch.operators.messages import materialize_mutations
from casewatch.operators.reminders import CASE_REMINDER
from casewatch.plans.intake import store_payloads, take_in_batch
from casewatch.plans.reminders import publish_events
from casewatch.schemas import CASES, STATE_POLICIES, Table
from casewatch.sources.feeds import Feed
from casewatch.sources.locations import Locations
from casewatch.sources.store import TableStore, Transaction
from casewatch.streaming.keepers.cases import CaseProcessor, LatestRecordProcessor
from casewatch.streaming.keepers.deadlines import DeadlineCalculator
from casewatch.streaming.keyed import KeyedTable, build_stateful_operator
from casewatch.streaming.runner import StreamSettings, advance_clock, start_committing

# The case table in keyed state. ``feedback_id`` is the reply, if any, that last updated the row.
LIVE_CASES = CASES.schedule.with_optional(feedback_id="bigint")
MAX_POLICIES = 100_000

_STATE_COLUMNS = {
    name: CASES.columns[name] for name in ("state", "changed_at", "changed_nanos")
}
CASE_STATES = Table(
    "case_states", {"case_id": "string", **_STATE_COLUMNS}, key=("case_id",)
)
CASE_UPDATES = Table(
    "case_updates",
    {
        "seq": "bigint",
        "position": "int",
        "case_id": "string",
        "effect": "string",
        **_STATE_COLUMNS,
    },
)


def build_live_case_table(store: TableStore, rules: Rules) -> KeyedTable:
    """Build the keyed-state case table. Policies are sent to every task, so they are capped."""
    policy_rows = rules.policies.select(*STATE_POLICIES.columns).take(MAX_POLICIES + 1)
    if len(policy_rows) > MAX_POLICIES:
        raise ValueError(
            f"a stream takes at most {MAX_POLICIES} policies; use the scheduled jobs"
        )
    deadlines = DeadlineCalculator(
        {state: tuple(rule) for state, *rule in policy_rows}, rules.seed
    )
    extra_columns = {"assumes": "string", "reminded": "boolean"}
    return KeyedTable(
        store,
        build_stateful_operator(CaseProcessor(deadlines), LIVE_CASES, **extra_columns),
    )


def to_wall_clock_micros(unix_micros: int | None) -> int | None:
    """Convert Unix microseconds to the wall-clock microseconds keyed state uses for deadlines."""
    return unix_micros and clock.length(
        clock.unix_micros_to_wall_clock(unix_micros) - clock.EPOCH
    )


def start_case_service(
    site: Locations, rules: Rules, log: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the case table from a message stream and publish reminders for due cases.

    The clock is the latest arrival time seen so far, so any message on the topic advances it.
    """
    cases = build_live_case_table(site.store, rules)

    def process_batch(txn: Transaction, messages: DataFrame) -> None:
        if (now := advance_clock(txn, messages)) is None:
            return
        intake = take_in_batch(txn, site, messages)
        updated = cases.apply(
            txn,
            explode_net_actions(compute_net_effects(intake.mutations)),
            to_wall_clock_micros(now),
        )
        publish_events(txn, site, updated.filter("reminded"), CASE_REMINDER)
        store_payloads(txn, intake, updated)

    return start_committing(log, site.store, process_batch, settings, keyed=[cases])


def start_case_updates(
    store: TableStore, output: str, log: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Publish every mutation that changes a case, starting from the store's ``CASE_STATES``.

    The state emits the affected rows as they were before the batch, and the batch's mutations are
    replayed on top of them.
    """
    states = KeyedTable(
        store, build_stateful_operator(LatestRecordProcessor(), CASE_STATES, sign="int")
    )

    def process_batch(txn: Transaction, messages: DataFrame) -> None:
        mutations = materialize_mutations(messages)
        previous_rows = states.apply(
            txn, explode_net_actions(compute_net_effects(mutations))
        ).filter("sign < 0")
        txn.publish(
            Feed(output, CASE_UPDATES), get_case_updates(previous_rows, mutations)
        )

    return start_committing(log, store, process_batch, settings, keyed=[states])
