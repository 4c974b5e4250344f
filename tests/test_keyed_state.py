"""Tests for tables backed by Spark's state store: per-batch updates and per-key logic."""

import subprocess
import sys
from datetime import datetime, timedelta
from itertools import product

import pytest

from casewatch.functions import clock
from casewatch.operators.cases import explode_net_actions, compute_net_effects
from casewatch.operators.deadlines import assign_deadlines, case_rules
from casewatch.operators.messages import materialize_mutations
from casewatch.schemas import CASES, PERSONS, STATE_POLICIES
from casewatch.sources.store import TableStore
from casewatch.sources.tables import create_local_table
from casewatch.streaming.cases import CASE_STATES, build_live_case_table
from casewatch.streaming.keepers.cases import CaseProcessor, LatestRecordProcessor
from casewatch.streaming.keepers.deadlines import DeadlineCalculator
from casewatch.streaming.keepers.persons import PersonProcessor
from casewatch.streaming.keyed import (
    PACK_ROWS_SETTING,
    KeyedTable,
    build_stateful_operator,
)
from tests.support import builders as b
from tests.support.crashes import BEFORE_COMMIT, crash

NOON = b.MONDAY + timedelta(hours=12)
MICROSECOND = timedelta(microseconds=1)
POLICIES = {
    "fixed": ("fixed", 0, 0),
    "never": ("never", 0, 0),
    "business": ("business", 0, 0),
    "spread å": ("spread", 48, 71),
    "backwards": ("spread", 3, 0),
    "misspelt": ("Fixed", 0, 0),
}


def to_epoch_micros(timestamp):
    return clock.length(timestamp - clock.EPOCH)


@pytest.mark.parametrize("seed", [0, -(2**40)])
def test_deadline_calculator_matches_dataframe_implementation(spark, seed):
    second_offsets = [
        0,
        6 * 3600 - 1e-6,
        6 * 3600,
        75_599,
        75_599.000_001,
        *range(1861, 86_400, 3600),
    ]
    mondays = b.MONDAY, datetime(1969, 12, 29)
    rows = [
        (f"case {day} é", state, monday + timedelta(day, second), nanos)
        for monday, day, second in product(mondays, range(7), second_offsets)
        for state, nanos in product([*POLICIES, "unlisted"], (0, 1))
    ]
    schema = (
        "case_id string, state string, changed_at timestamp_ntz, changed_nanos bigint"
    )
    policy_rows = [(state, *rule) for state, rule in POLICIES.items()]
    policies_df = create_local_table(spark, policy_rows, STATE_POLICIES.ddl)
    expected_df = assign_deadlines(
        create_local_table(spark, rows, schema), case_rules(policies_df, seed)
    )
    calculator = DeadlineCalculator(POLICIES, seed)
    for row in expected_df.collect():
        deadline = calculator.after(
            to_epoch_micros(row.changed_at), row.changed_nanos, row.case_id, row.state
        )
        assert deadline == to_epoch_micros(row.next_reminder_at), row


def test_deadline_sampled_in_the_past_fires_only_after_clock_advances():
    processor = CaseProcessor(
        DeadlineCalculator({b.FIXED_STATE: ("spread", 0, 0)}, seed=0)
    )
    now = to_epoch_micros(NOON + timedelta(minutes=59))
    row = b.stored_case(next_reminder_at=0, last_sent_at=None)
    row, (output,) = processor.advance(row, [], now)
    assert output["reminded"] and row["next_reminder_at"] <= now
    assert processor.alarm(row) == now + 1 and processor.advance(row, [], now) == (
        row,
        [],
    )


def test_batch_updates_only_input_keys_and_due_keys(spark, site, rules):
    def apply_batch(now, *messages):
        with site.store.transaction() as txn:
            actions_df = explode_net_actions(
                compute_net_effects(
                    materialize_mutations(b.make_log_df(spark, *messages))
                )
            )
            output_df = case_table.apply(txn, actions_df, to_epoch_micros(now))
            return dict(output_df.select("case_id", "reminded").collect())

    def get_metrics_since(batch_id):
        progress = [p for p in case_table.progress() if p.batchId > batch_id]
        rows_updated = sum(p.stateOperators[0].numRowsUpdated for p in progress)
        timers_fired = sum(
            p.stateOperators[0].customMetrics["numDeletedTimers"] for p in progress
        )
        return sum(p.numInputRows for p in progress), rows_updated, timers_fired

    idle_cases = [
        b.stored_case(str(n), next_reminder_at=NOON + MICROSECOND) for n in range(200)
    ]
    b.seed_table(
        site, CASES, [*idle_cases, b.stored_case("due", next_reminder_at=NOON)]
    )
    case_table = build_live_case_table(site.store, rules)
    try:
        assert apply_batch(NOON - MICROSECOND) == {}
        initial_batch_id = site.store.manifest().streamed[CASES.name]["batch"]
        hot_key_changes = (
            b.change("hot", time=f"2024-01-01T11:30:00.{n:04d}") for n in range(3000)
        )
        assert apply_batch(NOON, *hot_key_changes) == {"hot": False, "due": True}
        # Two input rows (the hot key and the clock tick), two updated state rows, one fired timer.
        assert get_metrics_since(initial_batch_id) == (2, 2, 1)

        with crash(site, BEFORE_COMMIT):
            apply_batch(NOON, b.discard("hot"))
        assert apply_batch(NOON, b.discard("0")) == {}
    finally:
        case_table.stop()
    remaining_ids = {row.case_id for row in site.store.read(CASES).collect()}
    assert (
        len(remaining_ids) == 201 and "hot" in remaining_ids
    ), "an abandoned batch must leave no trace"


def test_keys_are_packed_into_shared_state_store_rows(spark, site):
    # Synthetic edge-case IDs.
    ids = [None, "", "null", 'a "b" \\ \n', "å 🙂", *map(str, range(5000))]
    rows = [(case_id, 2**62 + n, "upsert") for n, case_id in enumerate(ids)]
    upserts_df = create_local_table(
        spark, rows, "case_id string, changed_nanos bigint, action string"
    )
    state_table = KeyedTable(
        site.store,
        build_stateful_operator(LatestRecordProcessor(), CASE_STATES, sign="int"),
    )
    try:
        with site.store.transaction() as txn:
            emitted = dict(
                state_table.apply(txn, upserts_df)
                .select("case_id", "changed_nanos")
                .collect()
            )
    finally:
        state_table.stop()
    stored = dict(
        site.store.read(CASE_STATES).select("case_id", "changed_nanos").collect()
    )
    assert stored == emitted == {case_id: nanos for case_id, nanos, _ in rows}
    state_metadata = site.store.manifest().streamed[CASE_STATES.name]
    checkpoint_path = site.store.path_of(state_metadata["checkpoint"])
    assert (
        spark.read.load(
            checkpoint_path, "statestore", **state_metadata["options"]
        ).count()
        <= 256
    )


def test_repacking_state_preserves_rows_and_deadlines(spark, site, settings):
    def apply_batch(start, end, now):
        active_persons_df = spark.range(start, end).selectExpr(
            "string(id) AS person_id"
        )
        with site.store.transaction() as txn:
            input_df = active_persons_df.withColumn("last_activity_at", clock.at(NOON))
            reminded_ids = [
                int(row.person_id)
                for row in person_table.apply(txn, input_df, now).collect()
            ]
        return (
            sorted(reminded_ids),
            site.store.manifest().streamed[PERSONS.name]["packs"],
        )

    settings(PACK_ROWS_SETTING, "1")
    person_table = KeyedTable(
        site.store,
        build_stateful_operator(PersonProcessor(1), PERSONS, due_at="timestamp_ntz"),
    )
    try:
        assert apply_batch(0, 200, to_epoch_micros(NOON)) == ([], 256)
        assert apply_batch(200, 2100, to_epoch_micros(NOON) + 1) == (
            list(range(2100)),
            2100,
        )
    finally:
        person_table.stop()
    assert site.store.read(PERSONS).count() == 2100


def test_processed_batches_are_deleted_but_not_during_inbox_listing(
    spark, site, monkeypatch
):
    fs = site.store.files
    original_rename = site.store.files.rename
    inbox_listings = []

    def spy_rename(source, target):
        inbox = target.rpartition("/")[0]
        if inbox.endswith("/inbox") and fs.exists(inbox):
            inbox_listings.append((inbox, fs.subfolders(inbox)))
        original_rename(source, target)

    monkeypatch.setattr(fs, "rename", spy_rename)
    state_table = KeyedTable(
        site.store,
        build_stateful_operator(LatestRecordProcessor(), CASE_STATES, sign="int"),
    )
    try:
        for _ in range(2):
            with site.store.transaction() as txn:
                state_table.apply(
                    txn, spark.sql("SELECT 'gone' AS case_id, 'delete' AS action")
                )
    finally:
        state_table.stop()
    [(inbox, idle_listing)] = inbox_listings
    final_listing = fs.subfolders(inbox)
    assert (
        len(idle_listing) == len(final_listing) == 1 and idle_listing != final_listing
    )


def test_checkpoint_dir_can_be_set_after_spark_context_starts(spark, tmp_path):
    session = spark.newSession()
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    # Mimic how SparkSession.builder applies config to an already running session.
    session.conf.set(reject_core_confs_key, "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    session.conf.unset(reject_core_confs_key)
    store = TableStore(session, str(tmp_path / "store"))
    state_table = KeyedTable(
        store, build_stateful_operator(LatestRecordProcessor(), CASE_STATES, sign="int")
    )
    try:
        with store.transaction() as txn:
            state_table.apply(
                txn, session.sql("SELECT 'new' AS case_id, 'upsert' AS action")
            )
    finally:
        state_table.stop()
    assert [row.case_id for row in store.read(CASE_STATES).collect()] == ["new"]
