"""Tests for batch job output and idempotency. The malformed input used here is synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from casewatch.operators.cases import replay_mutations
from casewatch.operators.deadlines import case_rules, payment_rules
from casewatch.operators.messages import extract_mutations_with_payloads
from casewatch.operators.reminders import (
    CASE_REMINDER,
    RECONCILIATION_REQUEST,
)
from casewatch.plans import cases, landing, maintenance, payments, persons
from casewatch.plans.weekly_merge import merge_log_by_week
from casewatch.schemas import (
    CASES,
    LEGACY_PERSONS,
    MESSAGE_LOG,
    PAYMENT_CHANGES,
    PAYMENT_POLICIES,
    PERSONS,
    REMINDER_FEEDBACK,
    STATE_POLICIES,
)
from casewatch.sources.events import JSON_LINES_OPTIONS, LogFiles
from casewatch.sources.tables import SchemaMismatchError, create_local_table
from tests.support import builders as b
from tests.support.awkward_tables import write_table
from tests.support.crashes import BEFORE_COMMIT, crash, parametrize_crash_points
from tests.support.results import (
    assert_same_rows,
    read_published_messages,
    collect_rows,
)

NOON = b.MONDAY + timedelta(hours=12)
IDLE_PERSON = {
    "person_id": b.PERSON_ID,
    "last_activity_at": b.MONDAY,
    "next_reminder_at": NOON,
}


@parametrize_crash_points
def test_rerun_after_failure_sends_each_reminder_exactly_once(
    spark, site, rules, moment
):
    b.seed_table(
        site,
        CASES,
        [b.stored_case("waiting"), b.stored_case("done", state=b.TERMINAL_STATE)],
    )
    log_df = b.make_log_df(
        spark, b.discard("back"), b.change("back"), b.change(time="soon")
    )
    with crash(site, moment):
        cases.catch_up_and_remind(site, log_df, rules, NOON)
    for minutes in (0, 10):
        cases.catch_up_and_remind(
            site, log_df, rules, NOON + timedelta(minutes=minutes)
        )

    assert sorted(
        m["case_id"] for m in read_published_messages(site, CASE_REMINDER)
    ) == ["back", "waiting"]
    counts = site.store.read(CASES).select("case_id", "reminder_count").collect()
    assert dict(counts) == {"waiting": 1, "back": 1, "done": 0}
    (rejected,) = collect_rows(site.rejected(MESSAGE_LOG).read(spark))
    assert rejected["msg_value"] == b.serialize_message(b.change(time="soon"))
    assert rejected["problems"] == [{"path": "@opprettet", "problem": "malformed"}]


def test_handlers_track_independent_offsets_in_shared_store(spark, site, rules):
    b.seed_table(
        site, CASES, [b.stored_case("old", needs_recompute=True, reminder_count=4)]
    )
    snapshot_case = {**b.listed_case("listed"), "dager": [1, {"æ": None}]}
    log_df = b.make_log_df(
        spark,
        b.snapshot(b.employer([snapshot_case])),
        b.discard("gone"),
        b.change("gone"),
        b.change("old"),
    )
    cases.store_state_changes(site, log_df, rules)
    cases.apply_discards(site, log_df)
    cases.reconcile_snapshots(site, log_df, rules)

    inserted, updated = collect_rows(site.store.read(CASES).orderBy("case_id"))
    assert (json.loads(inserted["payload"]), inserted["created_at"]) == (
        snapshot_case,
        b.MONDAY.replace(tzinfo=UTC),
    )
    assert (
        updated["needs_recompute"],
        updated["reminder_count"],
        updated["created_at"],
    ) == (
        False,
        0,
        b.stored_case()["created_at"],
    )


def test_weekly_merge_retries_uncommitted_week_and_includes_late_data(
    spark, site, rules
):
    weekly_messages = [
        [b.change("a"), b.change("b")],
        [b.discard("a"), b.discard(None)],
        [b.change("c")],
    ]
    rows = [
        row
        for n, messages in enumerate(weekly_messages)
        for row in b.log_rows(messages, 10 * n, NOON + timedelta(weeks=n))
    ]
    log_df = b.make_df(spark, MESSAGE_LOG, rows)
    with crash(site, BEFORE_COMMIT, nth=2):
        merge_log_by_week(site, log_df, rules)

    assert list(map(tuple, merge_log_by_week(site, log_df, rules).collect())) == [
        (date(2024, 1, 8), 11, 2, 0, 0, 1, 1),
        (date(2024, 1, 15), 20, 1, 1, 0, 0, 2),
    ]
    assert merge_log_by_week(site, log_df, rules).isEmpty()
    ids_by_version = [
        {row.case_id for row in site.store.read(CASES, n).collect()} for n in (1, 2, 3)
    ]
    assert ids_by_version == [{"a", "b"}, {"b"}, {"b", "c"}]
    assert site.rejected(MESSAGE_LOG).read(spark).count() == 1

    extended_log_df = log_df.union(
        b.make_log_df(spark, b.change("d"), first_seq=30, arrived_at=NOON)
    )
    assert list(
        map(tuple, merge_log_by_week(site, extended_log_df, rules).collect())
    ) == [(date(2024, 1, 15), 30, 1, 1, 0, 0, 3)]


def test_invalid_feed_rows_are_quarantined_once(spark, site, rules):
    invalid_change = {
        **b.stored_payment("no uuid", payment_type="GIFT"),
        "change_id": 1,
        "arrived_at": datetime.now(UTC),
    }
    invalid_feedback = {
        **b.stored_case(state=None),
        "feedback_id": 1,
        "received_at": NOON,
    }
    empty_rules = payment_rules(create_local_table(spark, [], PAYMENT_POLICIES.ddl))
    for _ in range(2):
        payments.merge_payment_changes(
            site, b.make_df(spark, PAYMENT_CHANGES, [invalid_change]), empty_rules
        )
        cases.apply_not_reminded(
            site, b.make_df(spark, REMINDER_FEEDBACK, [invalid_feedback]), rules
        )

    def read_validation_errors(table):
        return [
            list(map(tuple, row.problems))
            for row in site.rejected(table).read(spark).collect()
        ]

    assert read_validation_errors(PAYMENT_CHANGES) == [
        [("payment_id", "not_uuid"), ("payment_type", "unknown_type")]
    ]
    assert read_validation_errors(REMINDER_FEEDBACK) == [[("state", "null")]]


def test_rule_change_recomputes_stored_deadlines(spark, site):
    never_rules = case_rules(
        create_local_table(spark, [(b.FIXED_STATE, "never", 0, 0)], STATE_POLICIES.ddl)
    )
    stored_cases = [
        b.stored_case("new"),
        b.stored_case("reminded", reminder_count=2, last_sent_at=NOON),
        b.stored_case("reminded long ago", reminder_count=2),
    ]
    b.seed_table(site, CASES, stored_cases)
    cases.flag_outdated_deadlines(site.store, never_rules)
    recomputed_df = cases.recompute_flagged(site.store, never_rules)
    deadline_years = dict(
        recomputed_df.selectExpr("case_id", "year(next_reminder_at)").collect()
    )
    assert deadline_years == {"new": 9999, "reminded": 9999, "reminded long ago": 2024}


def test_archiving_is_idempotent(spark, site, tmp_path):
    old_case = b.stored_case("old", state=b.TERMINAL_STATE, last_sent_at=None)
    b.seed_table(
        site,
        CASES,
        [old_case, b.stored_case("recent", state=b.TERMINAL_STATE, changed_at=NOON)],
    )
    for _ in range(2):
        archive = cases.archive_terminal_cases(
            site.store, str(tmp_path / "archive"), NOON
        )
    assert collect_rows(archive.read(spark)) == [old_case]
    assert [row.case_id for row in site.store.read(CASES).collect()] == ["recent"]


def test_reconciliation_requests_cover_each_person_once_per_cycle(spark, site):
    b.seed_table(
        site, PERSONS, [{**IDLE_PERSON, "person_id": str(n)} for n in range(20)]
    )
    log_df = b.make_log_df(spark, b.change(person="20"), b.change(person="0"))
    for day in (1, 1, 2):
        persons.request_reconciliation(site, log_df, date(2024, 1, day), cycle_days=2)
    assert sorted(
        int(m["person_id"])
        for m in read_published_messages(site, RECONCILIATION_REQUEST)
    ) == list(range(21))


def test_missed_reconciliation_day_can_be_backfilled(spark, site):
    b.seed_table(
        site, PERSONS, [{**IDLE_PERSON, "person_id": str(n)} for n in range(10)]
    )
    log_df = b.make_log_df(spark, *(b.change(person=str(n)) for n in range(5, 30)))
    persons.request_reconciliation(site, log_df, date(2024, 1, 15), cycle_days=3)
    consumed_log_df = b.make_log_df(
        spark, *(b.change(person=str(n)) for n in range(100, 125))
    )
    for day in (17, 16):
        persons.request_reconciliation(
            site, consumed_log_df, date(2024, 1, day), cycle_days=3
        )
    requested_ids = (
        int(m["person_id"])
        for m in read_published_messages(site, RECONCILIATION_REQUEST)
    )
    assert sorted(requested_ids) == list(range(30))


def test_reconcile_preserves_numeric_precision_and_cleans_checkpoint_dir(
    spark, site, rules, settings, tmp_path
):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    case_json = (
        b.serialize_message(b.listed_case())[:-1]
        + ', "sums": [12345678901234567.89, 1e400]}'
    )
    snapshot = b.serialize_message(b.snapshot(b.employer(["<case>"]))).replace(
        '"<case>"', case_json
    )
    spark.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    try:
        (row,) = cases.reconcile_snapshots(
            site, b.make_log_df(spark, snapshot), rules
        ).collect()
    finally:
        spark.conf.set("spark.checkpoint.dir", original_checkpoint_dir)
    assert json.loads(row.payload, parse_float=Decimal) == json.loads(
        case_json, parse_float=Decimal
    )
    assert not any((tmp_path / "shared").iterdir())


def test_restore_ignores_uncommitted_save_and_validates_schema(spark, site, settings):
    dst_gap_time = datetime(2024, 3, 31, 2, 30)
    case = b.stored_case(
        "007 blåbær",
        changed_at=dst_gap_time,
        next_reminder_at=datetime(9999, 1, 1),
        last_sent_at=None,
    )
    empty_tables = {
        table: b.make_df(spark, table, []) for table in maintenance.STATE_TABLES
    }
    with pytest.raises(LookupError):
        maintenance.restore_tables(site.store)
    settings("spark.sql.session.timeZone", "Europe/Oslo")
    maintenance.save_tables(
        site.store, {**empty_tables, CASES: b.make_df(spark, CASES, [case])}
    )
    with crash(site, BEFORE_COMMIT):
        maintenance.save_tables(site.store, empty_tables)

    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    assert collect_rows(maintenance.restore_tables(site.store)[CASES]) == [case]

    for file_uri in site.store.read(PERSONS).inputFiles():
        legacy_path = Path(file_uri.removeprefix("file://")).with_name("a.parquet")
        write_table(legacy_path, LEGACY_PERSONS, [])
    with pytest.raises(SchemaMismatchError):
        maintenance.restore_tables(site.store)


def test_landing_ingests_each_message_exactly_once(spark, tmp_path):
    messages = [
        b.change(),
        b.discard(None),
        b.snapshot(),
        {},
        None,
        "",
        "line\r\nbreak \u2028 📎 \\ \0",
    ]
    rows = b.log_rows(messages, arrived_at=datetime(2024, 3, 31, 22, 0, 0, 123_456))
    source = LogFiles(str(tmp_path / "dump"), "json")
    table_path = tmp_path / "landed"
    for batch in (rows[:3], rows[3:], []):
        b.make_df(spark, MESSAGE_LOG, batch).write.options(**JSON_LINES_OPTIONS).json(
            source.path, mode="append"
        )
        landed_df = landing.land_message_log(spark, source, str(table_path))
    assert_same_rows(collect_rows(landed_df.select(*MESSAGE_LOG.columns)), rows)
    assert {
        path.parent.name for path in table_path.glob("*/arrival_day=2024-04-01")
    } == {
        f"kind={kind}"
        for kind in ("change", "discard", "snapshot", "other", "unreadable")
    }
