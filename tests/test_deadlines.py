"""Tests for the boundary cases and random sampling of the five deadline policies."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from casewatch.functions import clock, schedule
from casewatch.operators import deadlines
from casewatch.reports.backlog import audit_sample
from casewatch.sources.tables import create_local_table
from tests.support import builders as b
from tests.support import plain_model as model

RULE_SCHEMA = (
    "policy string, min_hours int, max_hours int, base timestamp_ntz, nanos bigint"
)
FIXED = ("fixed", 0, 0)
NEVER = ("never", 0, 0)
BUSINESS = ("business", 0, 0)

# (policy rule, base time, sampled hour index, sampled minute, expected deadline)
WORKED_EXAMPLES = [
    (FIXED, "2024-01-01 10:15:30", 0, 0, "2024-01-01 11:15:30"),
    (FIXED, "2024-03-31 01:30:00", 5, 5, "2024-03-31 02:30:00"),
    (NEVER, "2024-01-01 10:15:30", 5, 5, "9999-01-01 00:00:00"),
    (("spread", 48, 71), "2024-01-01 10:59:30", 0, 0, "2024-01-03 10:00:30"),
    (("spread", 120, 167), "2024-01-01 10:00:00", 47, 59, "2024-01-08 09:59:00"),
    (("spread", 35, 37), "2024-02-28 12:00:00", 0, 10, "2024-02-29 23:10:00"),
    (BUSINESS, "2024-01-01 06:00:00", 1, 5, "2024-01-01 07:00:00"),
    (BUSINESS, "2024-01-01 20:59:59", 1, 5, "2024-01-01 21:59:59"),
    (BUSINESS, "2024-01-01 20:59:59.000001", 0, 5, "2024-01-02 06:05:00"),
    (BUSINESS, "2024-01-05 05:59:59", 1, 59, "2024-01-05 07:59:00"),
    (BUSINESS, "2024-01-05 21:00:00", 0, 0, "2024-01-08 06:00:00"),
    (BUSINESS, "2024-01-06 12:00:00", 1, 30, "2024-01-08 07:30:00"),
    (BUSINESS, "2024-01-07 03:00:00", 0, 15, "2024-01-08 06:15:00"),
    (model.NIGHT_POLICY, "2024-01-01 23:59:00", 1, 0, "2024-01-03 01:00:00"),
    (model.NIGHT_POLICY, "2024-01-01 06:59:00", 6, 0, "2024-01-01 18:00:00"),
    (model.NIGHT_POLICY, "2024-01-01 11:00:00", 6, 20, "2024-01-02 04:20:00"),
    (model.NIGHT_POLICY, "2024-01-01 12:00:00", 5, 20, "2024-01-02 19:20:00"),
]


def add_allowed_deadlines(df):
    return df.withColumn(
        "allowed", schedule.build_schedule(F.col("base"), F.col("nanos"))
    )


def make_state_changes(spark, state, changed_at):
    return spark.range(6000).selectExpr(
        "string(id) AS case_id",
        f"'{state}' AS state",
        f"TIMESTAMP_NTZ '{changed_at}' AS changed_at",
        "0L AS changed_nanos",
    )


def assert_roughly_uniform(values, n_distinct):
    counts = Counter(values)
    assert len(counts) == n_distinct
    assert all(
        0.6 < count * n_distinct / counts.total() < 1.4 for count in counts.values()
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Oslo", "America/Los_Angeles"])
def test_deadlines_match_examples_in_any_session_time_zone(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    rows = [
        (*rule, datetime.fromisoformat(base), 0, h, m)
        for rule, base, h, m, _ in WORKED_EXAMPLES
    ]
    deadline = schedule.pick_deadline(F.col("allowed"), F.col("h"), F.col("m"))
    result_df = add_allowed_deadlines(
        create_local_table(spark, rows, f"{RULE_SCHEMA}, h bigint, m bigint")
    ).select(clock.format_timestamp(deadline))
    assert [row[0] for row in result_df.collect()] == [
        f"{example[-1]}.000000" for example in WORKED_EXAMPLES
    ]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Oslo", "America/Los_Angeles"])
def test_instants_convert_to_oslo_local_time(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    expected = {
        datetime(2024, 3, 31, 0, 59, 59, 100, UTC): "2024-03-31 01:59:59.000100",
        datetime(2024, 3, 31, 1, 0, 0, 0, UTC): "2024-03-31 03:00:00.000000",
        datetime(2024, 10, 27, 0, 30, 0, 0, UTC): "2024-10-27 02:30:00.000000",
        datetime(2024, 10, 27, 1, 30, 0, 500_000, UTC): "2024-10-27 02:30:00.500000",
    }
    instants_df = create_local_table(
        spark, [(instant,) for instant in expected], "instant timestamp"
    )
    actual = instants_df.select(
        F.unix_micros("instant"), clock.format_timestamp(clock.to_wall_clock("instant"))
    ).collect()
    assert [text for _, text in actual] == list(expected.values())
    assert all(
        clock.unix_micros_to_wall_clock(micros) == datetime.fromisoformat(text)
        for micros, text in actual
    )


def test_schedules_match_reference_model_over_full_week(spark):
    hours = [datetime(2024, 3, 25) + timedelta(hours=hour) for hour in range(168)]
    last_second = timedelta(minutes=59, seconds=59)
    base_times = [
        base_time
        for hour in hours
        for base_time in ((hour, 0), (hour + last_second, 0), (hour + last_second, 1))
    ]
    rules = (
        FIXED,
        NEVER,
        BUSINESS,
        ("spread", 0, 2),
        model.NIGHT_POLICY,
        ("misspelt", 0, 0),
    )
    schedules_df = add_allowed_deadlines(
        create_local_table(
            spark,
            [(*rule, *base_time) for rule in rules for base_time in base_times],
            RULE_SCHEMA,
        )
    )
    bounds = schedule.earliest_deadline(F.col("allowed")), schedule.latest_deadline(
        F.col("allowed")
    )
    for *rule, base, nanos, allowed, earliest, latest in schedules_df.select(
        "*", *bounds
    ).collect():
        expected = model.allowed_deadlines(rule, base, nanos)
        delays = (
            timedelta(hours=h, minutes=m)
            for h in allowed.hours
            for m in range(allowed.minutes)
        )
        assert {allowed.anchor + delay for delay in delays} == expected
        assert (earliest, latest) == (min(expected), max(expected))


def test_spread_hours_and_minutes_are_uniform_and_independent(spark, rules):
    deadlines_df = deadlines.get_spread_deadlines(
        make_state_changes(spark, b.SPREAD_STATE, "2024-01-01 00:20"), rules
    )
    times = [row.next_reminder_at for row in deadlines_df.collect()]
    assert_roughly_uniform((time.minute for time in times), 60)
    assert_roughly_uniform(((time.hour, time.minute % 6) for time in times), 18)


def test_sampled_morning_and_night_hours_are_uniform(spark, rules):
    morning_df = deadlines.get_business_hours_deadlines(
        make_state_changes(spark, b.BUSINESS_STATE, "2024-01-06"), rules
    )
    assert_roughly_uniform(
        (row.next_reminder_at.hour for row in morning_df.collect()), 2
    )
    night_df = deadlines.get_night_window_deadlines(
        make_state_changes(spark, "UNLISTED", "2024-01-06"), rules
    )
    assert_roughly_uniform((row.drawn_hour for row in night_df.collect()), 12)


def test_sampled_deadlines_depend_on_seed_not_partitioning(spark, rules):
    def sample_deadlines(df, seed):
        deadlines_df = deadlines.assign_deadlines(
            df, deadlines.case_rules(rules.policies, seed)
        )
        return dict(deadlines_df.select("case_id", "next_reminder_at").collect())

    changes_df = make_state_changes(spark, b.SPREAD_STATE, "2024-01-01")
    assert (
        sample_deadlines(changes_df, 0)
        == sample_deadlines(changes_df.repartition(7), 0)
        != sample_deadlines(changes_df, 1)
    )


def test_states_without_exact_match_default_to_night_policy(spark, rules):
    states = [
        "ARBEIDSLEDIG_AVVENTER_BLOKKERENDE_PERIODE",
        "SELVSTENDIG_TIL_INFOTRYGD",
        "start",
        "START ",
    ]
    states_df = create_local_table(
        spark, [(state,) for state in states], "state string"
    )
    assert [
        row.policy for row in deadlines.with_policy(states_df, rules).collect()
    ] == ["night"] * 4


def test_audit_sample_is_unbiased_and_deterministic(spark):
    cases_df = spark.range(10_000).selectExpr(
        "lpad(id, 4, '0') AS case_id", "string(id % 25) AS state"
    )
    sampled_ids = sorted(row.case_id for row in audit_sample(cases_df).collect())
    assert sampled_ids == sorted(
        row.case_id for row in audit_sample(cases_df.repartition(7)).collect()
    )
    assert_roughly_uniform((case_id < "5000" for case_id in sampled_ids), 2)
