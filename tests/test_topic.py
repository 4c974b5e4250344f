"""Test that no records are lost when topic partitions lag. All records are synthetic."""

from datetime import timedelta

import pytest

from casewatch.operators.reminders import PERSON_REMINDER, RECONCILIATION_REQUEST
from casewatch.plans.cases import apply_discards, catch_up, catch_up_and_remind
from casewatch.plans.persons import run_daily_person_job, track_person_activity
from casewatch.plans.topic_merge import merge_topic_by_week
from casewatch.schemas import CASES, TOPIC_RECORDS
from casewatch.streaming.cases import start_case_service
from tests.support import builders as b
from tests.support.crashes import crash, parametrize_crash_points
from tests.support.results import read_published_messages

HOUR, DAY_MINUTES = timedelta(hours=1), 24 * 60


def make_topic_record(partition, offset, message, minute=0):
    (row,) = b.log_rows([message], arrived_at=b.MONDAY + timedelta(minutes=minute))
    return {**row, "topic_partition": partition, "topic_offset": offset}


@parametrize_crash_points
def test_lagging_partition_records_are_applied_exactly_once(spark, site, rules, moment):
    early_records = [
        make_topic_record(0, 1000, b.change("fast")),
        *[make_topic_record(1, 5, b.discard(None))] * 2,
    ]
    late_records = [
        make_topic_record(1, 6, b.change("slow")),
        make_topic_record(2, 0, b.change("added")),
    ]
    with crash(site, moment):
        merge_topic_by_week(site, b.make_df(spark, TOPIC_RECORDS, early_records), rules)
    report_df = merge_topic_by_week(
        site, b.make_df(spark, TOPIC_RECORDS, early_records + late_records * 2), rules
    )

    assert [row.committed_offset for row in report_df.collect()] == [1000, 6, 0]
    stored_cases = sorted(
        map(tuple, site.store.read(CASES).select("case_id", "payload").collect())
    )
    assert stored_cases == [
        (case_id, b.serialize_message(b.change(case_id)))
        for case_id in ("added", "fast", "slow")
    ]
    (rejected_row,) = site.rejected(TOPIC_RECORDS).read(spark).collect()
    assert (
        rejected_row.topic_partition,
        rejected_row.topic_offset,
        len(rejected_row.problems),
    ) == (1, 5, 1)


def test_single_offset_job_rejects_partitioned_topic(spark, site):
    log_df = b.make_df(spark, TOPIC_RECORDS, []).selectExpr("*", "topic_offset AS seq")
    with pytest.raises(ValueError, match="lagging partition"):
        track_person_activity(site.store, log_df, HOUR)


def test_each_message_type_resumes_from_its_own_partition_offsets(spark, site, rules):
    records = [
        *(
            make_topic_record(0, 1, b.discard("back")),
            make_topic_record(0, 2, b.discard(None)),
        ),
        *(
            make_topic_record(0, 3, b.change("back")),
            make_topic_record(0, 4, b.change("gone"), minute=60),
        ),
        # Arrives before offset 4, but must wait for it to preserve offset order.
        make_topic_record(0, 5, b.discard("gone")),
    ]
    apply_discards(
        site, b.make_df(spark, TOPIC_RECORDS, records), until=b.MONDAY + 2 * HOUR
    )
    topic_df = b.make_df(
        spark, TOPIC_RECORDS, [*records, make_topic_record(1, 0, b.discard(None))]
    )
    catch_up(site, topic_df, rules)
    assert [row.case_id for row in apply_discards(site, topic_df).collect()] == ["back"]
    rejected_df = site.rejected(TOPIC_RECORDS).read(spark).select(*TOPIC_RECORDS.key)
    assert sorted(rejected_df.collect()) == [(0, 2), (1, 0)]


@parametrize_crash_points
def test_daily_job_publishes_exactly_once_after_crash_or_rerun(
    spark, site, rules, moment
):
    def run_daily_job(day_offset):
        run_daily_person_job(
            site, topic_df, b.MONDAY.date() + timedelta(day_offset), HOUR, cycle_days=1
        )

    records = [
        *[
            make_topic_record(0, 9, b.change(person="early")),
            make_topic_record(0, 10, b.change(time="soon")),
        ]
        * 2,
        make_topic_record(1, 0, b.change(person="late"), minute=DAY_MINUTES),
    ]
    topic_df = b.make_df(spark, TOPIC_RECORDS, records)
    with crash(site, moment):
        run_daily_job(0)
    for day_offset in (0, 1, 1):
        run_daily_job(day_offset)
    catch_up(site, topic_df, rules)

    def get_published_person_days(event_name, date_field):
        return sorted(
            (m["person_id"], m[date_field][-1])
            for m in read_published_messages(site, event_name)
        )

    assert get_published_person_days(PERSON_REMINDER, "run_day") == [
        ("early", "1"),
        ("late", "2"),
    ]
    reconciliation_requests = get_published_person_days(
        RECONCILIATION_REQUEST, "request_day"
    )
    assert reconciliation_requests == [("early", "1"), ("early", "2"), ("late", "2")]
    assert site.rejected(TOPIC_RECORDS).read(spark).count() == 1
