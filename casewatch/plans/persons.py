"""Jobs that maintain the person table and trigger reconciliation."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.messages import project_state_changes
from casewatch.operators.persons import (
    due_person_reminders,
    person_last_activity,
    reconciliation_days,
)
from casewatch.operators.reminders import (
    PERSON_REMINDER,
    RECONCILIATION_REQUEST,
    with_message_key_value,
)
from casewatch.plans.intake import take_in_for_persons
from casewatch.plans.positions import consume_unread
from casewatch.schemas import PERSONS, Table
from casewatch.sources.feeds import Feed
from casewatch.sources.locations import Locations
from casewatch.sources.store import TableStore, Transaction

# Person ids seen in the log. Each run appends the ids from the messages it consumes.
ACTIVE_PERSONS = Table("active_persons", {"person_id": "string"})
_PUBLISHED_DAYS_KEY = "days of reconciliation requests"


def track_person_activity(
    store: TableStore, log: DataFrame, idle_timeout: timedelta
) -> DataFrame:
    """Update each person's latest activity and set the reminder deadline ``idle_timeout`` later."""
    with store.transaction() as txn:
        changes = project_state_changes(
            consume_unread(txn, "last seq of activity", log, "seq")
        )
        return txn.write(
            PERSONS, person_last_activity(txn.read(PERSONS), changes, idle_timeout)
        )


def run_daily_person_job(
    site: Locations,
    messages: DataFrame,
    day: date,
    idle_timeout: timedelta,
    cycle_days: int,
    consume_all: bool = False,
) -> DataFrame:
    """Run the service's daily person processing as of midnight at the end of ``day``.

    Applies the changes available by then, or all unread changes if ``consume_all`` is set. Then
    sends reminders for idle persons and requests the day's snapshots, all in one commit.
    ``messages`` is either a log or topic records. Returns the table with a ``reminded`` flag.
    """
    midnight = datetime.combine(day + timedelta(days=1), time())
    with site.store.transaction() as txn:
        changes = take_in_for_persons(
            txn, site, messages, None if consume_all else midnight
        )
        updated = person_last_activity(txn.read(PERSONS), changes, idle_timeout)
        written = txn.write(PERSONS, due_person_reminders(updated, midnight))
        reminded = written.filter("reminded").withColumn("run_day", F.lit(day))
        reminders = with_message_key_value(reminded, PERSON_REMINDER, "run_day")
        txn.publish(site.messages(PERSON_REMINDER), reminders)
        _publish_requests(
            txn, site, reconciliation_days(written, day, cycle_days), {str(day)}
        )
    return written


def request_reconciliation(
    site: Locations,
    log: DataFrame,
    day: date,
    cycle_days: int,
    days_to_publish: int = 1,
) -> DataFrame:
    """Request each person's snapshot once per cycle and return the cycle's plan from ``day``.

    Requests for the first ``days_to_publish`` days are published, partitioned by day. Days already
    published are skipped, and a missed day can be backfilled at any time. Unread ``log`` messages
    contribute persons who are not in the table.
    """
    store = site.store
    active_feed = Feed(store.root, ACTIVE_PERSONS)
    days = {
        str(day + timedelta(days=n)) for n in range(min(days_to_publish, cycle_days))
    }

    def read_known_persons() -> DataFrame:
        return (
            store.read(PERSONS).select("person_id").union(active_feed.read(store.spark))
        )

    with store.transaction() as txn:
        unread = consume_unread(txn, "last seq searched for persons", log, "seq")
        person_ids = project_state_changes(unread).select("person_id").distinct()
        staged = active_feed.read_folder(
            store.spark, txn.publish(active_feed, person_ids).result()
        )
        plan = reconciliation_days(read_known_persons().union(staged), day, cycle_days)
        _publish_requests(txn, site, plan, days)
    return reconciliation_days(read_known_persons(), day, cycle_days)


def _publish_requests(
    txn: Transaction, site: Locations, plan: DataFrame, days: set[str]
) -> None:
    outbox = replace(site.messages(RECONCILIATION_REQUEST), divide_by="request_day")
    published_days = set(txn.position.get(_PUBLISHED_DAYS_KEY, []))
    due_requests = plan.filter(
        F.col("request_day").cast("string").isin(days - published_days)
    )
    txn.publish(outbox, with_message_key_value(due_requests, RECONCILIATION_REQUEST))
    txn.position[_PUBLISHED_DAYS_KEY] = sorted(published_days | days)
