"""Reports that reconcile the state tables against person snapshots and late-arriving data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.states import change_time
from casewatch.operators.cases import get_current_cases, compute_net_effects
from casewatch.operators.change_feed import build_change_feed
from casewatch.operators.latest import get_latest_per_key
from casewatch.operators.payments import apply_payment_changes
from casewatch.operators.skew import lookup, lookup_materialized
from casewatch.sources.scratch import materialize


def snapshot_drift(
    cases: DataFrame, mutations: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count the cases each snapshot listed, added, corrected, refreshed or removed (net effect)."""
    conditions = {
        "listed": "true",
        "added": "before IS NULL AND after IS NOT NULL",
        "corrected": "before.state <> after.state",
        "refreshed": "before.state = after.state AND before <> after",
        "removed": "before IS NOT NULL AND after IS NULL",
    }
    drift = (
        build_change_feed(cases, mutations)
        .filter("kind = 'snapshot'")
        .groupBy("seq", "case_id")
        .agg(
            F.expr("min_by(before, position) AS before"),
            F.expr("max_by(after, position) AS after"),
        )
        .groupBy("seq")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return snapshots.join(drift, "seq", "left").selectExpr(
        "seq", "person_id", *(f"coalesce({name}, 0) AS {name}" for name in conditions)
    )


def cases_omitted_by_snapshot(
    cases: DataFrame, mutations: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return current cases that predate their person's latest snapshot but are missing from it."""
    latest_snapshots = snapshots.groupBy("person_id").agg(
        F.expr("max(seq) AS snapshot_seq"),
        F.expr("max_by(snapshot_at, seq) AS snapshot_at"),
    )
    snapshot_cases = mutations.filter("kind = 'snapshot'").selectExpr(
        "case_id", "seq AS snapshot_seq"
    )
    return (
        lookup(
            get_current_cases(cases, mutations),
            latest_snapshots,
            ["person_id"],
            "inner",
        )
        .filter("changed_at < snapshot_at")
        .join(snapshot_cases, ["case_id", "snapshot_seq"], "left_anti")
        .select(
            "case_id", "person_id", "state", "changed_at", "snapshot_seq", "snapshot_at"
        )
    )


def resurrected_cases(mutations: DataFrame) -> DataFrame:
    """Return deleted cases that a later upsert re-created, with the message responsible."""
    return (
        compute_net_effects(mutations)
        .filter("deletes > 0 AND newest IS NOT NULL")
        .selectExpr(
            "case_id",
            "newest.state",
            "newest.changed_at",
            "last_delete.seq AS delete_seq",
            "first.seq AS return_seq",
            "first.kind AS return_kind",
            "deletes",
        )
    )


def cases_as_of(cases: DataFrame, mutations: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each case's known state at ``as_of`` with its actual state, given late arrivals."""
    cutoff = clock.at(as_of)
    known = get_current_cases(
        cases, mutations.filter(clock.to_wall_clock("arrived_at") < cutoff)
    )
    columns = ("case_id", "state", "changed_at", "changed_nanos")
    upserts = mutations.filter("action = 'upsert'").selectExpr(
        *columns, "1 AS logged", "seq", "position"
    )
    versions = upserts.unionByName(
        cases.selectExpr(*columns, "0 AS logged"), allowMissingColumns=True
    )
    prior_versions = versions.filter(F.col("changed_at") < cutoff)
    actual = get_latest_per_key(prior_versions, "case_id", "logged", "seq", "position")
    return known.join(actual, "case_id", "left").selectExpr(
        "case_id",
        "state AS known_state",
        "changed_at AS known_changed_at",
        "newest.state AS actual_state",
        "newest.changed_at AS actual_changed_at",
        "state IS DISTINCT FROM newest.state AS differs",
    )


def payment_snapshot_drift(
    payments: DataFrame, valid_changes: DataFrame, snapshot_payments: DataFrame
) -> DataFrame:
    """Return payments whose latest snapshot and tracked statuses differ, and which is newer."""
    columns = ("payment_id", "status", "changed_at", "changed_nanos")
    changes = valid_changes.select(*columns, "change_id", "arrived_at")
    tracked = apply_payment_changes(payments.select(*columns), changes)
    finding = (
        F.when(F.isnull("status"), "untracked")
        .when(change_time("newest") > change_time(), "behind")
        .when(change_time("newest") < change_time(), "ahead")
        .otherwise("conflict")
    )
    return (
        get_latest_per_key(snapshot_payments, "payment_id", "seq", "position")
        .join(tracked, "payment_id", "left")
        .filter("status IS DISTINCT FROM newest.status")
        .withColumn("finding", finding)
        .selectExpr(
            "payment_id",
            "newest.status AS snapshot_status",
            "newest.changed_at AS snapshot_changed_at",
            "status AS tracked_status",
            "changed_at AS tracked_changed_at",
            "finding",
        )
    )


def reconciliation_coverage(
    persons: DataFrame, changes: DataFrame, snapshots: DataFrame, due_before: date
) -> DataFrame:
    """Return each person's latest snapshot and the number of changes since.

    A person is overdue if they have no snapshot or their latest one predates ``due_before``.
    """
    latest_snapshots = materialize(
        snapshots.groupBy("person_id").agg(
            F.expr("count(*) AS snapshots"),
            F.expr("max(seq) AS last_snapshot_seq"),
            clock.to_local_date(F.max_by("arrived_at", "seq")).alias(
                "last_snapshot_day"
            ),
        )
    )
    activity = lookup_materialized(
        changes.select("person_id", "seq"), latest_snapshots, ["person_id"]
    ).selectExpr(
        "person_id", "last_snapshot_seq IS NULL OR seq > last_snapshot_seq AS is_since"
    )
    return (
        latest_snapshots.unionByName(activity, allowMissingColumns=True)
        .unionByName(persons.select("person_id"), allowMissingColumns=True)
        .groupBy("person_id")
        .agg(
            F.expr("coalesce(max(snapshots), 0) AS snapshots"),
            F.expr("max(last_snapshot_seq) AS last_snapshot_seq"),
            F.expr("max(last_snapshot_day) AS last_snapshot_day"),
            F.expr("count_if(is_since) AS changes_since"),
        )
        .withColumn(
            "overdue", F.coalesce(F.col("last_snapshot_day") < due_before, F.lit(True))
        )
    )
