"""Backlog reports by state, age, employer and person."""

from __future__ import annotations

from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.clock import DAY
from casewatch.functions.columns import range_index
from casewatch.functions.schedule import NEVER
from casewatch.functions.states import AWAITING_INCOME_REPORT, is_terminal
from casewatch.operators.change_feed import build_change_feed
from casewatch.operators.components import connected_components
from casewatch.operators.deadlines import Rules
from casewatch.operators.history import stays
from casewatch.operators.ordered import prepare_ordered_rows, sum_before
from casewatch.operators.payments import apply_payment_changes
from casewatch.operators.quantiles import quantile, rank_values
from casewatch.operators.skew import lookup
from casewatch.sources.scratch import materialize


def daily_state_backlog(
    cases: DataFrame,
    log: DataFrame,
    mutations: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count the cases in each state at the end of each day.

    The log is replayed once. Each state change contributes -1 to the old state and +1 to the new
    one, and a running sum of these deltas gives the daily counts.
    """
    num_days = (last_day - first_day).days + 1
    deltas = (
        build_change_feed(cases, mutations)
        .filter("before.state IS DISTINCT FROM after.state")
        .select(
            _applied_day_index(log, first_day, num_days).alias("day"),
            F.expr("stack(2, before.state, -1, after.state, 1) AS (state, step)"),
        )
        .filter(f"state IS NOT NULL AND day < {num_days}")
        .unionByName(cases.selectExpr("0 AS day", "state", "1 AS step"))
    )
    window = Window.partitionBy("state").orderBy("day")
    return (
        deltas.groupBy("state", "day")
        .agg(F.expr("sum(step) AS step"))
        .withColumns(
            {
                "case_count": F.sum("step").over(window),
                "until": F.lead("day", 1, num_days).over(window),
            }
        )
        .filter("case_count > 0")
        .selectExpr("explode(sequence(day, until - 1)) AS day", "state", "case_count")
        .select(
            F.date_add(F.lit(first_day), "day").alias("report_day"),
            "state",
            "case_count",
        )
    )


def _applied_day_index(log: DataFrame, first_day: date, num_days: int) -> Column:
    """Return the index of the first day whose log high-water mark is at least the row's ``seq``."""
    day_index = F.greatest(
        F.datediff(clock.to_local_date("arrived_at"), F.lit(first_day)), F.lit(0)
    )
    max_seq_by_day = dict(
        log.filter(day_index < num_days).groupBy(day_index).agg(F.max("seq")).collect()
    )
    active_days = sorted(max_seq_by_day)
    high_water_marks = list(
        accumulate((max_seq_by_day[day] for day in active_days), max)
    )
    return F.get(F.lit([*active_days, num_days]), range_index("seq", high_water_marks))


def backlog_aging(cases: DataFrame, now: datetime) -> DataFrame:
    """Count each state's unfinished cases by age bucket and identify its oldest case."""
    return (
        cases.filter(~is_terminal())
        .withColumn("age", clock.micros_between("changed_at", clock.at(now)))
        .groupBy("state")
        .agg(
            F.expr("count(*) AS case_count"),
            F.expr(f"count_if(age < {DAY}) AS under_1_day"),
            F.expr(f"count_if(age >= {DAY} AND age < {7 * DAY}) AS days_1_to_7"),
            F.expr(f"count_if(age >= {7 * DAY} AND age < {30 * DAY}) AS days_7_to_30"),
            F.expr(f"count_if(age >= {30 * DAY}) AS from_30_days"),
            F.expr("min(struct(changed_at, case_id)).case_id AS oldest_case_id"),
            F.expr("min(changed_at) AS oldest_changed_at"),
        )
    )


def employer_backlog(cases: DataFrame) -> DataFrame:
    """Rank employers by unfinished case count; ties share a rank.

    Ranks are computed over the few distinct case counts to avoid a global sort of employers.
    """
    employers = materialize(
        cases.filter(~is_terminal())
        .groupBy("employer_id")
        .agg(
            F.expr("count(*) AS case_count"),
            F.expr("count(DISTINCT person_id) AS person_count"),
            F.count_if(F.col("state") == AWAITING_INCOME_REPORT).alias(
                "awaiting_report"
            ),
            F.expr("min(changed_at) AS oldest_changed_at"),
        )
    )
    histogram = employers.groupBy(F.expr("-case_count AS descending")).count()
    cumulative = (
        prepare_ordered_rows(histogram, [], ["descending"])
        .scan(larger=sum_before("count"))
        .rows
    )
    ranks = cumulative.selectExpr("-descending AS case_count", "larger + 1 AS place")
    return lookup(employers, ranks, ["case_count"]).select(*employers.columns, "place")


def stuck_payments(
    payments: DataFrame, valid_changes: DataFrame, rules: Rules, now: datetime
) -> DataFrame:
    """Return payments whose time in their current status exceeds that status's p99 dwell time.

    Percentiles are computed from the closed stays in ``valid_changes``. Only statuses with a
    policy are considered.
    """
    case_changes = valid_changes.selectExpr(
        "payment_id AS case_id",
        "status AS state",
        "changed_at",
        "changed_nanos",
        "change_id AS seq",
        "arrived_at",
    )
    closed_stays = (
        stays(case_changes)
        .filter("next_state <> state")
        .withColumnRenamed("state", "status")
    )
    p99_by_status = (
        rank_values(rules.join(closed_stays, "left_semi"), ["status"], "length_micros")
        .groupBy("status")
        .agg(quantile("length_micros", 99).alias("usual_micros"))
    )
    columns = ("payment_id", "person_id", "status", "changed_at", "changed_nanos")
    changes = valid_changes.select(*columns, "change_id", "arrived_at")
    return (
        lookup(
            apply_payment_changes(payments.select(*columns), changes),
            p99_by_status,
            ["status"],
            "inner",
        )
        .withColumn("waited_micros", clock.micros_between("changed_at", clock.at(now)))
        .filter("waited_micros > usual_micros")
        .select(
            "payment_id",
            "person_id",
            "status",
            "changed_at",
            "waited_micros",
            "usual_micros",
        )
    )


def most_reminded_cases(cases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` unfinished cases with the most reminders in each state."""
    reminded_cases = cases.filter(~is_terminal() & (F.col("reminder_count") > 0))
    order_by = F.desc("reminder_count"), F.asc("changed_at"), F.asc("case_id")
    return _top_n_per_state(reminded_cases, top_n, *order_by).select(
        "state", "place", "case_id", "person_id", "reminder_count", "changed_at"
    )


def audit_sample(cases: DataFrame, per_state: int = 20, seed: int = 0) -> DataFrame:
    """Draw a deterministic uniform sample of unfinished cases per state, with sampling weights."""
    unfinished = cases.filter(~is_terminal()).select("case_id", "state")
    populations = unfinished.groupBy("state").agg(F.expr("count(*) AS population"))
    sampled = _top_n_per_state(
        unfinished, per_state, F.xxhash64(F.lit(seed), "case_id"), F.col("case_id")
    )
    return sampled.join(populations, "state").selectExpr(
        "case_id",
        "state",
        "population",
        f"population / least(population, {per_state}) AS weight",
    )


def _top_n_per_state(cases: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    """Return the top ``limit`` rows per state.

    Spark also applies the row number limit before the shuffle, so large states don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy("state").orderBy(*order_by))
    return cases.withColumn("place", row_number).filter(F.col("place") <= limit)


def person_overview(
    cases: DataFrame, persons: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarize each person's cases, payments and next reminder across the three tables."""
    common_cols = ("person_id", "next_reminder_at")
    combined = (
        cases.select(*common_cols, "employer_id", is_terminal().alias("finished"))
        .unionByName(
            payments.selectExpr(*common_cols, "employer_id", "1 AS payment"),
            allowMissingColumns=True,
        )
        .unionByName(
            persons.select(*common_cols, "last_activity_at"), allowMissingColumns=True
        )
    )
    is_pending = F.expr("finished IS NOT TRUE") & (
        F.year("next_reminder_at") != NEVER.year
    )
    return combined.groupBy("person_id").agg(
        F.expr("count(last_activity_at) > 0 AS has_person_row"),
        F.expr("max(last_activity_at) AS last_activity_at"),
        F.expr("count(finished) AS case_count"),
        F.expr("count_if(NOT finished) AS unfinished_cases"),
        F.expr("count(payment) AS payment_count"),
        F.expr("count(DISTINCT employer_id) AS employer_count"),
        F.min(F.when(is_pending, F.col("next_reminder_at"))).alias("next_due_at"),
    )


def linked_person_ids(case_persons: DataFrame) -> DataFrame:
    """Group person IDs in ``(case_id, person_id)`` rows that share cases, directly or transitively.

    Each ID is linked only to its case's minimum ID, which avoids generating all pairwise edges.
    """
    pairs = materialize(case_persons.select("case_id", "person_id").distinct())
    case_stats = pairs.groupBy("case_id").agg(
        F.expr("min(person_id) AS a"), F.expr("count(*) AS ids")
    )
    edges = lookup(
        pairs, case_stats.filter("ids > 1"), ["case_id"], "inner"
    ).selectExpr("a", "person_id AS b")
    members = connected_components(edges).toDF("person_id", "component")
    groups = members.groupBy("component").agg(
        F.expr("min(person_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    singletons = pairs.selectExpr(
        "person_id", "person_id AS group_id", "1L AS group_size"
    )
    return (
        singletons.unionByName(lookup(members, groups, ["component"]).drop("component"))
        .groupBy("person_id")
        .agg(
            F.expr("min(group_id) AS group_id"), F.expr("max(group_size) AS group_size")
        )
    )
