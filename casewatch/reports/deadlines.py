"""Reports that validate stored deadlines against the policies and forecast reminder load."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions import clock, schedule
from casewatch.functions.clock import HOUR, WEEK
from casewatch.functions.columns import div
from casewatch.functions.states import is_terminal
from casewatch.operators.deadlines import Rules, with_schedule


def deadline_audit(cases: DataFrame, rules: Rules) -> DataFrame:
    """Validate the deadline of each case that has not been reminded yet.

    Adds a ``verdict`` column: ``ok``, ``early``, ``late``, or ``impossible`` if the deadline is in
    range but no random draw from the schedule could produce it.
    """
    schedule_col = F.col("schedule")
    deadline = F.col("next_reminder_at")
    verdict = (
        F.when(schedule.is_allowed_deadline(schedule_col, deadline), "ok")
        .when(deadline < schedule.earliest_deadline(schedule_col), "early")
        .when(deadline > schedule.latest_deadline(schedule_col), "late")
        .otherwise("impossible")
    )
    unreminded = with_schedule(
        cases.filter("reminder_count = 0"), rules, "changed_at", "changed_nanos"
    )
    return unreminded.withColumn("verdict", verdict).drop("schedule")


def scheduled_reminder_load(
    cases: DataFrame,
    persons: DataFrame,
    payments: DataFrame,
    start: datetime,
    hours: int,
) -> DataFrame:
    """Count scheduled reminders per hour from ``start``; overdue ones fall in the first hour."""
    tables = {
        "case_reminders": cases.filter(~is_terminal()),
        "person_reminders": persons,
        "payment_reminders": payments,
    }
    in_horizon = F.col("next_reminder_at") < clock.at(start + timedelta(hours=hours))
    hour_index = F.greatest(
        div(clock.micros_between(clock.at(start), "next_reminder_at"), HOUR), F.lit(0)
    )
    combined = cases.sparkSession.range(hours).selectExpr(
        "id AS hour", "string(NULL) AS source"
    )
    for name, df in tables.items():
        combined = combined.union(df.filter(in_horizon).select(hour_index, F.lit(name)))
    count_exprs = (F.expr(f"count_if(source = '{name}') AS {name}") for name in tables)
    # The unpartitioned window is safe: it only sees one row per forecast hour.
    return (
        combined.groupBy("hour")
        .agg(*count_exprs, F.expr("count(source) AS total"))
        .select(
            clock.add_micros(clock.at(start), F.col("hour") * HOUR).alias("hour_start"),
            *tables,
            F.sum("total").over(Window.orderBy("hour")).alias("running_total"),
        )
    )


def expected_reminder_load(entries: DataFrame, rules: Rules) -> DataFrame:
    """Compute the expected number of first deadlines per hour of the week, over all random draws.

    The random minute never moves a deadline into another hour, so entries with the same schedule
    hours and anchor hour of the week are pre-aggregated before the possible delays are exploded.
    """
    hour_of_week = div(clock.micros_into_period("schedule.anchor", WEEK), HOUR)
    deadline = clock.add_micros("anchor", F.col("delay") * HOUR)
    return (
        with_schedule(
            entries.filter(~is_terminal()), rules, "changed_at", "changed_nanos"
        )
        .filter("policy <> 'never'")
        .groupBy("policy", "schedule.hours", hour_of_week)
        .agg(F.expr("min(schedule.anchor) AS anchor"), F.expr("count(*) AS entries"))
        .selectExpr(
            "policy",
            "anchor",
            "entries / size(hours) AS weight",
            "explode(hours) AS delay",
        )
        .groupBy(
            "policy",
            (F.weekday(deadline) + 1).alias("day_of_week"),
            F.hour(deadline).alias("hour_of_day"),
        )
        .agg(F.expr("sum(weight) AS expected"))
    )
