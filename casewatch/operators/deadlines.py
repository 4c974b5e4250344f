"""Assign reminder deadlines according to the policy for each row's state.

Pseudo-random draws are hashes of the seed, row id, state and base time. They spread reminders as
evenly as random numbers would, but are deterministic across task retries, reruns and re-sent
messages.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock, schedule
from casewatch.functions.columns import ColumnOrName, column
from casewatch.functions.opening_hours import is_open
from casewatch.functions.states import is_terminal
from casewatch.operators.skew import fits_broadcast


@dataclass(frozen=True)
class Rules:
    """A policy table with the id column, state column, fallback policy and seed used to apply it."""

    policies: DataFrame
    id_column: str
    state_column: str
    fallback: str | None
    seed: int

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join the policy table on the state column, with a broadcast hint if it is small enough."""
        policies = (
            F.broadcast(self.policies)
            if fits_broadcast(self.policies)
            else self.policies
        )
        return df.join(policies, self.state_column, how)

    def draws(self, base_time: Column) -> tuple[Column, Column]:
        """Return two independent pseudo-random integers for choosing the hour and the minute."""
        return _draws(self.seed, self.id_column, self.state_column, base_time)


def case_rules(state_policies: DataFrame, seed: int = 0) -> Rules:
    """Build the deadline rules for cases. States without a policy fall back to the night policy."""
    return Rules(state_policies, "case_id", "state", "night", seed)


def payment_rules(payment_policies: DataFrame, seed: int = 0) -> Rules:
    """Build the deadline rules for payments. Statuses without a policy get no deadline."""
    return Rules(payment_policies, "payment_id", "status", None, seed)


def with_policy(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``policy``, ``min_hours`` and ``max_hours``, unless they have already been joined."""
    if "max_hours" in df.columns:
        return df
    return rules.join(df, "left").withColumn(
        "policy", F.coalesce("policy", F.lit(rules.fallback))
    )


def with_schedule(
    df: DataFrame,
    rules: Rules,
    base_time: ColumnOrName,
    nanos: ColumnOrName | None = None,
) -> DataFrame:
    """Add the policy columns and the ``schedule`` of allowed deadlines from ``base_time``."""
    return _with_base_and_schedule(df, rules, base_time, nanos).drop("_base", "_nanos")


def assign_deadlines(
    df: DataFrame,
    rules: Rules,
    run_at: datetime | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Add the policy columns and set ``next_reminder_at``.

    The base time is ``run_at`` if given, otherwise the change time. If ``where`` is given, rows
    that don't match it keep their existing deadline.
    """
    return _with_deadline(df, rules, run_at, where).drop("schedule")


def get_spread_deadlines(changes: DataFrame, rules: Rules) -> DataFrame:
    """Return spread-policy changes with their deadline and the range it was sampled from."""
    schedule_col = F.col("schedule")
    bounds = {
        "earliest_at": schedule.earliest_deadline(schedule_col),
        "latest_at": schedule.latest_deadline(schedule_col),
    }
    return (
        _get_deadlines_for_policy(changes, rules, "spread")
        .withColumns(bounds)
        .drop("schedule")
    )


def get_business_hours_deadlines(changes: DataFrame, rules: Rules) -> DataFrame:
    """Return business-policy changes with their deadline, flagging those made in business hours."""
    return (
        _get_deadlines_for_policy(changes, rules, "business")
        .withColumn("is_open", is_open(F.col("changed_at"), F.col("changed_nanos")))
        .withColumn("reminder_day", F.col("next_reminder_at").cast("date"))
        .drop("schedule")
    )


def get_night_window_deadlines(changes: DataFrame, rules: Rules) -> DataFrame:
    """Return night-policy changes with their deadline and the sampled target hour."""
    night_hours = F.lit(list(schedule.NIGHT_HOURS_OF_DAY))
    hour_draw, _ = rules.draws(F.col("changed_at"))
    target_hour = F.get(night_hours, schedule.draw_index(night_hours, hour_draw))
    return (
        _get_deadlines_for_policy(changes, rules, "night")
        .withColumn("drawn_hour", target_hour)
        .drop("schedule")
    )


def find_unknown_states(upserts: DataFrame, rules: Rules) -> DataFrame:
    """Return the states missing from the policy table, with usage statistics."""
    return (
        rules.join(upserts, "left_anti")
        .groupBy("state")
        .agg(
            F.expr("count(*) AS upserts"),
            F.expr("count(DISTINCT case_id) AS case_count"),
            F.expr("min(seq) AS first_seq"),
            F.expr("max(changed_at) AS last_changed_at"),
        )
        .withColumn("is_terminal", is_terminal())
    )


def _get_deadlines_for_policy(
    changes: DataFrame, rules: Rules, policy: str
) -> DataFrame:
    return _with_deadline(changes, rules).filter(F.col("policy") == policy)


def _with_deadline(
    df: DataFrame,
    rules: Rules,
    run_at: datetime | None = None,
    where: Column | None = None,
) -> DataFrame:
    base_columns = (
        ("changed_at", "changed_nanos") if run_at is None else (clock.at(run_at), None)
    )
    deadline = _sample_deadline_from_base(
        rules.seed, rules.id_column, rules.state_column
    )
    if where is not None:
        deadline = F.when(where, deadline).otherwise(F.col("next_reminder_at"))
    assigned = _with_base_and_schedule(df, rules, *base_columns).withColumn(
        "next_reminder_at", deadline
    )
    return assigned.drop("_base", "_nanos")


def _with_base_and_schedule(
    df: DataFrame, rules: Rules, base_time: ColumnOrName, nanos: ColumnOrName | None
) -> DataFrame:
    """Add the policy, base time and schedule columns.

    The base time uses fixed column names so that the large expressions on it are built only once.
    """
    base_columns = {
        "_base": column(base_time),
        "_nanos": F.lit(0) if nanos is None else column(nanos),
    }
    return (
        with_policy(df, rules)
        .withColumns(base_columns)
        .withColumn("schedule", _schedule_from_base())
    )


@cache
def _schedule_from_base() -> Column:
    return schedule.build_schedule(F.col("_base"), F.col("_nanos"))


@cache
def _sample_deadline_from_base(seed: int, id_column: str, state_column: str) -> Column:
    return schedule.pick_deadline(
        F.col("schedule"), *_draws(seed, id_column, state_column, "_base")
    )


def _draws(seed: int, *columns: ColumnOrName) -> tuple[Column, Column]:
    hour_draw = F.xxhash64(F.lit(seed), *columns)
    return hour_draw, F.xxhash64(hour_draw)
