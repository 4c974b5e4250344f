"""Tune per-state delays and backoff to send fewer reminders without increasing wait times.

The input is a randomized trial in which each stay was assigned a schedule: a percentage of its
policy's delay, opening hours included, and a percentage by which each subsequent delay grows.
Differences between the schedules of a state are therefore causal, and no assumption is needed
about when a case became ready.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.sources.scratch import materialize

_SCHEDULE_COLUMNS = ("delay_percent", "backoff_percent")
_BASELINE_PERCENT = 100


@dataclass(frozen=True)
class TuningPeriods:
    """Time boundaries of the training/holdout split.

    Stays that began before ``holdout_from`` are training data. Open stays are censored at ``end``.
    """

    holdout_from: datetime
    end: datetime


def compute_schedule_outcomes(trials: DataFrame, periods: TuningPeriods) -> DataFrame:
    """Aggregate ``training`` and ``holdout`` stay counts and mean costs per state and schedule.

    Each valid stay counts once, regardless of how it ended. Wait times are in hours.
    """
    wait_micros = clock.micros_between(
        "entered_at", F.coalesce("ended_at", clock.at(periods.end))
    )
    stays = (
        trials.dropna(subset=[name for name in trials.columns if name != "ended_at"])
        .filter("ended_at IS NULL OR ended_at >= entered_at")
        .select(
            "trial_id",
            "state",
            *_SCHEDULE_COLUMNS,
            (F.col("entered_at") < clock.at(periods.holdout_from)).alias("trains"),
            F.size("sent_at").alias("reminders"),
            (wait_micros / clock.HOUR).alias("wait"),
        )
        .distinct()
    )

    def build_stats_sql(condition: str) -> str:
        filter_sql = f"FILTER (WHERE {condition})"
        return f"""struct(count(*) {filter_sql} AS stays, avg(reminders) {filter_sql} AS reminders,
                          avg(wait) {filter_sql} AS wait, var_samp(wait) {filter_sql} AS wait_variance)"""

    return stays.groupBy("state", *_SCHEDULE_COLUMNS).agg(
        F.expr(build_stats_sql("trains")).alias("training"),
        F.expr(build_stats_sql("NOT trains")).alias("holdout"),
    )


def tune_policies(
    trials: DataFrame,
    periods: TuningPeriods,
    min_stays: int = 30,
    wait_margin: float = 0.1,
) -> DataFrame:
    """Propose a schedule for each state and report holdout metrics for it and the baseline.

    A candidate and the baseline each need ``min_stays`` training stays. The candidate must send
    fewer reminders and pass a non-inferiority test: its mean wait plus two standard errors may
    exceed the baseline's by at most the fraction ``wait_margin``. The eligible candidate with the
    fewest reminders is selected; if there is none, the baseline (100, 100) is kept. The holdout
    set is not used for selection.
    """
    outcomes = materialize(compute_schedule_outcomes(trials, periods))
    is_baseline = " AND ".join(
        f"{name} = {_BASELINE_PERCENT}" for name in _SCHEDULE_COLUMNS
    )
    baselines = outcomes.groupBy("state").agg(
        F.expr("sum(holdout.stays) AS held_out"),
        F.expr(
            f"max(struct(training, holdout)) FILTER (WHERE {is_baseline}) AS present"
        ),
    )
    std_error = """sqrt(try_divide(training.wait_variance, training.stays)
                    + try_divide(present.training.wait_variance, present.training.stays))"""
    is_eligible = f"""
        least(training.stays, present.training.stays) >= {min_stays}
        AND training.reminders < present.training.reminders
        AND training.wait + 2 * {std_error} <= {1 + wait_margin}D * present.training.wait
    """
    candidate = f"struct(training.reminders, {', '.join(_SCHEDULE_COLUMNS)}, holdout)"
    return (
        outcomes.join(baselines, "state")
        .groupBy("state", "held_out", "present")
        .agg(F.expr(f"min({candidate}) FILTER (WHERE {is_eligible}) AS best"))
        .withColumn("proposed", F.coalesce("best.holdout", "present.holdout"))
        .selectExpr(
            "state",
            *(
                f"coalesce(best.{name}, {_BASELINE_PERCENT}) AS {name}"
                for name in _SCHEDULE_COLUMNS
            ),
            "held_out",
            *(
                f"present.holdout.{cost} AS present_{cost}"
                for cost in ("reminders", "wait")
            ),
            *(f"proposed.{cost} AS proposed_{cost}" for cost in ("reminders", "wait")),
        )
    )


def with_live_volumes(
    proposals: DataFrame, entries: DataFrame, reminders: DataFrame
) -> DataFrame:
    """Add each state's ``live_stays`` and ``live_reminders`` to indicate a proposal's impact."""
    stay_counts = entries.groupBy("state").agg(F.expr("count(*) AS live_stays"))
    reminder_counts = reminders.groupBy("state").agg(
        F.expr("count(DISTINCT reminder_id) AS live_reminders")
    )
    return (
        proposals.join(stay_counts, "state", "left")
        .join(reminder_counts, "state", "left")
        .fillna(0, ["live_stays", "live_reminders"])
    )
