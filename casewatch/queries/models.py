"""Queries that train each model on earlier data, save it, and apply it to later data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.states import is_start
from casewatch.models import (
    case_activity,
    case_discards,
    employer_segments,
    move_surprise,
    policy_tuning,
    reminder_answers,
    stay_lengths,
)
from casewatch.operators import history
from casewatch.operators.deadlines import with_policy
from casewatch.queries.dataset import FEED_END, FEED_START, Dataset
from casewatch.schemas import REMINDER_TRIALS, SENT_REMINDERS
from casewatch.sources.scratch import materialize, new_temp_path
from casewatch.sources.tables import write_table

LAST_WEEK_START = FEED_END - timedelta(weeks=1)
LAST_TWO_WEEKS_START = FEED_END - timedelta(weeks=2)
LAST_THREE_WEEKS_START = FEED_END - timedelta(weeks=3)
TUNING_PERIODS = policy_tuning.TuningPeriods(LAST_TWO_WEEKS_START, FEED_END)


def predict_reminder_answer(
    spark: SparkSession, data_dir: str, split: datetime = LAST_TWO_WEEKS_START
) -> DataFrame:
    """Return the label and predicted answer probability for reminders sent from ``split`` on."""
    data = Dataset(spark, data_dir)
    model_path = new_temp_path(spark, "answer-model")
    labelled_df = materialize(
        reminder_answers.label_reminders(data.table(SENT_REMINDERS), data.changes())
    )
    reminder_answers.train(labelled_df, split, model_path)
    test_df = labelled_df.filter(F.col("sent_at") >= clock.at(split))
    return reminder_answers.score(test_df, model_path).select(
        "reminder_id", "answered", "probability"
    )


def predict_stay_length(
    spark: SparkSession, data_dir: str, split: datetime = LAST_TWO_WEEKS_START
) -> DataFrame:
    """Return actual and predicted dwell times for closed intervals starting from ``split`` on."""
    model_path = new_temp_path(spark, "stay-model")
    closed_intervals_df = materialize(
        Dataset(spark, data_dir).stays().filter("left_at IS NOT NULL")
    )
    stay_lengths.train(
        closed_intervals_df.filter(F.col("left_at") < clock.at(split)), model_path
    )
    test_df = closed_intervals_df.filter(F.col("changed_at") >= clock.at(split))
    return stay_lengths.score(test_df, model_path).selectExpr(
        "seq",
        "case_id",
        "state",
        f"length_micros / {clock.SECOND} AS actual_seconds",
        "predicted_seconds",
    )


def predict_case_discard(
    spark: SparkSession, data_dir: str, split: datetime = LAST_THREE_WEEKS_START
) -> DataFrame:
    """Return the label and predicted discard risk for cases started from ``split`` on."""
    model_path = new_temp_path(spark, "discard-model")
    new_cases_df = materialize(
        Dataset(spark, data_dir).lives().filter(is_start("first_state"))
    )
    is_train = F.col("first_at") < clock.at(split)
    case_discards.train(new_cases_df.filter(is_train), model_path)
    scored_df = case_discards.score(new_cases_df.filter(~is_train), model_path)
    return scored_df.selectExpr(
        "case_id", "first_state AS start_state", "discarded", "risk"
    )


def forecast_case_activity(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FEED_START,
    split: datetime = LAST_WEEK_START,
) -> DataFrame:
    """Return actual and forecast hourly counts of changed cases for the week from ``split``."""
    changes_df = Dataset(spark, data_dir).changes()
    activity_df = materialize(
        case_activity.compute_hourly_activity(
            changes_df, start, split + timedelta(weeks=1)
        )
    )
    is_train = F.col("hour_start") < clock.at(split)
    weekly_profile = case_activity.fit_weekly_profile(activity_df.filter(is_train))
    return case_activity.forecast(activity_df.filter(~is_train), weekly_profile)


def segment_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employers into four segments by outcome, to find where cases stall or drop out."""
    outcomes_df = materialize(
        employer_segments.compute_employer_outcomes(Dataset(spark, data_dir).lives())
    )
    centroids_df = write_table(
        employer_segments.fit_segment_centroids(outcomes_df),
        new_temp_path(spark, "segment-centres"),
    )
    return employer_segments.assign_segments(outcomes_df, centroids_df)


def unusual_case_paths(
    spark: SparkSession, data_dir: str, split: datetime = LAST_TWO_WEEKS_START
) -> DataFrame:
    """Score how anomalous each case's transitions from ``split`` on are, given all earlier ones."""
    model_path = new_temp_path(spark, "move-counts")
    transitions_df = materialize(history.moves(Dataset(spark, data_dir).changes()))
    is_train = F.col("moved_at") < clock.at(split)
    move_surprise.train(transitions_df.filter(is_train), model_path)
    return move_surprise.score(transitions_df.filter(~is_train), model_path)


def tune_reminder_policies(
    spark: SparkSession,
    data_dir: str,
    periods: policy_tuning.TuningPeriods = TUNING_PERIODS,
) -> DataFrame:
    """Propose a delay and backoff for each state, and evaluate them on later state intervals."""
    data = Dataset(spark, data_dir)
    proposals_df = policy_tuning.tune_policies(data.table(REMINDER_TRIALS), periods)
    with_volumes_df = policy_tuning.with_live_volumes(
        proposals_df, data.entries(), data.table(SENT_REMINDERS)
    )
    return with_policy(with_volumes_df, data.case_rules()).select(
        "state", "policy", "live_stays", "live_reminders", *proposals_df.columns[1:]
    )
