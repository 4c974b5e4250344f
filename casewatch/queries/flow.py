"""Queries on case history: state transitions, dwell times, loops and outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from casewatch.operators.history import moves
from casewatch.queries.dataset import FEED_END, FEED_START, Dataset
from casewatch.reports import flow
from casewatch.sources.scratch import new_temp_path
from casewatch.sources.tables import write_table


def case_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table, with entry and exit times for every state of every case."""
    intervals_df = Dataset(spark, data_dir).stays()
    history_df = intervals_df.selectExpr(
        "case_id",
        "step",
        "seq",
        "state",
        "changed_at AS entered_at",
        "left_at",
        "next_state",
    )
    return write_table(history_df, new_temp_path(spark, "case-history"))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition frequency for each pair of states."""
    return flow.state_transitions(moves(Dataset(spark, data_dir).changes()))


def state_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwell times for each state, along with its reminder policy."""
    data = Dataset(spark, data_dir)
    return flow.state_dwell_times(data.stays(), data.case_rules())


def state_survival(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FEED_START,
    end: datetime = FEED_END,
    horizons_hours: Sequence[int] = (1, 12, 36, 72, 168),
) -> DataFrame:
    """Estimate the probability that a case is still in a state after typical reminder delays.

    Open (right-censored) state intervals are included.
    """
    return flow.state_survival(
        Dataset(spark, data_dir).stays(), start, end, horizons_hours
    )


def open_hours_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long cases waited for the payment system during its business hours."""
    data = Dataset(spark, data_dir)
    return flow.business_hours_wait_times(data.stays(), data.case_rules())


def looping_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that flood the topic by entering one state at least four times within an hour."""
    return flow.looping_cases(Dataset(spark, data_dir).entries())


def case_cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcomes for each weekly cohort of new cases."""
    return flow.case_cohort_outcomes(Dataset(spark, data_dir).lives())


def common_case_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state sequences that cases follow and the frequency of each."""
    return flow.common_case_paths(Dataset(spark, data_dir).changes())


def routes_to_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's distance to a terminal state, and identify those that cannot reach one."""
    return flow.routes_to_terminal(Dataset(spark, data_dir).stays())


def state_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outcome probabilities for each non-terminal state from historical transitions."""
    return flow.state_outcome_probabilities(Dataset(spark, data_dir).stays())
