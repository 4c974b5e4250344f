"""Tests that the models outperform simple baselines on held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from casewatch.models import (
    case_discards,
    employer_segments,
    policy_tuning,
    reminder_answers,
    stay_lengths,
)
from casewatch.operators import messages
from casewatch.queries import sql
from casewatch.schemas import MESSAGE_LOG, REMINDER_TRIALS, SENT_REMINDERS
from casewatch.sources.tables import create_local_table
from tests.support import builders as b
from tests.support.results import select_columns


def parametrize_query(query, tables="sf0.1"):
    return pytest.mark.parametrize(("query", "tables"), [(query, tables)])


def area_under_roc(labels, scores):
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_discard_model_learns_per_employer_risk_at_high_cardinality(spark, tmp_path):
    def make_cases(start, end):
        return spark.range(start, end).selectExpr(
            "'START' AS first_state",
            "string(id % 200000) AS employer_id",
            "pmod(xxhash64(id), 10) < if(id % 4 = 0, 9, 1) AS discarded",
        )

    case_discards.train(make_cases(0, 600_000), str(tmp_path))
    holdout_df = make_cases(600_000, 604_000)
    predictions = case_discards.score(holdout_df, str(tmp_path)).toPandas()
    assert area_under_roc(predictions.discarded, predictions.risk) > 0.82
    unseen_employers_df = holdout_df.selectExpr(
        "first_state", "'new ' || employer_id AS employer_id"
    )
    assert (
        case_discards.score(unseen_employers_df, str(tmp_path))
        .select("risk")
        .distinct()
        .count()
        == 1
    )


def test_segments_do_not_depend_on_partitioning(spark):
    share_exprs = (
        f"pmod(xxhash64(id, {n}), 9) / 8 AS {name}"
        for n, name in enumerate(employer_segments.SHARE_COLUMNS)
    )
    outcomes_df = spark.range(300).selectExpr(*share_exprs)
    centroids = [
        employer_segments.fit_segment_centroids(
            outcomes_df.repartition(n), restarts=1
        ).collect()
        for n in (1, 7)
    ]
    assert centroids[0] == centroids[1]


def test_recent_changes_counts_only_events_before_reminder(spark):
    day = timedelta(days=1)
    rows = [
        row
        for n in range(7)
        for row in b.log_rows([b.change()] * 2**n, 2**n, b.MONDAY + n * day)
    ]
    changes_df = messages.project_state_changes(b.make_df(spark, MESSAGE_LOG, rows))
    sent_reminders = [
        {**b.stored_case(case_id), "reminder_id": 1, "sent_at": b.MONDAY + 5.5 * day}
        for case_id in "cd"
    ]
    labelled_df = reminder_answers.label_reminders(
        b.make_df(spark, SENT_REMINDERS, sent_reminders), changes_df
    )
    assert dict(labelled_df.select("case_id", "recent_changes").collect()) == {
        "c": 4 + 8 + 16,
        "d": 0,
    }


def test_unseen_states_fall_back_to_global_median(spark, tmp_path):
    schema = "state string, step bigint, length_micros bigint"
    model_path = str(tmp_path / "model")
    stay_lengths.train(
        create_local_table(
            spark, [("a", 1, 10**6), ("b", 1, 5 * 10**6), ("b", 2, 9 * 10**6)], schema
        ),
        model_path,
    )
    predictions_df = stay_lengths.score(
        create_local_table(spark, [("a", 9, 0), ("unseen", 1, 0)], schema), model_path
    )
    assert {row.state: row.predicted_seconds for row in predictions_df.collect()} == {
        "a": 1,
        "unseen": 5,
    }


def test_policy_tuning_requires_evidence_of_acceptable_wait_and_ignores_holdout(spark):
    hour = timedelta(hours=1)
    period_starts = [datetime(2024, month, 1) for month in (1, 2, 4)]
    # Wait times in hours under the slower schedule, as (training, holdout). The baseline is always 20.
    waits_by_state = {
        "safe": ([20, 22] * 15, [200]),
        "unproven": ([1, 35] * 15, [10]),
        "slower": ([23] * 30, [10]),
        "rare": ([10] * 29, [10]),
    }
    rows = [
        (
            state,
            start,
            delay,
            100,
            [start + hour] * (400 // delay),
            start + wait_hours * hour,
            False,
        )
        for state, waits_by_period in waits_by_state.items()
        for start, period_waits in zip(period_starts, waits_by_period, strict=False)
        for delay, waits in ((100, [20] * 30), (400, period_waits))
        for wait_hours in waits
    ]
    rows.append(("never present", period_starts[1], 400, 100, [], None, False))
    trials_df = create_local_table(
        spark, [(n, *row) for n, row in enumerate(rows)] * 2, REMINDER_TRIALS.ddl
    )
    proposals = policy_tuning.tune_policies(
        trials_df, policy_tuning.TuningPeriods(*period_starts[1:])
    ).collect()
    assert {
        p.state: (p.delay_percent, p.held_out, p.proposed_wait) for p in proposals
    } == {
        "safe": (400, 31, 200),
        **dict.fromkeys(["unproven", "slower", "rare"], (100, 31, 20)),
        "never present": (100, 1, None),
    }
