"""Predict which reminders will lead to a case change, so ineffective ones can be suppressed."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.models import classifier
from casewatch.operators.skew import lookup
from casewatch.operators.timeline import ANSWER_WINDOW, with_answers
from casewatch.sources.scratch import materialize

_ATTEMPT_BAND = "floor(2 * log2(greatest(reminder_number, 1)))"
_CATEGORICAL_FEATURES = {
    "reminded_state": "state",
    "attempt_band": _ATTEMPT_BAND,
    "state_and_attempt": f"concat(state, ':', {_ATTEMPT_BAND})",
    "age_band": "floor(log2(greatest(age_hours, 0) + 1))",
    "part_of_week": "concat(weekday(sent_at) < 5, ':', hour(sent_at) div 3)",
    "activity_band": "floor(log2(recent_changes + 1))",
}
_RECENT_DAYS = 3
# Cases with this many recent changes keep changing regardless of reminders, so they get separate
# weights.
_LOOPING_CHANGE_THRESHOLD = 24


def label_reminders(reminders: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each distinct reminder with whether it was ``answered``.

    ``recent_changes`` counts the case's changes that arrived in the ``_RECENT_DAYS`` days before
    the send date.
    """
    changes = materialize(changes.drop("person_id", "employer_id"))
    matched = with_answers(reminders.drop("person_id", "employer_id"), changes)
    activity = (
        changes.groupBy("case_id", clock.to_local_date("arrived_at").alias("day"))
        .count()
        .withColumn("day", F.expr(f"explode(sequence(day + 1, day + {_RECENT_DAYS}))"))
        .groupBy("case_id", "day")
        .agg(F.expr("sum(count) AS recent_changes"))
    )
    return (
        lookup(
            matched.withColumn("day", F.to_date("sent_at")),
            activity,
            ["case_id", "day"],
        )
        .withColumn("answered", F.isnotnull("answer"))
        .fillna(0, "recent_changes")
        .drop("answer", "day")
    )


def train(labelled: DataFrame, now: datetime, model_path: str) -> None:
    """Train on the reminders whose answer window closed before ``now``, and save the model."""
    training_df = labelled.filter(F.col("sent_at") < clock.at(now - ANSWER_WINDOW))
    model = classifier.train(
        _add_features(training_df),
        list(_CATEGORICAL_FEATURES),
        "answered",
        1 << 14,
        prior_weight=2.0,
    )
    model.save(model_path)


def score(reminders: DataFrame, model_path: str) -> DataFrame:
    """Add the ``probability`` of an answer, using only features available at send time."""
    model = LogisticRegressionModel.load(model_path)
    scored = classifier.score(
        model, _add_features(reminders), list(_CATEGORICAL_FEATURES)
    )
    return scored.select(*reminders.columns, "probability")


def _add_features(reminders: DataFrame) -> DataFrame:
    age_hours = clock.micros_between("changed_at", "sent_at") / clock.HOUR
    is_looping = f"recent_changes >= {_LOOPING_CHANGE_THRESHOLD}"
    return reminders.withColumn("age_hours", age_hours).withColumns(
        {
            name: F.expr(f"concat({is_looping}, ':', {expr})")
            for name, expr in _CATEGORICAL_FEATURES.items()
        }
    )
