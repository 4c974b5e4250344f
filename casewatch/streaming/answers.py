"""Match the stream of sent reminders with the stream of state changes.

A stream-stream join needs a watermark, which would drop late answers, and it pairs all rows of a
case. Instead, both streams are persisted, and each micro-batch rematches the reminders it can
affect. An answer can only be superseded by an earlier one, so the table is a running minimum in
keyed state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewatch.functions import clock
from casewatch.functions.columns import div
from casewatch.operators.messages import project_state_changes
from casewatch.operators.skew import lookup
from casewatch.operators.timeline import ANSWER_WINDOW, with_answers
from casewatch.schemas import CASES, SENT_REMINDERS, Table
from casewatch.sources.feeds import Feed
from casewatch.sources.scratch import materialize
from casewatch.sources.store import TableStore, Transaction
from casewatch.streaming.keyed import KeyedTable, StatefulOperator, typed
from casewatch.streaming.runner import StreamSettings, start_committing

_WINDOW_DAYS = -(-clock.length(ANSWER_WINDOW) // clock.DAY)
_REMINDER_COLUMNS = ("reminder_id", "case_id", "state", "sent_at")
_CHANGE_COLUMNS = ("case_id", "state", "changed_at", "changed_nanos")
SEEN_CHANGES = Table(
    "seen_changes",
    {"seq": "bigint", **{name: CASES.columns[name] for name in _CHANGE_COLUMNS}},
)
SEEN_REMINDERS = Table(
    "seen_reminders", {name: SENT_REMINDERS.columns[name] for name in _REMINDER_COLUMNS}
)
REMINDER_ANSWERS = Table(
    "reminder_answers",
    {
        **SEEN_REMINDERS.columns,
        "answer_seq": "bigint",
        "answer_state": "string",
        "answered_at": "timestamp_ntz",
    },
    key=("reminder_id",),
)
_ANSWER_MATCHES = REMINDER_ANSWERS.with_optional(answer_nanos="bigint")


def start_answer_matching(
    store: TableStore, reminders: DataFrame, log: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that updates ``REMINDER_ANSWERS``. Answers may arrive before their reminders."""
    changes_feed = Feed(store.root, SEEN_CHANGES)
    reminders_feed = Feed(store.root, SEEN_REMINDERS)
    state_columns = {
        name: typed(f"value.min.{name}", data_type)
        for name, data_type in _ANSWER_MATCHES.columns.items()
    }
    matches_table = KeyedTable(
        store,
        StatefulOperator(
            _ANSWER_MATCHES,
            _ANSWER_MATCHES,
            _ANSWER_MATCHES,
            _get_earliest_matches,
            state_columns,
        ),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        new_changes_df = batch_df.filter("seq IS NOT NULL").selectExpr(
            *SEEN_CHANGES.columns
        )
        new_reminders_df = batch_df.filter("reminder_id IS NOT NULL").selectExpr(
            *_REMINDER_COLUMNS
        )
        prior_reminders_df = reminders_feed.read(store.spark)
        to_rematch_df = _filter_by_window_offsets(
            prior_reminders_df, "sent_at", new_changes_df, "changed_at", periods=(-1, 0)
        )
        affected_df = materialize(new_reminders_df.unionByName(to_rematch_df))
        all_changes_df = changes_feed.read(store.spark).unionByName(new_changes_df)
        candidates_df = _filter_by_window_offsets(
            all_changes_df, "changed_at", affected_df, "sent_at", periods=(0, 1)
        )
        matched_df = with_answers(affected_df, candidates_df).selectExpr(
            *_REMINDER_COLUMNS,
            "answer.seq AS answer_seq",
            "answer.state AS answer_state",
            "answer.changed_at AS answered_at",
            "answer.changed_nanos AS answer_nanos",
        )
        txn.publish(changes_feed, new_changes_df.sortWithinPartitions("changed_at"))
        txn.publish(reminders_feed, new_reminders_df.sortWithinPartitions("sent_at"))
        matches_table.apply(txn, matched_df)

    changes_df = project_state_changes(log).selectExpr(*SEEN_CHANGES.columns)
    combined_df = reminders.selectExpr(*_REMINDER_COLUMNS).unionByName(
        changes_df, allowMissingColumns=True
    )
    return start_committing(
        combined_df, store, process_batch, settings, keyed=[matches_table]
    )


def _get_earliest_matches(matches: GroupedData) -> DataFrame:
    sort_columns = [
        "answered_at",
        "answer_nanos",
        "answer_seq",
        "answer_state",
        *_REMINDER_COLUMNS,
    ]
    earliest_match = F.min(
        F.struct(F.isnull("answer_seq").alias("is_open"), *sort_columns)
    )
    return matches.agg(earliest_match.alias("first")).select("first.*")


def _filter_by_window_offsets(
    df: DataFrame,
    time_col: str,
    other_df: DataFrame,
    other_time_col: str,
    periods: tuple[int, int],
) -> DataFrame:
    """Keep rows whose answer window is at one of the ``periods`` offsets from a same-case row in ``other_df``."""
    target_window = F.explode(
        F.array(*(_window_index(other_time_col) + offset for offset in periods))
    )
    join_keys_df = other_df.select("case_id", target_window.alias("period")).distinct()
    # Push the day filter down to the scan, so a late row rereads nearby days, not all history since.
    days = other_df.select(clock.epoch_day(other_time_col)).distinct().collect()
    day_offsets = range(
        -_WINDOW_DAYS * (min(periods) < 0), _WINDOW_DAYS * (max(periods) > 0) + 1
    )
    day_filter = clock.is_on_days(
        time_col, (day + day_offset for (day,) in days for day_offset in day_offsets)
    )
    windowed_df = df.filter(day_filter).withColumn("period", _window_index(time_col))
    return lookup(windowed_df, join_keys_df, ["case_id", "period"], "left_semi").drop(
        "period"
    )


def _window_index(time_col: str) -> Column:
    return div(
        clock.micros_between(clock.at(clock.EPOCH), time_col),
        clock.length(ANSWER_WINDOW),
    )
