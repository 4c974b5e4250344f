"""Test that streams neither lose nor duplicate data on restarts, crashes or late messages."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from casewatch.operators.reminders import CASE_REMINDER
from casewatch.plans.cases import catch_up_and_remind
from casewatch.sources.events import read_events
from casewatch.streaming import messages
from casewatch.streaming.backfill import backfill, assign_batches
from tests.support import builders as b
from tests.support.crashes import crash
from tests.support.inbox import Inbox

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
NOON = b.MONDAY + 12 * HOUR
TICK_MESSAGE = {"@event_name": "tick"}


@pytest.fixture
def log(spark, tmp_path):
    return Inbox(spark, tmp_path)


def test_assign_batches_bounds_batch_size_with_skewed_sort_key(spark):
    batched_df = assign_batches(
        spark.range(1000).selectExpr("id * id * id AS seq"), "seq", batch_rows=100
    )
    batch_ids = [row.batch for row in batched_df.orderBy("seq").collect()]
    assert (
        batch_ids == sorted(batch_ids)
        and max(map(batch_ids.count, set(batch_ids))) <= 102
    )


@pytest.mark.parametrize(("n_batches", "n_starts"), [(0, 1), (1, 1), (11, 2)])
def test_backfill_aligns_batches_across_tables_and_restarts_at_most_once(
    spark, n_batches, n_starts
):
    queries, collected_batches = [], []

    def start_query(numbers_df, words_df, settings):
        union_writer = (
            numbers_df.selectExpr("string(number)").union(words_df).writeStream
        )
        collecting_writer = union_writer.foreachBatch(
            lambda batch_df, _: collected_batches.append(sorted(batch_df.collect()))
        )
        queries.append(settings.start(collecting_writer))
        return queries[-1]

    numbers_df = spark.range(n_batches).selectExpr("id AS batch", "id AS number")
    backfill(
        start_query,
        numbers_df,
        numbers_df.selectExpr("batch", "'word ' || number AS word"),
    )
    assert collected_batches == [[(str(n),), (f"word {n}",)] for n in range(n_batches)]
    assert [query.isActive for query in queries] == [False] * n_starts
    assert all(
        len(progress.sources) == 1
        for query in queries
        for progress in query.recentProgress
    )


def test_backfill_stops_at_first_failed_batch(spark):
    def fail_batch(batch_df, batch_id):
        raise ValueError(f"refused batch {batch_id}")

    def start_query(stream_df, settings):
        return settings.start(stream_df.writeStream.foreachBatch(fail_batch))

    with pytest.raises(StreamingQueryException, match="refused batch 0"):
        backfill(start_query, spark.range(3).selectExpr("id", "id AS batch"))
