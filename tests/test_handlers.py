"""Tests for per-message behaviour of the service with all handlers combined."""

from datetime import UTC, datetime

from casewatch.functions import clock
from casewatch.sources.tables import create_local_table
from casewatch.streaming.handlers import CombinedBatchHandler


def test_wall_clock_micros_handle_both_dst_transitions(spark):
    dst_transitions = datetime(2024, 3, 31, 1, tzinfo=UTC), datetime(
        2024, 10, 27, 1, tzinfo=UTC
    )
    instants = [
        (int(transition.timestamp()) * clock.SECOND + offset,)
        for transition in dst_transitions
        for offset in (-clock.HOUR, -1, 0, clock.HOUR)
    ]
    micros_df = create_local_table(spark, instants, "micros bigint")
    instants_df = micros_df.selectExpr("micros", "timestamp_micros(micros) AS instant")
    for micros, wall_clock_micros in instants_df.select(
        "micros", clock.to_wall_clock_micros("instant")
    ).collect():
        assert wall_clock_micros == clock.length(
            clock.unix_micros_to_wall_clock(micros) - clock.EPOCH
        )
