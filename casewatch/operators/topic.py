"""Total ordering of the records in a multi-partition topic.

Offsets are not comparable across partitions. A record is *available* at the maximum arrival time up
to its offset in its partition. Records are applied by that time, then partition, then offset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.operators.ordered import prepare_ordered_rows, max_before, sum_before
from casewatch.schemas import TOPIC_RECORDS
from casewatch.sources.scratch import materialize


def is_topic(messages: DataFrame) -> bool:
    return "topic_offset" in messages.columns


def get_partition_offset_exprs(messages: DataFrame) -> tuple[str, str]:
    """Return SQL expressions for a message's partition and offset (NULL and ``seq`` for a log)."""
    return TOPIC_RECORDS.key if is_topic(messages) else ("NULL", "seq")


def beyond(offsets: Mapping[int, int]) -> Column:
    """Return a predicate for records past their partition's offset or in an unlisted partition.

    The predicate can be pushed down to a Parquet scan.
    """
    conditions = (
        f"(topic_partition <> {p} OR topic_offset > {offset})"
        for p, offset in offsets.items()
    )
    return F.expr(" AND ".join(conditions) or "true")


def assign_topic_seq(records: DataFrame) -> DataFrame:
    """Materialize each record's key, arrival time and ``seq``, its position in the total order."""
    key_columns = list(TOPIC_RECORDS.key)
    arrivals = records.groupBy(*key_columns).agg(
        F.expr("max(arrived_at) AS arrived_at")
    )
    availability = (
        prepare_ordered_rows(arrivals, ["topic_partition"], ["topic_offset"])
        .scan(held_until=max_before("arrived_at"))
        .rows.selectExpr(
            *key_columns,
            "arrived_at",
            "greatest(arrived_at, held_until) AS available_at",
        )
    )
    numbered = prepare_ordered_rows(
        availability, [], ["available_at", *key_columns]
    ).scan(seq=sum_before(F.lit(1)))
    return materialize(numbered.rows.select(*key_columns, "arrived_at", "seq"))
