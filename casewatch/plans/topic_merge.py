"""Scheduled incremental load from a topic, with each partition resuming from its own offset."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.wire import ALL_KINDS
from casewatch.operators.deadlines import Rules
from casewatch.operators.topic import beyond
from casewatch.plans.cases import merge_batch
from casewatch.plans.intake import CASE_READERS, take_in_for_cases
from casewatch.plans.positions import ConsumerOffsets
from casewatch.schemas import TOPIC_RECORDS
from casewatch.sources.locations import Locations
from casewatch.sources.store import Transaction
from casewatch.sources.tables import create_local_table

_METRIC_COLUMNS = ("records", "quarantined", "cases_set")
_REPORT_DDL = "week date, topic_partition int, committed_offset bigint, " + ", ".join(
    f"{name} bigint" for name in _METRIC_COLUMNS
)


def merge_topic_by_week(site: Locations, records: DataFrame, rules: Rules) -> DataFrame:
    """Merge unread records in one batch per week in which they became available; return a report.

    Each batch commits the table, the quarantined records and all offsets atomically. The report has
    one row per batch and partition read so far, with counts of the records consumed and of the
    cases originating from that partition.
    """
    consumer_offsets = ConsumerOffsets.on(records, site.store.recover().position)
    unread = records.filter(consumer_offsets.may_be_unread(CASE_READERS, ALL_KINDS))
    report_rows = []
    for week, end_offsets in _get_end_offsets_by_week(unread).items():
        with site.store.transaction() as txn:
            counts = _merge_unread_records(
                txn, site, records.filter(~beyond(end_offsets)), rules
            )
        offsets = ConsumerOffsets.on(records, txn.position).offsets(
            CASE_READERS, ALL_KINDS
        )
        for partition, offset in sorted(offsets.items()):
            report_rows.append(
                (
                    week,
                    partition,
                    offset,
                    *(counts[partition, metric] for metric in _METRIC_COLUMNS),
                )
            )
    return create_local_table(records.sparkSession, report_rows, _REPORT_DDL)


def _get_end_offsets_by_week(records: DataFrame) -> dict[date, dict[int, int]]:
    """Return each partition's last available offset for every week in which it gains records.

    A record is available only once all lower offsets have arrived, so a week ends just before the
    first offset of any later week.
    """
    week = clock.truncate_to_week(clock.to_wall_clock("arrived_at"))
    offset_bounds = F.min("topic_offset"), F.max("topic_offset")
    offset_ranges = sorted(
        records.groupBy(week, "topic_partition").agg(*offset_bounds).collect(),
        reverse=True,
    )
    upper_bounds = {
        partition: max_offset
        for _, partition, _, max_offset in sorted(offset_ranges, key=lambda row: row[3])
    }
    end_offsets = defaultdict(dict)
    for week_start, partition, min_offset, _ in offset_ranges:
        if min_offset <= upper_bounds[partition]:
            end_offsets[week_start][partition], upper_bounds[partition] = (
                upper_bounds[partition],
                min_offset - 1,
            )
    return dict(sorted(end_offsets.items()))


def _merge_unread_records(
    txn: Transaction, site: Locations, records: DataFrame, rules: Rules
) -> dict:
    """Merge the unread records and return the report counts keyed by ``(partition, metric)``."""
    batch = take_in_for_cases(txn, site, records)
    written = merge_batch(txn, batch, rules)
    consumed, rejected = (
        df.select(*TOPIC_RECORDS.key) for df in (batch.log, batch.rejected)
    )
    metric_rows = (
        consumed.distinct()
        .selectExpr("topic_partition", "'records' AS name")
        .union(rejected.distinct().selectExpr("topic_partition", "'quarantined'"))
        .union(written.selectExpr("origin.topic_partition", "'cases_set'"))
    )
    counts = metric_rows.groupBy("topic_partition", "name").count().collect()
    return defaultdict(
        int, {(partition, metric): count for partition, metric, count in counts}
    )
