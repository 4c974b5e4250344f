"""Incremental load that commits one version of the case table per week of the log."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.wire import ALL_KINDS
from casewatch.operators.deadlines import Rules
from casewatch.plans.cases import merge_batch
from casewatch.plans.intake import CASE_READERS, take_in_for_cases
from casewatch.plans.positions import LOG_PARTITION, ConsumerOffsets
from casewatch.schemas import CASES
from casewatch.sources.locations import Locations
from casewatch.sources.tables import create_local_table

_LAST_WEEK_KEY = "last week merged"
_REPORT_DDL = (
    "week date, last_seq bigint, messages bigint,"
    " added bigint, changed bigint, removed bigint, case_count bigint"
)


def merge_log_by_week(site: Locations, log: DataFrame, rules: Rules) -> DataFrame:
    """Commit a version for each week after the committed position and return per-week metrics.

    A week's upper bound is the highest seq that had arrived by the end of that week.
    """
    store = site.store
    position = site.store.recover().position
    consumer_offsets = ConsumerOffsets.on(log, position)
    if consumer_offsets.source != "log":
        raise ValueError(
            "one position would skip a lagging partition; merge the topic by offsets"
        )
    committed_seq = consumer_offsets.offsets(CASE_READERS, ALL_KINDS).get(LOG_PARTITION)
    report_rows = []
    case_count = store.read(CASES.schedule).count()
    for week, last_seq in _get_pending_weeks(
        log, committed_seq, position.get(_LAST_WEEK_KEY)
    ).items():
        with store.transaction() as txn:
            batch = take_in_for_cases(txn, site, log, until={LOG_PARTITION: last_seq})
            outcomes = merge_batch(txn, batch, rules).select("outcome")
            txn.position[_LAST_WEEK_KEY] = week.isoformat()
        metric_rows = outcomes.union(batch.log.select(F.lit("message")))
        counts = Counter(dict(metric_rows.groupBy("outcome").count().collect()))
        message_count = counts.pop("message", 0)
        added = counts["added"]
        removed = case_count + added - counts.total()
        case_count = counts.total()
        report_rows.append(
            (
                week,
                last_seq,
                message_count,
                added,
                counts["changed"],
                removed,
                case_count,
            )
        )
    return create_local_table(store.spark, report_rows, _REPORT_DDL)


def _get_pending_weeks(
    log: DataFrame, committed_seq: int | None, committed_week: str | None
) -> dict[date, int]:
    """Return the last seq of each pending week. Late messages reopen the last merged week."""
    week = clock.truncate_to_week(clock.to_wall_clock("arrived_at"))
    if committed_week is None or committed_seq is None:
        pending = (
            log if committed_seq is None else log.filter(F.col("seq") > committed_seq)
        )
    else:
        week_start = datetime.fromisoformat(committed_week)
        is_later_week = F.col("arrived_at") >= clock.to_instant(
            week_start + timedelta(weeks=1)
        )
        pending = log.filter((F.col("seq") > committed_seq) | is_later_week)
        week = F.greatest(week, F.lit(week_start.date()))
    weekly_max = pending.groupBy(week).agg(
        F.greatest(F.max("seq"), F.lit(committed_seq))
    )
    max_seq_by_week = dict(sorted(weekly_max.collect()))
    return dict(
        zip(max_seq_by_week, accumulate(max_seq_by_week.values(), max), strict=True)
    )
