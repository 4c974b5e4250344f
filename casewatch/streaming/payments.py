"""Streaming counts of payments by type and current status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewatch.operators.latest import get_latest_per_key
from casewatch.operators.payments import split_valid_changes
from casewatch.schemas import PAYMENT_CHANGES, PAYMENTS, Table
from casewatch.sources.locations import Locations
from casewatch.sources.scratch import materialize_with_metric
from casewatch.sources.store import Transaction
from casewatch.streaming.keepers.cases import LatestRecordProcessor
from casewatch.streaming.keyed import KeyedTable, build_stateful_operator
from casewatch.streaming.runner import StreamSettings, start_committing

_TRACKED_COLUMNS = (
    "payment_id",
    "payment_type",
    "status",
    "changed_at",
    "changed_nanos",
)
PAYMENT_STATUSES = Table(
    "payment_statuses",
    {name: PAYMENTS.columns[name] for name in _TRACKED_COLUMNS},
    key=("payment_id",),
)
_GROUP_COLUMNS = ("payment_type", "status")
PAYMENT_BACKLOG = Table(
    "payment_backlog",
    {
        "payment_type": "string",
        "status": "string",
        "payment_count": "bigint",
        "oldest_changed_at": "timestamp_ntz",
    },
)


def start_payment_backlog(
    site: Locations, changes: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Maintain ``PAYMENT_BACKLOG``, starting from the store's ``PAYMENT_STATUSES``.

    Initial counts are written before the stream starts, and each batch updates them incrementally.
    If a group's oldest payment is removed, the backlog is recomputed from a full status scan.
    """
    if not site.store.recover().holds(PAYMENT_BACKLOG):
        with site.store.transaction() as txn:
            _recompute_backlog(txn)
    statuses = KeyedTable(
        site.store,
        build_stateful_operator(LatestRecordProcessor(), PAYMENT_STATUSES, sign="int"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid, invalid = split_valid_changes(batch_df)
        txn.publish(site.rejected(PAYMENT_CHANGES), invalid)
        latest = get_latest_per_key(
            valid.select(*_TRACKED_COLUMNS, "change_id"), "payment_id", "change_id"
        )
        upserts = latest.selectExpr("payment_id", "newest.*", "'upsert' AS action")
        deltas = statuses.apply(txn, upserts)
        backlog, n_stale_groups = materialize_with_metric(
            _apply_backlog_deltas(txn.read(PAYMENT_BACKLOG), deltas),
            "count_if(oldest_left <= oldest_changed_at)",
        )
        if n_stale_groups:
            _recompute_backlog(txn)
        else:
            txn.write(PAYMENT_BACKLOG, backlog)

    return start_committing(
        changes, site.store, process_batch, settings, keyed=[statuses]
    )


def _apply_backlog_deltas(backlog: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply signed deltas to each group. ``oldest_left`` is its earliest removed ``changed_at``."""
    net_deltas = (
        deltas.groupBy(*_GROUP_COLUMNS, "changed_at")
        .agg(F.expr("sum(sign) AS n"))
        .filter("n <> 0")
    )
    return (
        net_deltas.union(
            backlog.select(*_GROUP_COLUMNS, "oldest_changed_at", "payment_count")
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.expr("sum(n) AS payment_count"),
            F.expr("min(changed_at) AS oldest_changed_at"),
            F.expr("min(changed_at) FILTER (WHERE n < 0) AS oldest_left"),
        )
        .filter("payment_count > 0")
    )


def _recompute_backlog(txn: Transaction) -> None:
    aggregates = F.expr("count(*) AS payment_count"), F.expr(
        "min(changed_at) AS oldest_changed_at"
    )
    txn.write(
        PAYMENT_BACKLOG,
        txn.read(PAYMENT_STATUSES).groupBy(*_GROUP_COLUMNS).agg(*aggregates),
    )
