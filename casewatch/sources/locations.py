"""Storage locations for a deployment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from casewatch.schemas import Table
from casewatch.sources.feeds import Feed, outbox_feed, quarantine_feed
from casewatch.sources.store import TableStore


@dataclass(frozen=True)
class Locations:
    """Locations of the table store, the outbox and the quarantine.

    Rejected messages contain unredacted personal data, so the quarantine has a separate path that
    can be given its own access controls.
    """

    store: TableStore
    outbox: str
    quarantine: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Locations:
        return cls(
            TableStore(spark, f"{root}/tables"), f"{root}/outbox", f"{root}/quarantine"
        )

    def messages(self, event_name: str) -> Feed:
        return outbox_feed(self.outbox, event_name)

    def rejected(self, source_table: Table) -> Feed:
        return quarantine_feed(self.quarantine, source_table)
