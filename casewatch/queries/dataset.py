"""Access to a dataset directory (one ``<table name>.parquet`` per table) and its date range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from casewatch.functions import clock
from casewatch.operators import cases, deadlines, history, messages
from casewatch.schemas import (
    CASES,
    MESSAGE_LOG,
    PAYMENT_POLICIES,
    STATE_POLICIES,
    Table,
)
from casewatch.sources.events import LogFiles, read_events
from casewatch.sources.locations import Locations
from casewatch.sources.scratch import new_temp_path
from casewatch.sources.tables import read_table
from casewatch.streaming.backfill import BATCH_ROWS

# The stored tables are snapshots as of FEED_START. The reminder archive starts a week later.
FEED_START = datetime(2024, 2, 19)
ARCHIVE_START = datetime(2024, 2, 26)
FEED_END = datetime(2024, 4, 15)

BATCH_ROWS_SETTING = "spark.casewatch.batchRows"
IDLE_PERIOD = timedelta(days=7)
RECONCILIATION_CYCLE_DAYS = 30


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in ``folder`` and the derived inputs that most queries use."""

    spark: SparkSession
    folder: str

    @property
    def batch_rows(self) -> int:
        """The maximum number of rows per table in one backfill batch."""
        return int(self.spark.conf.get(BATCH_ROWS_SETTING, str(BATCH_ROWS)))

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def table(self, table: Table) -> DataFrame:
        return read_table(self.spark, table, self.path(table))

    def log(self) -> DataFrame:
        return read_events(self.spark, LogFiles(self.path(MESSAGE_LOG)))

    def changes(self) -> DataFrame:
        return messages.project_state_changes(self.log())

    def entries(self) -> DataFrame:
        return history.deduplicate_changes(self.changes())

    def stays(self) -> DataFrame:
        return history.stays(self.changes())

    def lives(self) -> DataFrame:
        return history.summarize_case_lifecycles(messages.mutations(self.log()))

    def final_cases(self) -> DataFrame:
        """Return the stored cases with the full message log applied."""
        return cases.get_current_cases(
            self.table(CASES), messages.materialize_mutations(self.log())
        )

    def case_rules(self) -> deadlines.Rules:
        return deadlines.case_rules(self.table(STATE_POLICIES))

    def payment_rules(self) -> deadlines.Rules:
        return deadlines.payment_rules(self.table(PAYMENT_POLICIES))

    def new_site(self, *tables: Table) -> Locations:
        """Create temporary storage locations and seed the store with the given dataset tables."""
        locations = Locations.under(self.spark, new_temp_path(self.spark, "site"))
        if tables:
            locations.store.adopt({table: self.path(table) for table in tables})
        return locations


def format_deadline(column_name: str = "next_reminder_at") -> Column:
    return clock.format_timestamp(column_name).alias(column_name)
