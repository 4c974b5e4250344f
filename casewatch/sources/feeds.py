"""Append-only datasets for downstream consumers: outboxes, quarantines and archives."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casewatch.functions.problems import PROBLEMS_TYPE
from casewatch.schemas import Table
from casewatch.sources.files import HadoopFiles
from casewatch.sources.tables import empty_table

OUTBOX_MESSAGES = Table("outgoing", {"key": "string", "value": "string"})


@dataclass(frozen=True)
class Feed:
    """A dataset at ``root/<table name>``. Transactions append one complete subdirectory at a time.

    If ``divide_by`` is set, the output is partitioned by that column.
    """

    root: str
    table: Table
    format: str = "parquet"
    divide_by: str | None = None

    @property
    def path(self) -> str:
        return f"{self.root}/{self.table.name}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows published so far."""
        if not HadoopFiles(spark).exists(self.path):
            return empty_table(spark, self.table)
        return self.read_folder(spark, self.path)

    def read_folder(self, spark: SparkSession, directory: str) -> DataFrame:
        return spark.read.load(
            directory, self.format, self.table.ddl, recursiveFileLookup=True
        )


def outbox_feed(root: str, name: str) -> Feed:
    """Return a JSON Lines feed with the ``key`` and ``value`` columns that a broker expects."""
    return Feed(root, Table(name, OUTBOX_MESSAGES.columns), "json")


def quarantine_feed(root: str, source_table: Table) -> Feed:
    """Return the feed for unmodified rejected rows of ``source_table`` and their ``problems``."""
    return Feed(
        root,
        Table(source_table.name, {**source_table.columns, "problems": PROBLEMS_TYPE}),
    )
