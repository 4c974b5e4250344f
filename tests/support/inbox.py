"""A file-based streaming source that tests feed by writing Parquet files."""

from __future__ import annotations

from uuid import uuid4

from casewatch.schemas import MESSAGE_LOG
from tests.support import builders
from tests.support.awkward_tables import write_table


class Inbox:
    def __init__(self, spark, parent_dir, table=MESSAGE_LOG):
        self.table = table
        self.folder = parent_dir / table.name
        self.next_seq = 0
        self.folder.mkdir()
        self.stream = spark.readStream.schema(table.ddl).parquet(str(self.folder))

    def add(self, *rows):
        write_table(self.folder / f"{uuid4().hex}.parquet", self.table, list(rows))

    def send(self, arrived_at, *messages):
        """Append messages to the source with the given UTC arrival time."""
        self.add(*builders.log_rows(messages, self.next_seq, arrived_at))
        self.next_seq += len(messages)
