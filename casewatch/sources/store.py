"""A versioned store that atomically commits tables, read positions and output feeds.

A transaction writes to new directories and then commits one small manifest that references them.
Nothing is overwritten, so a failed run leaves the last version intact and is safe to retry. Feed
rows are staged in a hidden directory and moved to their final path only after the commit, so no
message is published for an uncommitted change, and none is published twice.

A table is backed by one Parquet directory or, while a stream maintains it, by one batch of Spark's
state store. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from casewatch.schemas import Table
from casewatch.sources.feeds import Feed
from casewatch.sources.files import HadoopFiles
from casewatch.sources.payloads import join_payloads, payload_feed
from casewatch.sources.scratch import scratch_scope
from casewatch.sources.tables import (
    empty_table,
    read_table,
    validate_schema,
    write_table,
)


@dataclass
class Manifest:
    """Metadata for one store version, including the staged feed directories to publish.

    ``tables`` maps each table to its latest directory, and ``payloads`` to its latest directory
    that includes payloads. A table in ``streamed`` has since moved to the state store at a given
    ``checkpoint`` and ``batch``. Its ``columns`` expressions are selected from that state, after
    the optional ``unpack`` expression explodes values that contain multiple rows.
    """

    version: int = 0
    tables: dict[str, str] = field(default_factory=dict)
    payloads: dict[str, str] = field(default_factory=dict)
    streamed: dict[str, dict[str, Any]] = field(default_factory=dict)
    position: dict[str, Any] = field(default_factory=dict)
    releases: dict[str, str] = field(default_factory=dict)

    def holds(self, table: Table) -> bool:
        return table.name in self.tables or table.name in self.streamed

    def point(self, table: Table, directory: str) -> None:
        self.tables[table.name] = directory
        self.streamed.pop(table.name, None)
        if "payload" in table.columns:
            self.payloads[table.name] = directory


class TableStore:
    """Versioned tables stored under ``root``. Committed versions are numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFiles(spark)
        self.root = self.files.absolute(root)

    def latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def manifest(self, version: int | None = None) -> Manifest:
        version = self.latest_version() if version is None else version
        if version == 0:
            return Manifest()
        return Manifest(
            **json.loads(self.files.read_text(self._manifest_path(version)))
        )

    def position(self, name: str) -> Any:
        """Return a job's last committed read position, or ``None``."""
        return self.manifest().position.get(name)

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read a table as of ``version`` (default: latest). A table never written is empty."""
        return self.read_as_in(self.manifest(version), table)

    def read_as_in(self, manifest: Manifest, table: Table) -> DataFrame:
        directory = manifest.tables.get(table.name)
        state_info = manifest.streamed.get(table.name)
        if "payload" in table.columns and (
            state_info or directory != manifest.payloads.get(table.name)
        ):
            schedule_df = self.read_as_in(manifest, table.schedule)
            return self.with_payloads(manifest, table, schedule_df).select(
                *table.columns
            )
        if state_info:
            options = {"batchId": state_info["batch"], **state_info["options"]}
            state_df = self.spark.read.load(
                self.path_of(state_info["checkpoint"]), "statestore", **options
            )
            state_df = state_df.selectExpr(state_info.get("unpack") or "*")
            return state_df.selectExpr(
                *map(state_info["columns"].get, table.columns)
            ).toDF(*table.columns)
        return self._read_folder(table, directory)

    def with_payloads(
        self, manifest: Manifest, table: Table, schedule_df: DataFrame
    ) -> DataFrame:
        """Add the ``payload`` column to rows of ``table.schedule``."""
        snapshot_df = self._read_folder(table, manifest.payloads.get(table.name))
        appended_df = payload_feed(self.root, table).read(self.spark)
        return join_payloads(schedule_df, snapshot_df, appended_df, *table.key)

    def path_of(self, directory: str) -> str:
        return self.files.resolve(self.root, directory)

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Register existing Parquet tables in place. Their files are never copied or modified."""
        with self.transaction() as txn:
            for table, path in paths.items():
                validate_schema(self.spark.read.parquet(path), table)
                txn.manifest.point(table, self.files.absolute(path))

    @contextmanager
    def transaction(self, label: str | None = None) -> Iterator[Transaction]:
        """Open a transaction for the next version, and commit it if the block succeeds.

        Retries of the same work share a ``label``. Data materialized in the block is deleted on exit.
        """
        last_manifest = self.recover()
        manifest = replace(
            last_manifest, version=last_manifest.version + 1, releases={}
        )
        with scratch_scope(self.spark), ThreadPoolExecutor() as thread_pool:
            txn = Transaction(self, manifest, thread_pool, label or uuid4().hex)
            yield txn
            for future in txn.publications:
                future.result()
        temp_path = f"{self.root}/versions/_draft-{uuid4().hex}"
        self.files.write_text(temp_path, json.dumps(asdict(manifest), indent=2))
        self.files.rename(temp_path, self._manifest_path(manifest.version))
        self._release(manifest)

    def recover(self) -> Manifest:
        """Publish feeds left staged by a crash after the last commit, and return its manifest."""
        manifest = self.manifest()
        self._release(manifest)
        return manifest

    def _read_folder(self, table: Table, directory: str | None) -> DataFrame:
        if directory is None:
            return empty_table(self.spark, table)
        return read_table(self.spark, table, self.path_of(directory))

    def _release(self, manifest: Manifest) -> None:
        for staging_path, final_path in manifest.releases.items():
            if self.files.exists(staging_path):
                self.files.rename(staging_path, final_path)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"


class Transaction:
    """The pending writes of one run. Written tables are read back to avoid recomputation.

    Rows may include extra columns that describe how the run changed them. These are retained in
    the files as an audit trail but are not part of the table schema.
    """

    def __init__(
        self, store: TableStore, manifest: Manifest, thread_pool: Executor, label: str
    ):
        self.store = store
        self.manifest = manifest
        self.position = manifest.position
        self.label = label
        self.publications: list[Future[str]] = []
        self._background = thread_pool

    def read(self, table: Table) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self.store.read_as_in(self.manifest, table)

    def with_payloads(self, table: Table, schedule_df: DataFrame) -> DataFrame:
        return self.store.with_payloads(self.manifest, table, schedule_df)

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a table's contents. Writing only its ``schedule`` leaves the payloads in place."""
        validate_schema(df, table)
        output_df = df.sortWithinPartitions(table.sort_by) if table.sort_by else df
        directory = f"{table.name}/{self.new_name()}"
        written_df = write_table(output_df, self.store.path_of(directory))
        self.manifest.point(table, directory)
        return written_df

    def add_payloads(self, table: Table, payloads_df: DataFrame) -> None:
        """Append payloads keyed by ``origin``. Each is visible once a committed row references it."""
        feed = payload_feed(self.store.root, table)
        payloads_df.select(*feed.table.columns).write.parquet(
            f"{feed.path}/{self.new_name()}"
        )

    def publish(self, feed: Feed, df: DataFrame) -> Future[str]:
        """Append rows to a feed when the transaction commits.

        The rows are staged in a background thread. The returned future resolves to the hidden
        staging directory that holds them until the commit.
        """
        stage_fn = inheritable_thread_target(df.sparkSession)(self._stage)
        self.publications.append(self._background.submit(stage_fn, feed, df))
        return self.publications[-1]

    def new_name(self) -> str:
        """Return a unique directory name prefixed with this version."""
        return f"{self.manifest.version:010d}-{uuid4().hex}"

    def _stage(self, feed: Feed, df: DataFrame) -> str:
        files = self.store.files
        feed_path = files.absolute(feed.path)
        commit_name = self.new_name()
        staging_path = f"{feed_path}/_staged/{commit_name}"
        if feed.divide_by is None:
            df.selectExpr(*feed.table.columns).write.save(staging_path, feed.format)
            partition_dirs = [""]
        else:
            output_df = df.selectExpr(*feed.table.columns, f"{feed.divide_by} AS part")
            output_df.write.save(staging_path, feed.format, partitionBy="part")
            partition_dirs = [
                f"/{partition_dir}" for partition_dir in files.subfolders(staging_path)
            ]
        for partition_dir in partition_dirs:
            self.manifest.releases[staging_path + partition_dir] = (
                f"{feed_path}{partition_dir}/commit={commit_name}"
            )
        return staging_path
