"""Tables backed by Spark's keyed state, so a batch's cost scales with its input and due keys.

Keyed state sends all rows for a key to one task, and a single case may account for a third of all
messages. To avoid that skew, two streaming queries are chained. The upstream query pre-aggregates
each micro-batch to a few rows per key with the batch operators, and writes them and its clock to an
inbox directory as one delivery. The stateful query keeps the state in RocksDB, applies each
delivery and fires expired timers. The upstream query then commits the stateful query's output
together with its last batch ID, which is the state version the store reads the table at.

Every state read, write and timer call is a round trip from Python to the JVM, which costs far more
than processing a row. Keys are therefore hashed into buckets (``packs``) of bounded average size,
and each bucket is stored as one state value. A table that outgrows its buckets is rehashed.

After a crash the state may be one delivery ahead of the store. The retried batch detects that its
delivery already exists and commits the resulting output. If anything else has happened in the
meantime, or a scheduled job has written the table, the state is rebuilt from the committed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import starmap
from uuid import uuid4

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from casewatch.functions import clock
from casewatch.schemas import Table
from casewatch.sources.scratch import materialize_with_metric
from casewatch.sources.store import TableStore, Transaction
from casewatch.sources.tables import empty_table
from casewatch.streaming.keepers.base import (
    STORED,
    VARIABLE,
    Keeper,
    Layout,
    RowProcessor,
)

PACK_ROWS_SETTING = "spark.casewatch.packRows"
DEFAULT_PACK_ROWS = 256

_MIN_PACKS = 256
# Maximum average bucket size, as a multiple of the initial size.
_PACK_GROWTH = 8

# Late messages are never dropped by a watermark here, so state is unbounded and belongs on disk.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    # Timers fire in the no-data micro-batch that follows each delivery.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
}


@dataclass(frozen=True)
class StatefulOperator:
    """A stateful transform of grouped ``inputs`` that maintains ``table`` and emits ``reports``.

    ``columns`` maps each table column to a SQL expression over Spark's state data source, read with
    ``options``. A bucketed operator receives each ``input`` as JSON, and its ``unpack`` SQL
    expression explodes a bucket into rows.
    """

    table: Table
    inputs: Table
    reports: Table
    step: Callable[[GroupedData], DataFrame]
    columns: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict)
    unpack: str | None = None


def build_stateful_operator(
    processor: Keeper, table: Table, **extra_columns: str
) -> StatefulOperator:
    """Build a processor's operator. Input and output have the table's columns plus the extras."""
    output_table = table.with_optional(**extra_columns)
    has_timers = type(processor).alarm is not Keeper.alarm

    def apply_processor(grouped: GroupedData) -> DataFrame:
        row_processor = RowProcessor(processor, Layout(tuple(table.columns), table.key))
        time_mode = "EventTime" if has_timers else "None"
        json_output = grouped.transformWithState(
            row_processor, "reports string", "Update", time_mode
        )
        parsed = F.from_json(
            "reports", f"array<struct<{_to_primitive_ddl(output_table)}>>"
        )
        return json_output.select(F.inline(parsed))

    unpack = "explode(from_json(value.entries, 'array<array<string>>')) AS entry"
    columns = {
        name: typed(
            f"cast(entry[{index}] AS {_to_primitive_type(data_type)})", data_type
        )
        for index, (name, data_type) in enumerate(table.columns.items())
    }
    input_table = output_table.with_optional(action="string")
    return StatefulOperator(
        table,
        input_table,
        output_table,
        apply_processor,
        columns,
        {"stateVarName": VARIABLE},
        unpack,
    )


class KeyedTable:
    """The stateful query for one table. It starts on the first delivery and runs until ``stop``."""

    def __init__(self, store: TableStore, operator: StatefulOperator):
        self._store = store
        self._stateful = operator
        self._files = store.files
        self._delivered = operator.inputs.with_optional(now="bigint", tick="bigint")
        self._query: StreamingQuery | None = None
        self._folder: str | None = None
        self._last_batch = -1
        self._packs = self._most_rows = 0
        self._made: list[str] = []
        self._spent: list[str] = []

    def apply(
        self, txn: Transaction, inputs: DataFrame, now: int | None = None
    ) -> DataFrame:
        """Apply a few rows per key and advance the clock. Output is valid until the next call."""
        self.deliver(txn, inputs, now)
        return self.collect(txn)

    def deliver(
        self, txn: Transaction, inputs: DataFrame, now: int | None = None
    ) -> None:
        """Submit inputs for asynchronous processing. This is the first half of ``apply``."""
        table = self._stateful.table
        name = f"{txn.manifest.version:010d}-{txn.label}"
        folder = self._resumable_folder(txn, name)
        if self._stateful.unpack:
            inputs, n_inputs = materialize_with_metric(inputs, "count(*)")
            folder = self._with_room(txn, folder, n_inputs or 0)
        if folder is None:
            folder = f"{table.name}/{txn.new_name()}"
            initial_state = txn.read(table).withColumn("action", F.lit(STORED))
            inputs = inputs.unionByName(initial_state, allowMissingColumns=True)
        inbox = self._store.path_of(f"{folder}/inbox")
        if self._files.exists(f"{inbox}/{name}"):
            # Already delivered. Send only the clock to trigger a batch, in case timers are pending.
            inputs = inputs.limit(0)
            name = f"{name}-{uuid4().hex}"
        else:
            self._spent, self._made = self._spent + self._made, []
        self._write_once(self._with_clock(inputs, now), f"{inbox}/{name}")
        if folder != self._folder:
            self.stop()
            self._query, self._folder = self._start(self._store.path_of(folder)), folder

    def collect(self, txn: Transaction) -> DataFrame:
        """Wait for the query, register its state as the table in ``txn`` and return its output."""
        self._query.processAllAvailable()
        operator = self._stateful
        checkpoint = f"{self._folder}/checkpoint"
        previous = txn.manifest.streamed.get(operator.table.name, {})
        first_batch = (
            previous["batch"] + 1 if previous.get("checkpoint") == checkpoint else 0
        )
        txn.manifest.streamed[operator.table.name] = {
            "checkpoint": checkpoint,
            "batch": self._last_batch,
            "version": txn.manifest.version,
            "columns": dict(operator.columns),
            "options": dict(operator.options),
            "unpack": operator.unpack,
            "packs": self._packs,
            "most_rows": self._most_rows,
        }
        folder = self._store.path_of(self._folder)
        schema = operator.reports
        paths = (
            f"{folder}/reports/{batch_id}"
            for batch_id in range(first_batch, self._last_batch + 1)
        )
        output_df = self._store.spark.read.schema(_to_primitive_ddl(schema)).parquet(
            *paths
        )
        return output_df.selectExpr(*starmap(typed, schema.columns.items())).toDF(
            *schema.columns
        )

    def progress(self) -> list[StreamingQueryProgress]:
        """Return Spark's metrics for recent batches: rows read and written, and timers fired."""
        return self._query.recentProgress if self._query else []

    def stop(self) -> None:
        if self._query:
            self._query.stop()
        self._query = self._folder = None

    def _resumable_folder(self, txn: Transaction, delivery_name: str) -> str | None:
        """Return the committed state's folder, unless it has a different uncommitted delivery."""
        state = txn.manifest.streamed.get(self._stateful.table.name)
        if state is None or state["columns"] != self._stateful.columns:
            return None
        folder = state["checkpoint"].removesuffix("/checkpoint")
        names = self._files.subfolders(self._store.path_of(f"{folder}/inbox"))
        uncommitted = (
            name for name in names if int(name.partition("-")[0]) > state["version"]
        )
        return (
            folder
            if all(name.startswith(delivery_name) for name in uncommitted)
            else None
        )

    def _with_room(
        self, txn: Transaction, folder: str | None, n_inputs: int
    ) -> str | None:
        """Return ``folder`` if its buckets can hold the inputs; otherwise resize and return None.

        Each input may add a row, which gives an upper bound on the row count. The table is counted
        only when that bound exceeds capacity, and the buckets are then kept only if at most half
        full, so both counting and rehashing are rare.
        """
        table = self._stateful.table
        bucket_size = int(
            self._store.spark.conf.get(PACK_ROWS_SETTING, str(DEFAULT_PACK_ROWS))
        )
        state = (
            txn.manifest.streamed[table.name]
            if folder
            else {"packs": 0, "most_rows": 0}
        )
        self._packs, self._most_rows = state["packs"], state["most_rows"] + n_inputs
        capacity = self._packs * bucket_size * _PACK_GROWTH
        if folder and self._most_rows <= capacity:
            return folder
        self._most_rows = txn.read(table).count() + n_inputs
        if folder and self._most_rows <= capacity // 2:
            return folder
        self._packs = max(_MIN_PACKS, -(-self._most_rows // bucket_size))
        return None

    def _with_clock(self, inputs: DataFrame, now: int | None) -> DataFrame:
        """Add ``now`` to each input and append a ``tick`` row that advances the watermark to it."""
        spark = inputs.sparkSession
        schema = self._delivered
        combined = empty_table(spark, schema)
        for df in (
            inputs.withColumn("now", F.lit(now)),
            spark.sql(f"SELECT {now or 0} AS tick"),
        ):
            combined = combined.unionByName(df, allowMissingColumns=True)
        return combined.select(
            *starmap(_to_primitive_column, schema.columns.items())
        ).toDF(*schema.columns)

    def _start(self, folder: str) -> StreamingQuery:
        session = clone_session(self._store.spark, _STREAM_SETTINGS)
        reader = session.readStream.schema(_to_primitive_ddl(self._delivered))
        # Watermarks and timers have millisecond precision, so microseconds are passed as
        # milliseconds. Input rows have no event time, so they can never be dropped as late.
        inputs = (
            reader.parquet(f"{folder}/inbox", recursiveFileLookup=True)
            .withColumn("tick", F.timestamp_millis("tick"))
            .withWatermark("tick", "0 seconds")
            .filter("tick IS NULL")
            .drop("tick")
        )
        output_df = self._stateful.step(self._grouped(inputs))
        writer = output_df.writeStream.outputMode("update").foreachBatch(
            partial(self._keep, folder)
        )
        return writer.start(checkpointLocation=f"{folder}/checkpoint")

    def _grouped(self, inputs: DataFrame) -> GroupedData:
        key_columns = self._stateful.table.key
        if not self._stateful.unpack:
            return inputs.groupBy(*key_columns)
        bucket = F.pmod(F.xxhash64(*key_columns), F.lit(self._packs))
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        return inputs.select(bucket.alias("pack"), row_json.alias("input")).groupBy(
            "pack"
        )

    def _keep(self, folder: str, batch_df: DataFrame, batch_id: int) -> None:
        self._write_once(batch_df, f"{folder}/reports/{batch_id}")
        self._last_batch = batch_id
        self._remove_spent_files()

    def _write_once(self, df: DataFrame, path: str) -> None:
        """Write a folder atomically. If an earlier attempt already wrote it, leave it unchanged."""
        staging_path = f"{path.rsplit('/', 2)[0]}/drafts/{uuid4().hex}"
        df.write.parquet(staging_path)
        if self._files.exists(path):
            self._made.append(staging_path)
        else:
            self._files.rename(staging_path, path)
            self._made.append(path)

    def _remove_spent_files(self) -> None:
        """Delete the input and output folders that this instance wrote for earlier batches.

        Only safe during a batch: between batches the query lists its inbox, and fails if a folder
        is deleted during the listing.
        """
        while self._spent:
            fs, path = self._files.locate(self._spent.pop())
            fs.delete(path, True)


def typed(plain: str, data_type: str) -> str:
    """Return SQL that converts a primitive state value back to its declared type."""
    if data_type == "timestamp_ntz":
        return f"TIMESTAMP_NTZ '{clock.EPOCH}' + {clock.MICROSECOND_INTERVAL} * {plain}"
    if data_type == "timestamp":
        return f"timestamp_micros({plain})"
    return f"from_json({plain}, '{data_type}')" if "<" in data_type else plain


def _to_primitive_column(name: str, data_type: str) -> Column:
    """Encode nested types as JSON, and timestamps as integers to avoid Python time zone shifts."""
    if data_type == "timestamp_ntz":
        return clock.micros_between(clock.at(clock.EPOCH), name)
    if data_type == "timestamp":
        return F.unix_micros(name)
    return F.to_json(name) if "<" in data_type else F.col(name)


def _to_primitive_ddl(table: Table) -> str:
    return ", ".join(
        f"{name} {_to_primitive_type(data_type)}"
        for name, data_type in table.columns.items()
    )


def _to_primitive_type(data_type: str) -> str:
    if data_type.startswith("timestamp"):
        return "bigint"
    return "string" if "<" in data_type else data_type


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply config overrides without affecting the original."""
    session = spark.newSession()
    defaults = session.conf.getAll
    # A reused session may have its own Spark core configs, which Spark would refuse to copy.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for name, value in (spark.conf.getAll | overrides).items():
        if defaults.get(name) != value:
            session.conf.set(name, value)
    return session
