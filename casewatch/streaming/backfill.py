"""Replay archived tables through a streaming job, in order and in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewatch.functions import clock
from casewatch.functions.columns import range_index
from casewatch.sources.files import HadoopFiles
from casewatch.sources.scratch import scratch_path, scratch_scope
from casewatch.streaming.keyed import clone_session
from casewatch.streaming.runner import StreamSettings

BATCH_ROWS = 10_000_000
_RANKS_PER_BATCH = 100
# A batch of a sorted table spans few files, and tasks can only split a file by row group.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(2 << 20)}
# Without concurrent writers, each task would sort its rows by batch and spill them, text included.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def assign_batches(
    rows: DataFrame, order_col: str, batch_rows: int = BATCH_ROWS, min_batches: int = 3
) -> DataFrame:
    """Add a ``batch`` column that splits rows into even ranges of up to about ``batch_rows``."""
    n_batches = max(min_batches, -(-rows.count() // batch_rows))
    quantiles = [n / n_batches for n in range(1, n_batches + 1)]
    (bounds,) = rows.agg(
        F.percentile_approx(order_col, quantiles, _RANKS_PER_BATCH * n_batches)
    ).first()
    return rows.withColumn("batch", range_index(order_col, (bounds or [])[:-1]))


def align_to_log_batches(rows: DataFrame, time_col: str, log: DataFrame) -> DataFrame:
    """Assign each row to the first log ``batch`` with a message that arrives after ``time_col``."""
    epoch = clock.at(clock.EPOCH)
    max_arrival = F.max(clock.to_wall_clock_micros("arrived_at"))
    batch_ends = dict(log.groupBy("batch").agg(max_arrival - 1).collect())
    bounds = accumulate(
        (batch_ends.get(n, -(2**62)) for n in range(max(batch_ends, default=0))), max
    )
    with_micros = rows.withColumn("batch", clock.micros_between(epoch, time_col))
    return with_micros.withColumn("batch", range_index("batch", list(bounds)))


def backfill(start_query: Callable[..., StreamingQuery], *tables: DataFrame) -> None:
    """Run ``start_query(*streams, settings)`` over tables that have a ``batch`` column.

    Spark's file source orders files only by modification time, so each batch is moved into the
    input directory after the previous one completes. It moves as a single directory, which keeps
    the tables in sync. Starting a query loads all its state, so the query stays up between batches
    and restarts from its checkpoint only once, halfway through. It runs even if the tables are
    empty, and its input directory and checkpoint are deleted afterwards.
    """
    spark = tables[0].sparkSession
    files = HadoopFiles(spark)
    names = [f"table_{i}" for i in range(len(tables))]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(union_by_name, map(_pack_into_struct, tables, names))
    with scratch_scope(spark):
        staging_dir = scratch_path(spark)
        input_dir = scratch_path(spark)
        _write_partitioned_by_batch(combined, staging_dir)
        batches = sorted(
            int(name.removeprefix("batch=")) for name in files.subfolders(staging_dir)
        )
        files.make_folder(input_dir)
        reader = spark.readStream.schema(combined.drop("batch").schema)
        source = reader.parquet(input_dir, recursiveFileLookup=True)
        streams = [
            source.filter(F.isnotnull(name)).select(f"{name}.*") for name in names
        ]
        settings = StreamSettings(scratch_path(spark), interval="0 seconds")
        for half in _split_in_half(batches):
            query = start_query(*streams, settings)
            try:
                query.processAllAvailable()
                for batch in half:
                    files.rename(f"{staging_dir}/batch={batch}", f"{input_dir}/{batch}")
                    query.processAllAvailable()
            finally:
                query.stop()


def _write_partitioned_by_batch(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``batch``.

    Uses a cloned session, because a write fails if the concurrent writers setting changes while
    the write is starting.
    """
    spark = rows.sparkSession
    view = f"batches_{uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        view_df = clone_session(spark, _UNSORTED_WRITE).table(f"{database}.{view}")
        view_df.write.options(**_SMALL_ROW_GROUPS).parquet(path, partitionBy="batch")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _pack_into_struct(rows: DataFrame, name: str) -> DataFrame:
    return rows.select("batch", F.struct(*rows.drop("batch").columns).alias(name))


def _split_in_half(batches: list[int]) -> list[list[int]]:
    middle = len(batches) // 2
    return [batches[:middle], batches[middle:]] if middle else [batches]
