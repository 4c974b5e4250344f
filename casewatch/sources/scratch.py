"""Working space in the folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they survive the loss of
any executor, cut the lineage, let later steps read single columns, and have a known size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casewatch.sources.files import HadoopFiles
from casewatch.sources.tables import write_table

_PROCESS_ID = uuid4().hex
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        _create_process_temp_dir(spark, tempfile.mkdtemp(prefix="casewatch-"))
    )
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage once and return a DataFrame backed by those files.

    The files are deleted when the enclosing ``scratch_scope`` ends, or otherwise on process exit.
    """
    return write_table(rows, scratch_path(rows.sparkSession))


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path with the same lifetime as a table materialized in the current scope."""
    scratch_dir = _scope.get() or _create_process_temp_dir(
        spark, f"{get_shared_dir(spark)}/scratch-{_PROCESS_ID}"
    )
    return f"{scratch_dir}/{uuid4().hex}"


def materialize_with_metric(
    rows: DataFrame, metric_sql: str
) -> tuple[DataFrame, int | None]:
    """Materialize ``rows`` and also return a metric observed during the write, or ``None``."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(metric_sql).alias("measure"))
    )
    return materialized_df, observation.get.get("measure")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so that a stream doesn't fill the disk."""
    scratch_dir = new_temp_path(spark, "scratch")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = HadoopFiles(spark).locate(scratch_dir)
        fs.delete(hadoop_path, True)


def _create_process_temp_dir(spark: SparkSession, directory: str) -> str:
    """Create a process-specific directory that is deleted when the process exits."""
    fs, hadoop_path = HadoopFiles(spark).locate(directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return directory
