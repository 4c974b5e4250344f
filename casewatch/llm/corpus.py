"""Spark helpers shared by the corpus operators.

Most operators project documents to narrow rows, process those, and join the results back on
``KEY``. The caller's other columns are excluded from processing, so their names can't collide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce, wraps
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casewatch.operators.skew import fits_broadcast
from casewatch.sources.scratch import scratch_path, scratch_scope
from casewatch.sources.tables import write_table

KEY = ("id", "variant")
KEY_DDL = "id bigint, variant int"
NULL_ID = 2**63 - 1

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_HASH_RANGE = 1 << 62


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def document_key() -> dict[str, Column]:
    """Return the ``KEY`` columns, which identify and order documents despite null or duplicate ids."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)),
        "variant": F.hash(text_bytes()),
    }


def select_with_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only ``KEY`` and the given columns."""
    projection = {**document_key(), **columns}
    return docs.select(*(column.alias(name) for name, column in projection.items()))


def join_results(
    docs: DataFrame, results: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Left join a materialized table, which must have at most one row per key, to the documents."""
    join_keys = {**document_key(), **extra_keys}
    prefix = temp_column_name()
    renamed = results.toDF(*(f"{prefix}_{name}" for name in results.columns))
    conditions = [
        column == F.col(f"{prefix}_{name}") for name, column in join_keys.items()
    ]
    right = F.broadcast(renamed) if fits_broadcast(results) else renamed
    added = {
        name: F.col(f"{prefix}_{name}")
        for name in results.columns
        if name not in join_keys
    }
    return (
        docs.join(right, conditions, "left").withColumns(added).drop(*renamed.columns)
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Iterable[tuple]],
    inputs: Sequence[Column],
    ddl: str,
) -> DataFrame:
    """Add the columns in ``ddl``. ``compute`` takes a list per input and yields a tuple per row."""
    schema = StructType.fromDDL(ddl)
    struct_col = temp_column_name()
    arrow_type = pa.struct(to_arrow_schema(schema))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            compute(*(column.to_pylist() for column in columns)), arrow_type
        )

    _limit_arrow_batch_size(df.sparkSession)
    computed = df.withColumn(struct_col, F.arrow_udf(compute_batch, schema)(*inputs))
    return computed.withColumns(
        {name: F.col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], ddl: str
) -> DataFrame:
    """Flat-map non-empty Arrow batches. ``func`` yields the columns of each output batch."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=schema)

    return map_partitions(df, process_partition, ddl)


def map_partitions(df: DataFrame, func: Callable, ddl: str) -> DataFrame:
    """Apply ``mapInArrow`` with a bounded batch size."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, ddl)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and clean up its upstream shuffle files.

    Spark would otherwise keep them until garbage collection, and they can be as large as the corpus.
    """
    conf = df.sparkSession.conf
    path = path or scratch_path(df.sparkSession)
    if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return write_table(df, path)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_table(df, path)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_SETTING)


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to ``materialize`` its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args: object) -> DataFrame:
        path = scratch_path(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return materialize(step(rows, *args), path)

    return wrapper


def sample_by_hash(df: DataFrame, fraction: float, by: Sequence[str]) -> DataFrame:
    """Deterministically sample about ``fraction`` of the rows, adding the hash as ``draw``."""
    hashed = df.withColumn("draw", F.pmod(F.xxhash64(*by), F.lit(_SAMPLE_HASH_RANGE)))
    return hashed.where(F.col("draw") < int(min(fraction, 1.0) * _SAMPLE_HASH_RANGE))


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def require(conditions: Mapping[str, bool]) -> None:
    """Raise ``ValueError`` with the description of every condition that is false."""
    if violations := [
        description for description, is_met in conditions.items() if not is_met
    ]:
        raise ValueError(f"expected {' and '.join(violations)}")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as text takes more memory in Python."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(8 << 20))
