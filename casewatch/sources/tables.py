"""Read, write and validate Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casewatch.schemas import Table


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types don't match the declared table schema."""


def read_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path)


def read_validated_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read externally produced Parquet files after validating their schema."""
    validate_schema(spark.read.parquet(path), table)
    return read_table(spark, table, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path that doesn't exist yet, and return a DataFrame backed by the files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_schema(df: DataFrame, table: Table) -> None:
    """Raise on missing or mistyped columns, which would silently read as null or fail to read."""
    actual_types = {
        **{name: table.columns[name] for name in table.optional},
        **dict(df.dtypes),
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {data_type}"
        for name, data_type in table.columns.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = (
        f"cast(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def get_size_in_bytes(df: DataFrame) -> int:
    """Return the file size of a stored table, or Spark's size estimate for a derived DataFrame."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
