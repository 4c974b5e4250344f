"""Read the message log from files or Kafka as ``(seq, msg_key, msg_value, arrived_at)``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from casewatch.schemas import MESSAGE_LOG

# Preserve microseconds and zone offsets, and fail on malformed lines to avoid silent data loss.
JSON_LINES_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "mode": "FAILFAST",
}
MAX_TOPIC_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class LogFiles:
    """A directory of Parquet or JSON Lines files. ``options`` are passed to Spark's file source."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. ``options`` go to Spark's Kafka connector, which must be on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def read_events(
    spark: SparkSession, source: LogFiles | Topic, streaming: bool = False
) -> DataFrame:
    """Read the message log as a batch or streaming DataFrame.

    A landed log retains its ``kind`` and ``arrival_day`` columns to allow partition pruning.
    A Kafka source also includes ``topic_partition`` and ``topic_offset``.
    """
    reader = spark.readStream if streaming else spark.read
    if isinstance(source, Topic):
        options = {
            "subscribe": source.name,
            "startingOffsets": "earliest",
            **source.connection,
        }
        return kafka_records_to_log(reader.format("kafka").options(**options).load())
    options = {
        **(JSON_LINES_OPTIONS if source.format == "json" else {}),
        **source.options,
    }
    log_df = reader.load(source.path, source.format, MESSAGE_LOG.ddl, **options)
    partition_columns = [
        name for name in ("kind", "arrival_day") if name in log_df.columns
    ]
    return log_df.selectExpr(*MESSAGE_LOG.columns, *partition_columns)


def kafka_records_to_log(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the log schema. ``seq`` is unique but ordered only per partition."""
    return records_df.selectExpr(
        f"offset * {MAX_TOPIC_PARTITIONS} + partition AS seq",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        "timestamp AS arrived_at",
        "partition AS topic_partition",
        "offset AS topic_offset",
    )
