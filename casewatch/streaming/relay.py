"""Outbox relay that publishes committed messages to the broker."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from casewatch.sources.events import LogFiles, Topic
from casewatch.sources.feeds import OUTBOX_MESSAGES
from casewatch.sources.files import HadoopFiles
from casewatch.streaming.runner import StreamSettings


def start_relay(
    spark: SparkSession,
    outbox_path: str,
    target: Topic | LogFiles,
    settings: StreamSettings,
) -> StreamingQuery:
    """Stream every JSON message under ``outbox_path`` to a Kafka topic or another directory.

    Spark's Kafka sink provides at-least-once delivery. Duplicates have the same payload as the original.
    """
    HadoopFiles(spark).make_folder(outbox_path)
    messages = spark.readStream.json(
        outbox_path,
        OUTBOX_MESSAGES.ddl,
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    if isinstance(target, Topic):
        sink_format = "kafka"
        options = {"topic": target.name, **target.connection}
    else:
        sink_format = target.format
        options = {"path": target.path, **target.options}
    return settings.start(messages.writeStream.format(sink_format).options(**options))
