"""Land the raw topic in a table partitioned by kind and day, so later jobs can prune partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.operators.messages import classify_events
from casewatch.schemas import MESSAGE_LOG, Table
from casewatch.sources.events import LogFiles, read_events
from casewatch.sources.files import HadoopFiles
from casewatch.sources.tables import read_table

LANDED_LOG = Table(
    "landed_log",
    {**MESSAGE_LOG.columns, "kind": "string", "arrival_day": "date"},
    key=("seq",),
)


def land_message_log(
    spark: SparkSession, source: LogFiles, table_path: str
) -> DataFrame:
    """Append the raw messages whose seq is not yet in the table, and return the full table.

    Landing the same files again is a no-op, and retrying a failed run appends only missing rows.
    """
    messages = read_events(spark, source)
    if HadoopFiles(spark).exists(table_path):
        min_seq, max_seq = messages.agg(F.min("seq"), F.max("seq")).first()
        # The range filter lets Parquet statistics skip files that don't overlap the input.
        existing = read_table(spark, LANDED_LOG, table_path).filter(
            F.col("seq").between(min_seq, max_seq)
        )
        messages = messages.join(existing.select("seq"), "seq", "left_anti")
    (
        classify_events(messages)
        .withColumn("arrival_day", clock.to_local_date("arrived_at"))
        .selectExpr(*LANDED_LOG.columns)
        # Unlike a repartition, a rebalance splits a skewed day across as many tasks as needed.
        .hint("rebalance", "kind", "arrival_day")
        .write.parquet(table_path, mode="append", partitionBy=["kind", "arrival_day"])
    )
    return read_table(spark, LANDED_LOG, table_path)
