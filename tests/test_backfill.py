"""Tests for how a backfill partitions the micro-batches it feeds to a job."""

from casewatch.streaming.backfill import backfill


def test_single_file_batch_is_split_across_partitions(spark, settings):
    rows_per_partition = {}

    def record_partition_sizes(batch_df, _):
        partition_ids_df = batch_df.selectExpr("spark_partition_id() AS task")
        rows_per_partition.update(partition_ids_df.groupBy("task").count().collect())

    def start_query(stream_df, trigger):
        return trigger.start(stream_df.writeStream.foreachBatch(record_partition_sizes))

    settings("spark.sql.files.maxPartitionBytes", "2m")
    source_df = spark.range(100_000, numPartitions=1)
    backfill(
        start_query,
        source_df.selectExpr(
            "int(id / 90000) AS batch", "sha2(string(id), 512) AS text"
        ),
    )
    assert len(rows_per_partition) >= 4
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
