"""Store payloads separately from the rows they belong to.

Payloads account for most of a row's size, and no job logic depends on them. Jobs therefore read and
write only ``Table.schedule``, whose ``origin`` identifies each row's source record. New payloads
are appended, keyed by that origin. A row with no origin uses its payload from the last full
snapshot of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.schemas import ORIGIN_TYPE, Table
from casewatch.sources.feeds import Feed


def payload_feed(root: str, table: Table) -> Feed:
    return Feed(
        root,
        Table(f"{table.name}_payloads", {"origin": ORIGIN_TYPE, "payload": "string"}),
    )


def build_origin(
    version: int, kind: str, partition: str, number: str, position: str
) -> Column:
    """Build an origin struct for a store ``version``. The other arguments are SQL expressions."""
    return F.expr(f"struct({version}, {kind}, {partition}, {number}, {position})").cast(
        ORIGIN_TYPE
    )


def get_new_origins(df: DataFrame, version: int) -> DataFrame:
    """Return the origins assigned in ``version``, flattened into columns."""
    return df.filter(F.col("origin.version") == version).select("origin.*")


def join_payloads(
    schedule_df: DataFrame, snapshot_df: DataFrame, appended_df: DataFrame, key: str
) -> DataFrame:
    """Join each row to its ``payload``. Spark eliminates the join if the column is unused."""
    join_key = F.expr(f"struct(origin, if(origin IS NULL, {key}, NULL) AS key)").alias(
        "_source"
    )
    combined_df = snapshot_df.select(key, "payload").unionByName(
        appended_df, allowMissingColumns=True
    )
    # Deduplicate, since duplicate records and retried runs append the same payload more than once.
    payloads_df = combined_df.groupBy(join_key).agg(
        F.expr("any_value(payload) AS payload")
    )
    return (
        schedule_df.select("*", join_key)
        .join(payloads_df, "_source", "left")
        .drop("_source")
    )
