"""Health reports for the shared topic: delivery quality, schema drift and hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock, wire
from casewatch.functions.columns import with_pushdown_barrier
from casewatch.functions.json_text import json_type, parse_tagged_entries, untag_string
from casewatch.functions.states import change_time, delivery_delay, is_late
from casewatch.operators.messages import change_columns, classify_events
from casewatch.operators.ordered import prepare_ordered_rows, max_before
from casewatch.operators.skew import lookup
from casewatch.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_BUCKETS = 1024
_PERCENTILES_SQL = "array(0.5D, 0.95D, 0.99D)"


def message_delivery_report(log_df: DataFrame) -> DataFrame:
    """Count total, invalid, resent, late and out-of-order messages per arrival day and kind.

    Duplicates are detected by SHA-256 digest, so message bodies are never shuffled.
    """
    is_known_kind = F.col("kind").isin(*wire.ALL_KINDS)
    is_invalid = F.when(
        is_known_kind, F.size(wire.message_problems(wire.ALL_KINDS)) > 0
    ).otherwise(False)
    messages_df = materialize(
        classify_events(log_df, wire.ALL_KINDS)
        .select(
            "seq",
            "kind",
            "arrived_at",
            "msg_value",
            is_invalid.alias("invalid"),
            *change_columns(),
        )
        .withColumns(
            {"arrival_day": clock.to_local_date("arrived_at"), "late": is_late()}
        )
        .withColumn("digest", F.expr("unhex(sha2(msg_value, 256))"))
        .drop("msg_value", "arrived_at", "person_id", "employer_id", "state")
    )
    is_valid_change = "kind = 'change' AND NOT invalid"
    message_counts_df = messages_df.selectExpr(
        "arrival_day",
        "kind",
        "1 AS messages",
        "int(invalid) AS invalid",
        "int(digest IS NOT NULL) AS resent",
        f"int({is_valid_change} AND late) AS late",
    )
    resent_adjustments_df = (
        messages_df.filter("digest IS NOT NULL")
        .groupBy("digest", "kind")
        .agg(F.expr("min_by(arrival_day, seq) AS arrival_day"))
        .selectExpr("arrival_day", "kind", "-1 AS resent")
    )
    changes_df = messages_df.filter(is_valid_change).drop("digest", "invalid", "late")
    out_of_order_df = (
        prepare_ordered_rows(changes_df, ["case_id"], ["seq"])
        .scan(newest=max_before(change_time()))
        .rows.filter(F.col("newest") > change_time())
        .selectExpr("arrival_day", "kind", "1 AS out_of_order")
    )
    count_columns = ("messages", "invalid", "resent", "late", "out_of_order")
    return (
        message_counts_df.unionByName(resent_adjustments_df, allowMissingColumns=True)
        .unionByName(out_of_order_df, allowMissingColumns=True)
        .groupBy("arrival_day", "kind")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
    )


def dead_letter_summary(rejected_df: DataFrame) -> DataFrame:
    """Count rejected messages per kind, field and problem, with the first and last day seen.

    Array indexes are stripped from field paths, so each producer error is reported as one row.
    """
    normalized_problems = F.transform(
        "problems",
        lambda problem: F.struct(
            F.regexp_replace(problem["path"], r"\[\d+]", "[]").alias("field"),
            problem["problem"].alias("problem"),
        ),
    )
    return (
        rejected_df.withColumn("day", clock.to_local_date("arrived_at"))
        .select("seq", "kind", "day", F.inline(F.array_distinct(normalized_problems)))
        .groupBy("kind", "field", "problem")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("max(seq) AS latest_seq"),
        )
    )


def message_field_profile(log_df: DataFrame) -> DataFrame:
    """Profile each event's top-level fields by JSON type, frequency and first occurrence.

    Messages are pre-aggregated by schema, so only the few distinct schemas are exploded.
    """
    event_name_sql = (
        "try_element_at(filter(entries, entry -> entry.key = 's@event_name'), -1).value"
    )
    schema_counts_df = (
        log_df.select(
            "seq",
            with_pushdown_barrier(parse_tagged_entries(F.col("msg_value"))).alias(
                "entries"
            ),
        )
        .filter("entries IS NOT NULL")
        .groupBy(
            F.coalesce(untag_string(F.expr(event_name_sql)), F.lit("")).alias(
                "event_name"
            ),
            F.expr("entries.key AS names"),
            F.expr("transform(entries.value, value -> left(value, 1)) AS initials"),
        )
        .agg(F.expr("count(*) AS messages"), F.expr("min(seq) AS first_seq"))
    )
    # A null name is a sentinel for the whole message, so one aggregation also yields event totals.
    counts_df = materialize(
        schema_counts_df.selectExpr(
            "*", "posexplode(array_append(names, NULL)) AS (place, name)"
        )
        .filter(
            "array_contains(slice(names, place + 2, size(names)), name) IS NOT TRUE"
        )
        .groupBy(
            "event_name",
            untag_string(F.col("name")).alias("field_name"),
            json_type(F.get("initials", "place")).alias("json_type"),
        )
        .agg(F.expr("sum(messages) AS messages"), F.expr("min(first_seq) AS first_seq"))
    )
    totals_df = counts_df.filter("field_name IS NULL").selectExpr(
        "event_name", "messages AS total"
    )
    fields_df = counts_df.filter("field_name IS NOT NULL")
    return (
        lookup(fields_df, totals_df, ["event_name"], rows_are_stored=True)
        .withColumn("share", F.col("messages") / F.col("total"))
        .select(
            "event_name", "field_name", "json_type", "messages", "share", "first_seq"
        )
    )


def daily_person_sketches(changes_df: DataFrame) -> DataFrame:
    """Return the change count and a mergeable HyperLogLog sketch of person IDs per arrival day."""
    # The sketch ignores empty strings, so IDs are hashed first.
    return changes_df.groupBy(
        clock.to_local_date("arrived_at").alias("arrival_day")
    ).agg(
        F.expr("count(*) AS changes"),
        F.hll_sketch_agg(F.xxhash64("person_id"), _SKETCH_BITS).alias("persons"),
    )


def estimate_active_persons(
    sketches_df: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct persons over trailing windows ending on each day that has a sketch."""
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg(if(age < {days}, persons, NULL))) AS persons_{days}d"
        for days in window_days
    )
    return (
        sketches_df.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
        )
        .groupBy(F.expr("date_add(arrival_day, age) AS arrival_day"))
        .agg(
            F.expr("sum(if(age = 0, changes, NULL)) AS changes"),
            *map(F.expr, estimate_exprs),
        )
        .filter("changes IS NOT NULL")
    )


def delivery_delay_percentiles(changes_df: DataFrame) -> DataFrame:
    """Estimate delivery delay percentiles per arrival day, with a rank error below 0.1%.

    The KLL sketch stores integers, so each percentile is an observed delay at full precision.
    """
    sketch_sql = "kll_sketch_agg_bigint(delay, 4000)"
    return (
        changes_df.select(
            clock.to_local_date("arrived_at").alias("arrival_day"),
            delivery_delay().alias("delay"),
        )
        .groupBy("arrival_day")
        .agg(
            F.expr("count(*) AS changes"),
            F.expr(
                f"kll_sketch_get_quantile_bigint({sketch_sql}, {_PERCENTILES_SQL}) AS percentiles"
            ),
            F.expr("max(delay) AS max_micros"),
        )
        .selectExpr(
            "arrival_day",
            "changes",
            "percentiles[0] AS p50_micros",
            "percentiles[1] AS p95_micros",
            "percentiles[2] AS p99_micros",
            "max_micros",
        )
    )


def find_hot_keys(changes_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the persons, cases and employers that account for at least ``min_share`` of changes.

    Results are approximate, but keys below half of that threshold are never returned.
    Frequent-item sketches need one pass and fixed memory, with no shuffle by key. A sketch of m
    items has an error below 3.5 / m of the total, here less than a fifth of ``min_share``.
    Per-task sketches are merged in two stages, so that no single task receives them all.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    unpivot_sql = (
        "stack(3, 'person', person_id, 'case', case_id, 'employer', employer_id)"
    )
    return (
        changes_df.selectExpr(f"{unpivot_sql} AS (key_type, key_value)")
        .groupBy("key_type", F.pmod(F.spark_partition_id(), _SKETCH_MERGE_BUCKETS))
        .agg(
            F.expr("count(*) AS changes"),
            F.expr(
                f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy("key_type")
        .agg(
            F.expr("sum(changes) AS total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .withColumn("items", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .selectExpr("key_type", "inline(items) AS (key_value, estimate)", "total")
        .filter(F.col("estimate") >= F.col("total") * min_share * 0.75)
    )
