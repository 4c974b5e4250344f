"""Test that skew-safe operators match reference implementations and distribute skewed data."""

from collections import Counter
from random import Random
from statistics import median as plain_median

import pytest
from pyspark.sql import functions as F

from casewatch.operators import ordered, quantiles
from casewatch.operators.components import connected_components
from casewatch.operators.skew import BROADCAST_SETTING, lookup
from casewatch.operators.state_graph import compute_terminal_routes
from casewatch.sources.scratch import materialize
from casewatch.sources.tables import create_local_table
from tests.support import plain_graphs
from tests.support.results import assert_same_rows, collect_rows

SCHEMA = "key string, coarse int, id int, value int"


def make_skewed_rows(count=3000):
    """Generate rows with about a third on one hot key, mostly tied on the first sort column."""
    rng = Random(1)
    keys = ["hot"] * 100 + [""] * 20 + [f"k{n}" for n in range(180)]
    values = [None] * 60 + [-5, 0, 3, 8]
    return [
        (rng.choice(keys), rng.choice([None, 1, 1, 1, 2]), n, rng.choice(values))
        for n in range(count)
    ]


def reference_scans(rows):
    rows = sorted(rows, key=lambda row: (row[1] or 0, row[2]))
    non_null_values = [
        (index, row[3]) for index, row in enumerate(rows) if row[3] is not None
    ]
    for index, row in enumerate(rows):
        preceding = [
            value for value_index, value in non_null_values if value_index < index
        ]
        following = [
            value for value_index, value in non_null_values if value_index > index
        ]
        yield {
            "id": row[2],
            "previous": preceding[-1] if preceding else None,
            "next": following[0] if following else None,
            "greatest": max(preceding, default=None),
            "running": sum(preceding),
            "total": (
                sum(value for _, value in non_null_values) if non_null_values else None
            ),
        }


@pytest.mark.parametrize(
    ("keys", "count"), [(["key"], 3000), ([], 3000), (["key"], 20), (["key"], 0)]
)
def test_scans_match_sequential_reference_per_key(spark, settings, keys, count):
    settings("spark.sql.windowExec.buffer.in.memory.threshold", "8")
    rows = make_skewed_rows(count)
    scanned = ordered.prepare_ordered_rows(
        create_local_table(spark, rows, SCHEMA), keys, ["coarse", "id"]
    ).scan(
        previous=ordered.previous_non_null("value"),
        next=ordered.next_non_null("value"),
        greatest=ordered.max_before("value"),
        running=ordered.sum_before("value"),
        total=ordered.sum_over_key("value"),
    )
    groups = (
        [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]
        if keys
        else [rows]
    )
    expected = [row for group in groups for row in reference_scans(group)]
    assert_same_rows(
        collect_rows(scanned.rows.drop("key", "coarse", "value")), expected
    )


def test_slice_size_shrinks_with_more_shuffle_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", "1000")
    skewed_df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    prepared = ordered.prepare_ordered_rows(skewed_df, ["key"], ["id"])
    assert (
        prepared.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 300_000 / 1000
    )
    numbered_df = prepared.scan(number=ordered.sum_before(F.lit(1))).rows
    assert numbered_df.filter("number <> if(key = -1, id div 3, 0)").isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_without_broadcast_matches_regular_join(spark, settings, how):
    settings(BROADCAST_SETTING, "0")
    skewed_df = create_local_table(
        spark, [*make_skewed_rows(), (None, 0, 0, 0)], SCHEMA
    )
    lookup_df = create_local_table(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), ("other", 4), (None, 5)],
        "key string, extra int",
    )
    assert_same_rows(
        collect_rows(lookup(skewed_df, lookup_df, ["key"], how)),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_lookup_distributes_identical_rows_across_partitions(spark, settings):
    settings(BROADCAST_SETTING, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    duplicates_df = spark.range(20_000).selectExpr("1L AS id")
    partition_ids = (
        lookup(duplicates_df, spark.range(5), ["id"])
        .select(F.spark_partition_id())
        .collect()
    )
    assert max(Counter(partition_ids).values()) < 0.45 * len(partition_ids) == 9000


def test_quantiles_are_exact(spark):
    rows = [
        (key, n * 7 % 1000 if coarse else None)
        for key, coarse, n, _ in make_skewed_rows()
    ]
    ranked_df = quantiles.rank_values(
        create_local_table(spark, rows, "key string, value int"), ["key"], "value"
    )
    quantiles_df = ranked_df.groupBy("key").agg(
        quantiles.quantile("value", 90), quantiles.median("value")
    )
    for key, p90, median in quantiles_df.collect():
        values = sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        assert p90 == next(
            value
            for rank, value in enumerate(values, 1)
            if rank * 10 >= len(values) * 9
        )
        assert median == plain_median(values)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_connected_components_handles_chains_stars_and_cycles(
    spark, settings, broadcast_bytes
):
    settings(BROADCAST_SETTING, broadcast_bytes)
    chain_length = 10 if broadcast_bytes == "0" else 500
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(chain_length)] + [
        ("hub", f"spoke{n}") for n in range(200)
    ]
    edges += [("", "x"), ("x", "y"), ("y", ""), ("x", ""), ("alone", "alone")]
    labels_df = connected_components(
        create_local_table(spark, edges, "a string, b string")
    )
    components = labels_df.groupBy("component").agg(F.collect_list("vertex")).collect()
    assert {
        frozenset(vertices) for _, vertices in components
    } == plain_graphs.components(edges)


@pytest.mark.parametrize("max_core_states", [500, 3])
def test_terminal_routes_handle_cycles_dead_ends_and_rare_states(
    spark, max_core_states
):
    transition_counts = {
        ("a", "b"): 100_000,
        ("b", "a"): 100_000,
        ("b", "b"): 7,
        ("b", "c"): 3,
        ("a", "AVSLUTTET"): 1,
    }
    transition_counts |= {
        ("c", "TIL_INFOTRYGD"): 5,
        ("c", "dead end"): 1,
        ("c", "trap"): 1,
        ("c", "ring"): 1,
        ("c", "a"): 2,
    }
    transition_counts |= {
        ("trap", "trap"): 4,
        ("ring", "ring 2"): 1,
        ("ring 2", "ring"): 1,
        ("AVSLUTTET", "a"): 9,
    }
    for n in range(30):
        transition_counts |= {
            ("c", f"rare {n}"): 1,
            (f"rare {n}", ("a", "trap", "AVSLUTTET")[n % 3]): 1,
        }
    counts_df = create_local_table(
        spark,
        [(*transition, n) for transition, n in transition_counts.items()],
        "from_state string, to_state string, moves bigint",
    )
    routes_df = compute_terminal_routes(materialize(counts_df), max_core_states)
    assert_same_rows(
        collect_rows(routes_df), plain_graphs.terminal_routes(transition_counts)
    )
