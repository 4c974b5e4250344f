"""Tests for resampling data sources to target mixture weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from casewatch.llm import queries
from casewatch.llm.mixing import apply_mix, round_robin_weights, named_weights, plan_mix
from tests.llm.made_up import make_documents, make_edge_case_documents
from tests.llm.plain import split_words
from tests.support.results import assert_same_rows, collect_rows


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 400, "a": 10, "b": 100, "é": 440, None: 50}
    docs = make_documents(
        spark, ["w " * size for size in sizes.values()], list(sizes).__getitem__
    )
    targets = dict(
        plan_mix(docs, round_robin_weights([1, 2, 3]))
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx({"B": 260, "a": 30, "b": 300, "é": 260, None: 150})


def test_skewed_source_meets_target_regardless_of_partitioning(spark):
    texts = ["w " * (1 + doc_id * 7 % 40) for doc_id in range(3000)]
    docs = make_documents(
        spark, texts, lambda doc_id: "hot" if doc_id % 5 else f"s{doc_id % 3}"
    )
    weights = named_weights({"hot": 7, "s0": 0, "s1": 1}, default=9)
    plan = collect_rows(plan_mix(docs, weights))
    assert_same_rows(collect_rows(plan_mix(docs.repartition(7), weights)), plan)
    for source, allowed_copies in {
        "hot": {0, 1},
        "s0": {0},
        "s1": {1, 2},
        "s2": {3},
    }.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert {row["copies"] for row in source_rows} <= allowed_copies
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - source_rows[0]["target"]
            )
            < 40
        )


def test_edge_case_documents_are_emitted_as_planned(spark):
    docs = make_edge_case_documents(spark)
    plan = plan_mix(docs, named_weights({"books": 0}, default=1))
    plan_rows = collect_rows(plan)
    mixed_rows = collect_rows(apply_mix(docs, plan))
    assert sum(row["n_rows"] for row in plan_rows) == 12
    assert Counter(row["doc_id"] for row in mixed_rows) == {
        1: 6,
        2: 3,
        3: 6,
        4: 3,
        5: 3,
        7: 3,
        None: 6,
    }
    assert sorted(row["copy"] for row in mixed_rows if row["doc_id"] == 2) == [1, 2, 3]
    assert {row["size"] for row in mixed_rows} == {"mine"}


def test_duplicate_rows_meet_target_and_match_reference_systematic_sampling(
    spark, tmp_path
):
    distinct_docs = make_documents(
        spark, ["w " * (1 + n % 9) for n in range(2000)], lambda _: "b"
    )
    duplicate_docs = make_documents(
        spark, ["w " * 10] * 1000, lambda _: "a"
    ).withColumn("doc_id", F.lit(7))
    docs = distinct_docs.union(duplicate_docs)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mix_df = queries.source_mix(spark, str(tmp_path))
    assert mix_df.columns == ["doc_id", "size", "source_size", "target", "taken"]
    source_totals = (
        mix_df.groupBy("target")
        .agg(F.sum("taken"), F.count("*"))
        .orderBy("target")
        .collect()
    )
    assert [n_rows for _, _, n_rows in source_totals] == [1000, 2000]
    assert all(
        abs(sampled_size - target) <= 10 for target, sampled_size, _ in source_totals
    )

    plan = plan_mix(docs, queries.SOURCE_WEIGHTS)
    word_counts = Counter()
    for source, text in apply_mix(docs, plan).select("source", "text").collect():
        word_counts[source] += len(split_words(text))
    assert [word_counts["a"], word_counts["b"]] == [
        sampled_size for _, sampled_size, _ in source_totals
    ]

    positions = {}
    offset = F.expr(f"pmod(xxhash64(0, stratum), {2**24})")
    sorted_plan = plan.withColumn("offset", offset).orderBy(
        "size", F.expr("xxhash64(0, id, variant)")
    )
    for row in sorted_plan.collect():
        start = positions.get(row.source, row.offset)
        positions[row.source] = start + row.n_rows * round(
            row.target / row.source_size * 2**24
        )
        assert row.copies == positions[row.source] // 2**24 - start // 2**24


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert apply_mix(docs, plan_mix(docs, round_robin_weights([1]))).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        named_weights({"web": -1})
