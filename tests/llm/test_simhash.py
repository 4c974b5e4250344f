"""Tests for SimHash fingerprints, covering masks and near-duplicate grouping."""

import random
from itertools import combinations

import pytest

from casewatch.llm.covering import covering_masks, find_spanning_edges
from casewatch.llm.simhash import (
    fingerprint,
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from casewatch.sources.tables import create_local_table
from tests.llm import plain
from tests.llm.made_up import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support.results import collect_rows


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "Two\x0bWORDS",
        "a b c d",
        "É\xa0é \x1c x y z",
        "x " * 70_000,
        prose(1),
    ],
    ids=lambda text: repr(text[:9]),
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) % 2**64 == plain.simhash(text)


@pytest.mark.parametrize("fixed", [0, covering_masks(3)[6]])
def test_any_three_free_bits_are_excluded_by_some_mask(fixed):
    masks = covering_masks(3, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert len(masks) == 15 and all(
        mask != fixed and mask & fixed == fixed for mask in masks
    )
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, 3)
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(2)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(22), 6)) - 2**63 for _ in range(250)
    }
    fingerprints_df = create_local_table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    groups = {value: {value} for value in fingerprints}
    for a, b in find_spanning_edges(fingerprints_df, 3, bucket_size=8).collect():
        groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    expected = plain.hamming_components({value: value for value in fingerprints}, 3)
    assert {value: min(group) for value, group in groups.items()} == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_groups_match_brute_force_with_edit_chains_and_exact_duplicates(spark):
    words = prose(0, 300).split()
    texts = {n: prose("copy") for n in range(100, 200)}
    for step in range(60):
        words[step * 37 % 300] = f"edit{step}"
        texts[step * 7 % 60] = " ".join(words)
    rows_by_id = collect_by_id(find_near_duplicate_groups(make_documents(spark, texts)))
    fingerprints = {doc_id: row["fingerprint"] for doc_id, row in rows_by_id.items()}
    expected = plain.hamming_components(fingerprints, 3)
    assert {
        doc_id: row["component_id"] for doc_id, row in rows_by_id.items()
    } == expected
    assert {doc_id for doc_id, row in rows_by_id.items() if row["is_first"]} == set(
        expected.values()
    )


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    groups = find_near_duplicate_groups(docs)
    components = {
        doc_id: row["component_id"] for doc_id, row in collect_by_id(groups).items()
    }
    assert [components[doc_id] for doc_id in (1, 2, 4, 5, 6)] == [1, 1, 4, 4, 4]
    deduplicated = collect_rows(deduplicate_by_group(docs, groups))
    assert sorted(row["doc_id"] or 99 for row in deduplicated) == [1, 3, 3, 4, 7, 8, 99]
    assert (
        list(deduplicated[0]) == docs.columns
        and deduplicated[0]["fingerprint"] == "mine"
    )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert deduplicate_by_group(docs, find_near_duplicate_groups(docs)).collect() == []
