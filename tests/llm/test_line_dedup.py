"""Tests for line deduplication and its Bloom filters."""

import random

import numpy as np
import pytest

from casewatch.llm import bloom, corpus
from casewatch.llm.line_dedup import dedup_lines, find_candidate_lines
from casewatch.operators.skew import BROADCAST_SETTING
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
    ("filter_bytes", "broadcast"), [(1 << 20, "1000000"), (8, "0")]
)
def test_matches_reference_regardless_of_filter_size_and_join_strategy(
    spark, settings, filter_bytes, broadcast
):
    settings(BROADCAST_SETTING, broadcast)
    rng = random.Random(1)
    line_pool = [
        "Menu",
        " menu\t\r",
        "MENU\x0b",
        "É",
        "é",
        "\xa0menu",
        "",
        "  ",
        *map(str, range(40)),
    ]
    texts = {
        n: "\n".join(rng.choices(line_pool, k=rng.randint(1, 6))) for n in range(40)
    }
    actual = collect_by_id(
        dedup_lines(
            make_documents(spark, texts), min_documents=4, filter_bytes=filter_bytes
        )
    )
    for doc_id, expected_lines in plain.reference_line_dedup(texts, 4).items():
        assert actual[doc_id]["text"] == "\n".join(expected_lines)
        assert actual[doc_id]["n_lines"] - actual[doc_id]["n_dropped"] == len(
            expected_lines
        )


def test_uses_document_frequency_and_can_keep_first_occurrence(spark):
    texts = {7: "x\nAds\nads", 8: "ADS\néé", 9: "own\nown\nown\nads\néé", 10: "éé"}
    cleaned = dedup_lines(
        make_documents(spark, texts), min_documents=3, min_chars=3, keep_first=True
    )
    actual = {doc_id: row["text"] for doc_id, row in collect_by_id(cleaned).items()}
    assert actual == {7: "x\nAds", 8: "éé", 9: "own\nown\nown\néé", 10: "éé"}


def test_bloom_filter_flags_all_duplicates_across_tasks_with_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    rows = [(value,) for value in [*hashes.tolist(), *hashes[:500].tolist()]]
    duplicate_filter = bloom.build_duplicate_filter(
        create_local_table(spark, rows, "hash bigint"), 1 << 20
    )
    is_candidate = bloom.may_be_duplicate(duplicate_filter, hashes)
    assert is_candidate[:500].all() and is_candidate[500:].mean() < 0.02


def test_prefilter_excludes_most_unique_lines_from_shuffle(spark):
    docs = make_documents(spark, [f"{prose(n, 20)}\nfooter" for n in range(300)])
    candidates = find_candidate_lines(
        corpus.select_with_key(docs, text=corpus.text_bytes()), 1, 1 << 20
    )
    assert 300 <= candidates.count() < 310


def test_edge_case_documents(spark):
    cleaned = dedup_lines(make_edge_case_documents(spark), min_documents=3)
    rows = collect_rows(cleaned)
    actual = {
        row["doc_id"]: (row["text"], row["n_lines"], row["n_dropped"]) for row in rows
    }
    assert len(rows) == 12 and {row["lines"] for row in rows} == {"mine"}
    assert actual[1] == actual[2] == ("", 1, 1)
    assert actual[4] == actual[5] == ("", 1, 0)
    assert actual[6] == (" \n\t\n", 3, 0)
    assert actual[8] == (prose(8, 60_000), 1, 0)


def test_empty_table(spark):
    assert (
        dedup_lines(make_documents(spark, [])).select("text", "n_dropped").collect()
        == []
    )
