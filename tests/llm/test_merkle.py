"""Tests for Merkle tree fingerprinting and diffing."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casewatch.llm import merkle
from casewatch.llm.merkle import build_tree, compare
from tests.llm.made_up import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support.results import collect_rows

TEXTS = st.text("ab. !#\n\ré", max_size=40).map(str.encode)


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_root_hash_reflects_equality_and_bytes_outside_diff_match(old, new):
    def bytes_outside_spans(text, spans):
        covered = {i for start, end in spans for i in range(start, end)}
        return sorted(byte for i, byte in enumerate(text) if i not in covered)

    similarity, removed, added = compare(build_tree(old), build_tree(new))
    assert (build_tree(old)[0] == build_tree(new)[0]) == (old == new)
    assert build_tree(old)[1] == len(old)
    assert bytes_outside_spans(old, removed) == bytes_outside_spans(new, added)
    assert (
        0 <= similarity <= 1
        and similarity == compare(build_tree(new), build_tree(old))[0]
    )


def test_locates_edit_and_preserves_other_section_hashes():
    paragraphs = [prose(n, 40) for n in range(200)]
    old = "\n".join(paragraphs).encode()
    paragraphs[90] = f"Something new. {paragraphs[90]}"
    new = "\n".join(paragraphs).encode()
    similarity, removed, [(start, end)] = compare(build_tree(old), build_tree(new))
    assert (
        not removed and new[start:end] == b"Something new. " and 0.99 < similarity < 1
    )
    old_hashes, new_hashes = (
        {section[0] for section in build_tree(text)[2]} for text in (old, new)
    )
    assert len(old_hashes) > 10 and len(new_hashes - old_hashes) <= 2


@pytest.mark.parametrize("alphabet", ["abcdefg  ", "春夏秋冬山川花鳥風月"])
def test_locates_edit_in_text_without_sentence_delimiters(alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=30_000))
    old = text.encode()
    new = f"{text[:9000]}NEW{text[9000:]}".encode()
    similarity, _, [(start, end)] = compare(build_tree(old), build_tree(new))
    assert "NEW" in new[start:end].decode() and 0.98 < similarity < 1
    assert build_tree(new)[1] == len(new)


def test_repeated_character_produces_at_most_two_leaves():
    for code_point in range(ord("0"), 0x800):
        _, _, [(_, _, [(_, _, leaves)])] = build_tree((chr(code_point) * 1000).encode())
        assert len(leaves) <= 2


def test_diffs_against_stored_tree_without_original_text(spark):
    stored = merkle.fingerprint_documents(
        make_documents(spark, ["One. Two.\nThree.", None])
    )
    actual = collect_by_id(
        merkle.compare_with_stored(stored.withColumn("text", F.lit("One. 2.\nThree.")))
    )
    assert actual[0]["removed"] == [{"start": 5, "end": 10}]
    assert actual[0]["added"] == [{"start": 5, "end": 8}]
    assert actual[1]["likeness"] == 0


def test_edge_case_documents(spark):
    docs = make_edge_case_documents(spark).withColumn("other", F.lit(prose(1)))
    rows = collect_rows(
        merkle.compare_versions(docs, {"first": "other", "same": "text"})
    )
    actual = {row["doc_id"]: row for row in rows}
    assert len(rows) == 12 and all(row["same"]["likeness"] == 1 for row in rows)
    assert (
        actual[4]["fingerprint"] == actual[5]["fingerprint"] != actual[6]["fingerprint"]
    )
    assert (
        actual[1]["fingerprint"]
        == actual[2]["fingerprint"]
        == actual[8]["first"]["fingerprint"]
    )
    assert actual[8]["first"]["likeness"] == 0


def test_empty_table(spark):
    assert (
        merkle.fingerprint_documents(make_documents(spark, [])).select("tree").collect()
        == []
    )


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_similarity_is_fraction_of_bytes_in_shared_sentences(old, new):
    def count_sentences(text):
        lines = text.splitlines(keepends=True)
        return Counter(
            s for line in lines for s in re.findall(rb"(?s).*?[.!?]\s+|.+", line)
        )

    shared_bytes = sum(
        map(len, (count_sentences(old) & count_sentences(new)).elements())
    )
    similarity, _, _ = compare(build_tree(old), build_tree(new))
    assert similarity == pytest.approx(
        2 * shared_bytes / len(old + new) if old + new else 1
    )
