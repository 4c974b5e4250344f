"""Tests for tokenization and sequence packing, using the raw tokenizer and best fit as references."""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casewatch.llm import configurations
from casewatch.llm.packing import assemble_sequences, pack_sequences
from casewatch.llm.tokens import Encoder, Vocabulary, tokenize
from casewatch.sources.tables import create_local_table
from tests.llm.made_up import make_documents, make_edge_case_documents, prose

LENGTHS_SCHEMA = "doc_id bigint, piece int, length bigint"


def path_of(tokenizer_name):
    return f"{os.environ['TOKENIZER_DIR']}/{tokenizer_name}.json"


def reference_pieces(docs, tokenizer_name, eos_id, capacity):
    tokenizer = Tokenizer.from_file(path_of(tokenizer_name))
    pieces = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces[doc_id, piece, start, len(chunk), chunk.tobytes()] += 1
    return pieces


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def remaining_capacity_after_best_fit(sizes, capacities):
    capacities = sorted(capacities)
    for size in sorted(sizes, reverse=True):
        insort(capacities, capacities.pop(bisect_left(capacities, size)) - size)
    return capacities


def get_bin_assignments(plan, n_items):
    ends = [*(run.first_item for run in plan[1:]), n_items]
    return [
        run.first_bin + i // run.per_bin
        for run, end in zip(plan, ends, strict=False)
        for i in range(end - run.first_item)
    ]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_edge_case_documents_round_trip_through_packing(spark, name, by_word):
    docs = make_edge_case_documents(spark)
    pieces = tokenize(
        docs, Vocabulary(path_of(name), 7, by_word), capacity=256, cached_words=50
    )
    unpacked = Counter()
    for sequence in assemble_sequences(pack_sequences(pieces, capacity=256)).collect():
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 256
        for offset, doc_id, piece, length in sequence.pieces:
            ids = bytes(sequence.ids[4 * offset : 4 * (offset + length)])
            unpacked[doc_id, piece, piece * 256, length, ids] += 1
    assert unpacked == reference_pieces(docs, name, 7, 256)


def test_duplicate_rows_get_distinct_slots_and_packing_is_deterministic(spark):
    rng = random.Random(1)
    rows = [(0, 0, 37)] * 1000 + [(n, 0, rng.randint(1, 100)) for n in range(1, 2000)]
    pieces = create_local_table(spark, rows, LENGTHS_SCHEMA).selectExpr(
        "*", "'mine' AS rank", "'mine' AS address", "'old' AS offset"
    )
    packed = pack_sequences(pieces, capacity=100, n_groups=40).collect()
    assert Counter(row[:5] for row in packed) == Counter(
        (*row, "mine", "mine") for row in rows
    )
    remaining = remaining_capacity_after_best_fit(
        [length for _, _, length in rows], [100] * len(rows)
    )
    assert (
        count_sequences(packed, 100)
        <= sum(capacity < 100 for capacity in remaining) + len(rows) / 40
    )
    assert sorted(packed) == sorted(
        pack_sequences(pieces.repartition(7), 100, n_groups=40).collect()
    )


def test_handles_empty_input_and_rejects_invalid_input(spark):
    vocabulary = Vocabulary(path_of("word_bpe_49k"), 1, by_word=True)
    assert assemble_sequences(
        pack_sequences(tokenize(make_documents(spark, []), vocabulary))
    ).isEmpty()
    for length in (None, 0, 4097):
        with pytest.raises(ValueError, match="lengths from 1 to 4096"):
            pack_sequences(create_local_table(spark, [(1, 0, length)], LENGTHS_SCHEMA))
    with pytest.raises(ValueError, match="drops white space"):
        tokenize(
            make_documents(spark, []),
            Vocabulary(path_of("byte_bpe_50k"), 1, by_word=True),
        )


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Tokenizer.from_file(path_of("word_bpe_49k")).to_str(), cached_words=20
    )


EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x01\x1c\x85\xa0́Σe's.1",
    "<|endoftext|>",
    "'ll",
    prose(1, 3),
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    utf8_texts = [text.encode() for text in texts]
    for per_word_ids, full_text_ids in zip(
        encoder.by_word(utf8_texts), encoder.whole(utf8_texts), strict=True
    ):
        assert per_word_ids.tolist() == full_text_ids.tolist()


def test_rounds_up_sizes_within_equal_cardinality_groups():
    assert configurations.round_up_sizes({9: 1, 8: 3, 5: 2, 4: 4}, 4) == {
        9: 3,
        8: 3,
        4: 4,
    }


def test_configurations_are_optimal_where_greedy_packing_is_not():
    # Best-fit decreasing uses 11/9 of the optimal bin count here, and greedily choosing the fullest bin is no better.
    for histogram, capacity, optimum in (
        ({51: 600, 27: 600, 26: 600, 23: 1200}, 100, 900),
        ({44: 3000, 33: 3000, 28: 2000, 23: 3000, 22: 2000}, 100, 4000),
    ):
        sizes = sorted(Counter(histogram).elements(), reverse=True)
        bins = get_bin_assignments(
            configurations.plan_configurations(histogram, capacity), len(sizes)
        )
        assert max(bins) + 1 == optimum and np.bincount(bins, sizes).max() <= capacity


@settings(deadline=None)
@given(st.lists(st.integers(8, 60), min_size=1, max_size=200), st.integers(1, 20))
def test_original_sizes_fit_plan_built_from_rounded_sizes(sizes, n_groups):
    plan = configurations.plan_configurations(
        configurations.round_up_sizes(Counter(sizes), n_groups), 60
    )
    loads = np.bincount(
        get_bin_assignments(plan, len(sizes)), sorted(sizes, reverse=True)
    )
    assert 0 < loads.min() and loads.max() <= 60


@given(
    st.lists(st.integers(1, 20), max_size=80), st.lists(st.integers(0, 29), max_size=20)
)
def test_best_fit_plan_matches_sequential_best_fit(sizes, gaps):
    sizes, capacities = sorted(sizes, reverse=True), sorted(gaps) + [30] * len(sizes)
    remaining = capacities.copy()
    plan = configurations.plan_best_fit(Counter(sizes), Counter(gaps), 30)
    for size, bin_index in zip(
        sizes, get_bin_assignments(plan, len(sizes)), strict=True
    ):
        remaining[bin_index] -= size
    assert sorted(remaining) == remaining_capacity_after_best_fit(sizes, capacities)
