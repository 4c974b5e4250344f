"""Tests for latent space fitting and benchmark contamination detection."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casewatch.llm import corpus
from casewatch.llm.decontamination import (
    CorpusStatistics,
    BenchmarkIndex,
    MatchThresholds,
    WordIndex,
    detect_contamination,
    lcs_length,
)
from casewatch.llm.latent import N_TERMS, PASSAGE_WORDS, fit_latent_space, to_term_ids
from casewatch.llm.passages import Passages, prepare_benchmark_items
from casewatch.sources.tables import create_local_table
from tests.llm.made_up import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support.results import collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_ID_LISTS = st.lists(st.integers(0, 3), max_size=40)


def replace_every_nth_word(text, interval):
    return " ".join(
        f"other{i}" if i % interval == 1 else w for i, w in enumerate(text.split())
    )


@given(WORD_ID_LISTS, WORD_ID_LISTS)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[i])
            )
    assert lcs_length(left, right) == row[-1]


def test_latent_space_approximates_exact_svd(spark):
    rng = np.random.default_rng(0)
    terms = rng.integers(1, 40, (400, PASSAGE_WORDS)) + 30 * rng.integers(
        0, 20, (400, 1)
    )
    rows = [(row, 1.0) for row in terms.tolist()]
    df = create_local_table(spark, rows, "terms array<int>, weight double")
    idf = np.ones(N_TERMS, np.float32)
    space = fit_latent_space(df.repartition(3), idf, np.arange(1, 610), rank=20)
    expected = np.linalg.svdvals([np.bincount(row, minlength=610) for row in terms])[
        :20
    ]
    assert np.linalg.svdvals(space.project(terms)[0]) == pytest.approx(
        expected, rel=0.01
    )


def test_high_recall_and_no_false_positives_with_more_items_than_dimensions(spark):
    rng = random.Random(0)
    items = [prose(f"item{n}", rng.randint(12, 90)) for n in range(600)]
    texts = [prose(n, 400) for n in range(400)]
    for n, item in enumerate(items[:300]):
        leak = item.upper() if n < 150 else replace_every_nth_word(item, 6)
        texts.append(f"{prose(-n, n % 70)} {leak} {prose(f'after{n}', n % 50)}")
    benchmark = create_local_table(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    actual = collect_by_id(
        detect_contamination(
            make_documents(spark, texts), benchmark, block_passages=700
        )
    )
    detected = [actual[400 + n]["item_ids"] == [n] for n in range(300)]
    assert all(detected[:150]) and sum(detected[150:]) >= 0.95 * 150
    assert not any(actual[doc_id]["contaminated"] for doc_id in range(400))


def test_detects_all_leaks_in_large_benchmark_of_mixed_length_items(spark):
    sizes = [8 + n % 7 if n % 2 else 15 + n % 75 for n in range(4000)]
    items = [prose(f"item{n}", size) for n, size in enumerate(sizes)]
    # Synthetic items with words that occur in no other item, so the latent space represents them poorly.
    items[:40] = [" ".join(f"w{n}x{i}" for i in range(8 + n)) for n in range(40)]
    leaks = [
        replace_every_nth_word(item, 6) if n % 4 == 0 and n > 40 else item
        for n, item in enumerate(items)
    ]
    texts = [
        f"{prose(n, n % 70)} {leaks[n]} {prose(f'after{n}', n % 50)}"
        for n in range(600)
    ]
    benchmark = create_local_table(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    actual = collect_by_id(
        detect_contamination(make_documents(spark, texts), benchmark)
    )
    assert sum(n in actual[n]["item_ids"] for n in range(600)) == 600


def test_word_index_candidates_cover_all_brute_force_matches():
    rng = random.Random(0)

    def random_text(n_words):
        return " ".join(f"w{rng.randrange(60)}" for _ in range(n_words)).encode()

    terms = Passages([random_text(8 + n % 25) for n in range(100)]).terms()
    passages = Passages([random_text(1500)])
    sizes = np.count_nonzero(terms, axis=1)
    words = to_term_ids(passages.hashes).tolist()
    min_matches = np.maximum(sizes // 3, 4)
    idf = np.append(0, 1 + np.random.default_rng(0).random(N_TERMS - 1))
    candidates = set(
        WordIndex(np.arange(len(terms)), terms, min_matches, idf).candidates(passages)
    )
    expected_windows = [
        {(position, query) for position in range(start, start + 2 * sizes[query])}
        for query, row in enumerate(terms.tolist())
        for start in range(len(words))
        if lcs_length(row, words[start : start + 2 * sizes[query]])
        >= min_matches[query]
    ]
    assert expected_windows and all(window & candidates for window in expected_windows)


@pytest.mark.parametrize(("n_items", "least_latent"), [(150, 0.8), (2000, 0)])
def test_candidate_recall_against_all_pairs_verification(spark, n_items, least_latent):
    items = [prose(f"item{n}", 8 + n * 7 % 60) for n in range(n_items)]
    parts = (item.rsplit(" ", 4) for item in items[:33])
    leaks = (
        " ".join([replace_every_nth_word(q, (99, 6, 3)[n % 3]), *a])
        for n, (q, *a) in enumerate(parts)
    )
    texts = [
        f"{prose(n, n % 23)} {leak} {prose(-n, 5)}" for n, leak in enumerate(leaks)
    ]
    docs = make_documents(spark, [*texts, *map(prose, range(300))])
    block = corpus.materialize(
        prepare_benchmark_items(
            create_local_table(spark, list(enumerate(items)), BENCHMARK_SCHEMA), 3
        )
    )
    corpus_stats = CorpusStatistics(
        corpus.select_with_key(docs, text=corpus.text_bytes()), 10_000, 4096
    )
    index = BenchmarkIndex(
        block.toArrow(), corpus_stats.space_for(block, 192), MatchThresholds()
    )
    passages = Passages([text.encode() for text in texts])

    def verify_pairs(candidates):
        return {leak[:2] for leak in index.confirm(passages, candidates)}

    expected = verify_pairs(
        product(passages.starts.tolist(), range(len(index.is_latent)))
    )
    cosine_matches = verify_pairs(index.by_cosine.candidates(passages))
    actual = cosine_matches | verify_pairs(index.by_words.candidates(passages))
    assert len(expected) >= 30 and len(actual & expected) >= 0.9 * len(expected)
    assert len(cosine_matches) >= least_latent * len(expected)


def test_short_items_unsegmented_scripts_and_shared_instructions(spark):
    # These questions are synthetic test data.
    novel_item = "Who wrote the novel Pride and Prejudice?"
    planet_item = "Which planet of our system has most moons?"
    chinese_item = "小明有五个苹果，他给了小红两个，请问小明还剩几个苹果？"
    shared_instruction = prose("instruction", 70)
    unique_instruction = prose("lone", 32)
    items = [
        novel_item,
        planet_item,
        chinese_item,
        "Define entropy",
        f"{unique_instruction} {prose('own', 32)}",
    ]
    items += [f"{shared_instruction} {prose(f'question{n}', 20)}" for n in range(4)]
    items += [f"{shared_instruction} What is {n} squared?" for n in range(3)]
    expected = {
        novel_item: [0],
        f"{prose(1)} {novel_item.upper()} {prose(2)}": [0],
        novel_item.replace("wrote", "filmed"): [],
        f"{prose(3)} {planet_item.replace('our', 'this')}": [1],
        f"今天的练习：{chinese_item}答案是三个。": [2],
        "今天天气很好，小明和小红一起去公园散步。": [],
        "define ENTROPY.": [3],
        f"We define entropy below. {prose(4)}": [],
        f"{unique_instruction} {prose(5)}": [],
        f"{shared_instruction} {prose(6)}": [],
        f"{prose(7)} {prose('question2', 20)}": [7],
        f"{shared_instruction} What is 1 squared?": [10],
    }
    docs = make_documents(spark, [*expected, *map(prose, range(10, 60))])
    actual = collect_by_id(
        detect_contamination(
            docs, create_local_table(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
        )
    )
    assert [actual[n]["item_ids"] for n in range(62)] == [
        *expected.values(),
        *[[]] * 50,
    ]


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = prose("question", 30)
    benchmark = create_local_table(
        spark, [(1, question, "Forty-two")], f"{BENCHMARK_SCHEMA}, answer string"
    )
    paraphrase = replace_every_nth_word(question, 3)
    reordered = " ".join(sorted(question.split()))
    texts = [
        f"{paraphrase} It is forty two.",
        paraphrase,
        f"{prose(1)} forty two",
        f"{reordered} forty two",
    ]
    actual = collect_by_id(
        detect_contamination(
            make_documents(spark, [*texts, *map(prose, range(50))]), benchmark
        )
    )
    assert [doc_id for doc_id, row in actual.items() if row["contaminated"]] == [0]


def test_edge_case_documents_and_items(spark):
    suffix = prose(8, 60_000)[-200:]
    prefix = prose(1)[:150]
    items = [(1, suffix), (2, prefix), (2, prefix), (None, prose(9))]
    items += [(3, None), (4, ""), (5, "ka")]
    rows = collect_rows(
        detect_contamination(
            make_edge_case_documents(spark),
            create_local_table(spark, items, BENCHMARK_SCHEMA),
        )
    )
    leaks = {row["doc_id"]: row["item_ids"] for row in rows if row["contaminated"]}
    assert len(rows) == 12 and leaks == {1: [2], 2: [2], 8: [1], None: []}


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, prose(1))]), ([prose(1)], []), ([], [])]
)
def test_empty_tables(spark, texts, items):
    result = detect_contamination(
        make_documents(spark, texts), create_local_table(spark, items, BENCHMARK_SCHEMA)
    )
    assert [row.contaminated for row in result.collect()] == [False] * len(texts)
