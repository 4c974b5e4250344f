"""Tests for phrase mining against a brute-force n-gram count."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewatch.llm import collocations
from casewatch.llm.collocations import rank_top_phrases, mine_phrases
from casewatch.llm.pair_tiles import count_pairs
from tests.llm.made_up import make_documents, make_edge_case_documents, prose


def iter_ngrams(words, max_size):
    sizes = range(1, min(max_size, len(words)) + 1)
    return (words[i : i + size] for size in sizes for i in range(len(words) - size + 1))


def brute_force_collocations(docs, min_count, max_words=5, percent=100):
    counts, words_per_lang = Counter(), Counter()
    for lang, text in docs.select("lang", "text").collect():
        lang = "und" if lang is None else lang
        for segment in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            words_per_lang[lang] += len(words)
            counts.update((lang, ngram) for ngram in iter_ngrams(words, max_words))
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    nested = {
        (lang, subphrase)
        for (lang, words), count in frequent.items()
        for subphrase in iter_ngrams(words, len(words) - 1)
        if 100 * count >= percent * counts[lang, subphrase]
    }
    rows = []
    for lang, words in frequent.keys() - nested:
        count, total = frequent[lang, words], words_per_lang[lang]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        prefix_count, suffix_count = min(
            splits, key=lambda split: 1000 * count * total // (split[0] * split[1])
        )
        score = 1000 * count * total // (prefix_count * suffix_count)
        rows.append(
            (
                lang,
                b" ".join(words).decode(),
                count,
                prefix_count,
                suffix_count,
                total,
                score,
            )
        )
    return sorted(rows)


def rank_per_language(rows, top_k):
    ranks = Counter()
    for lang, *values in sorted(
        rows, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *values


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_matches_brute_force_with_broadcast_disabled(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.casewatch.broadcastBytes", "0")
    texts = [prose(0, 40) if n % 3 == 0 else prose(n, 200) for n in range(150)]
    texts += [
        "ha ha\tha ha ha ha HA; ha!ha",
        "Él ka, él Ka:Él  KA",
        "x" * 999 + " y",
    ] * 6
    lang_col = F.expr(
        "get(array('a b', '', NULL), int(doc_id div 3 % 2 * (doc_id % 3)))"
    )
    docs = make_documents(spark, texts).withColumn("lang", lang_col).repartition(3)
    phrases = mine_phrases(
        docs, 3, max_words=4, nested_percent=70, tile_bits=2, head_bytes=900
    )
    expected = brute_force_collocations(docs, 3, max_words=4, percent=70)
    assert collect_sorted_rows(phrases) == expected
    top_phrases = rank_top_phrases(phrases, 25).select(
        "lang", "rank", *phrases.columns[1:]
    )
    assert collect_sorted_rows(top_phrases) == sorted(rank_per_language(expected, 25))


def test_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_rows(
        mine_phrases(docs, min_count=2, max_words=3)
    ) == brute_force_collocations(docs, 2, 3)


@pytest.mark.parametrize("texts", [[], [None, "", "...", "all words are rare"]])
def test_returns_empty_when_no_phrase_meets_min_count(spark, texts):
    result = rank_top_phrases(
        mine_phrases(make_documents(spark, texts), min_count=2, max_words=3), 10
    )
    assert result.isEmpty() and {"rank", "phrase", "score"} < set(result.columns)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    count = 10**12 + 1
    total = 3 * 10**14 + 7
    prefix_count = 3 * 10**12 + 3
    suffix_count = 10**13 - 1
    counts = spark.sql(
        f"SELECT {count} AS count, {total} AS n, array({prefix_count}, {count}) AS heads, array({count}, {suffix_count}) AS tails"
    )
    (weakest_split,) = counts.select(F.expr(collocations._WEAKEST_SPLIT_SQL)).first()
    assert weakest_split.score == 1000 * count * total // (prefix_count * suffix_count)


@pytest.mark.parametrize("tile_bits", [4, 8])
def test_dense_and_sparse_tiles_count_every_pair(tile_bits):
    left, right = np.random.default_rng(0).zipf(1.2, (2, 100_000)) % 2**36
    actual = zip(
        *(column.tolist() for column in count_pairs(left, right, tile_bits)),
        strict=True,
    )
    expected = Counter(zip(left.tolist(), right.tolist(), strict=True))
    assert sorted(actual) == sorted((*pair, count) for pair, count in expected.items())
