"""Tests for pruned BM25 search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from casewatch.llm.lexical_search import Bm25Params, search
from casewatch.llm.norm_buckets import NormBucket, TopKRanking
from casewatch.sources.tables import create_local_table
from tests.llm.made_up import make_documents, make_edge_case_documents, prose

ITEMS_SCHEMA = "item_id bigint, text string"


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(docs, items, k=20, k1=12, b=25):
    doc_terms = [
        (row.doc_id, count_terms(row.text))
        for row in docs.select("doc_id", "text").collect()
    ]
    doc_terms = [(doc_id, tf, tf.total()) for doc_id, tf in doc_terms if tf]
    total_len = sum(doc_len for _, _, doc_len in doc_terms)
    doc_freqs = Counter(term for _, tf, _ in doc_terms for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    expected = Counter()
    for item_id, text in set(map(tuple, items.select("item_id", "text").collect())):
        query_terms, scored = count_terms(text), []
        for doc_id, tf, doc_len in doc_terms:
            length_norm = 100 - b + b * doc_len * len(doc_terms) // total_len
            score = sum(
                query_tf
                * idf[term]
                * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term, query_tf in query_terms.items()
                if term in tf
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(
            sorted(scored, key=lambda s: s[:3])[:k], 1
        ):
            expected[item_id, rank, doc_id, -score] += 1
    return expected


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_breaks_ties_by_doc_id_across_blocks_and_buckets(spark):
    texts = [prose(0, 30) if n % 3 == 0 else prose(n, 1 + n % 70) for n in range(600)]
    docs = make_documents(spark, texts).repartition(5)
    queries = [
        prose(0, 30),
        prose(0, 4),
        "ka ka ka lo",
        *(prose(n, 6) for n in range(1, 12)),
    ]
    items = create_local_table(spark, list(enumerate(queries)), ITEMS_SCHEMA)
    result = search(
        docs, items, k=7, scoring=Bm25Params(9, 75), block_bytes=400, bucket_size=8
    )
    assert collect_row_counts(result) == brute_force_bm25(docs, items, k=7, k1=9, b=75)


def test_edge_case_documents_and_queries(spark):
    queries = [
        (1, prose(1, 12)),
        (1, prose(1, 12)),
        (1, prose(3, 9)),
        (None, prose(9, 20)),
        (2, None),
        (3, "?! ..."),
        (4, "unheard"),
        (5, "\U0001f600 İß́"),
        (6, prose(8, 20_000)),
    ]
    items = create_local_table(spark, queries, ITEMS_SCHEMA).selectExpr(
        "*", "0 AS rank", "0 AS doc_id"
    )
    docs = make_edge_case_documents(spark)
    assert collect_row_counts(search(docs, items, k=6)) == brute_force_bm25(
        docs, items, k=6
    )


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_empty_tables(spark, n_docs, n_items):
    items = create_local_table(spark, [(1, "ka")] * n_items, ITEMS_SCHEMA)
    result = search(make_documents(spark, ["ka lo"] * n_docs), items)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert result.isEmpty()


def test_bounds_prune_low_norm_buckets_and_most_remaining_vectors():
    rng = np.random.default_rng(0)
    scales = np.geomspace(10**6, 10**3, 4000)[:, None]
    dense = ((rng.random((4000, 50)) < 0.1) * rng.random((4000, 50)) * scales).astype(
        np.int64
    )
    weights = rng.integers(1, 5000, 50)
    norms = np.sqrt(dense**2 @ weights)
    terms = np.arange(8)
    counts = rng.integers(1, 3, 8)
    ranking = TopKRanking(terms, counts, weights[terms], k=5)
    n_visited = 0
    for ids in np.argsort(-norms).reshape(-1, 100):
        if ranking.least_norm <= norms[ids[0]]:
            rows, columns = np.nonzero(dense[ids])
            row_offsets = np.searchsorted(rows, np.arange(101))
            ranking.visit(
                NormBucket(
                    ids, norms[ids], columns, dense[ids][rows, columns], row_offsets, 50
                )
            )
            n_visited += len(ids)
    scores = dense[:, terms] @ (weights[terms] * counts)
    assert ranking.ids.tolist() == np.argsort(-scores)[:5].tolist()
    assert ranking.n_scored < n_visited / 3 and n_visited < 2000
