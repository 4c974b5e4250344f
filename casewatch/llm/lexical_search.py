"""Exact BM25 ranking of all documents for a table of queries, with norm-based pruning.

Queries are processed in blocks of bounded size. For each block, every document is converted within
its partition to a vector of integer impacts over the block's terms, so neither texts nor vectors
are shuffled. The highest-norm vectors are searched first. Their results set a score threshold per
query, which all tasks then use to prune the remaining vectors; see ``norm_buckets``.

Given ``N`` documents with at least one term and ``L`` terms in total, a term in ``df`` documents
has weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``. With frequency ``tf`` in a document of ``n``
terms, its impact is ``10^9 * tf div (1000 * tf + k1 * (100 - b + b * n * N div L)))``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from casewatch.llm import corpus
from casewatch.llm.byte_words import (
    UPPER_CASE,
    to_list_array,
    from_list_array,
    parent_indices,
    split_on_spaces,
)
from casewatch.llm.norm_buckets import NormBucket, TopKRanking
from casewatch.sources.tables import create_local_table

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_TERM_TRANSLATION_TABLE = bytes.maketrans(
    UPPER_CASE + _SEPARATORS, UPPER_CASE.lower() + b" " * len(_SEPARATORS)
)
_HITS_DDL = "query int, id bigint, score bigint"
# Fraction of vectors (those with the highest norms) searched first to set the initial thresholds.
_LEADING_SHARE = 0.1


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 12
    b_percent: int = 25


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scoring: Bm25Params | None = None,
    block_bytes: int = 1 << 20,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``. Terms are runs of ASCII letters, digits and any
    non-ASCII characters, with A-Z lowercased. A score is the sum of weight times impact over the
    query's terms, including repeats. Only positive scores are returned. Ranks start at 1, and ties
    are broken by ``doc_id``.

    A null or empty text has no terms and never matches. Every row of ``docs`` counts as a document,
    including duplicates. Queries are deduplicated by id and text, so those that share only the id
    are ranked separately. Other columns are dropped.

    ``block_bytes`` approximately limits the query text held by the driver and each task. The corpus
    is scanned once per block. Neither ``block_bytes`` nor ``bucket_size`` affects the result.
    """
    scoring = scoring or Bm25Params()
    corpus.require(
        {
            "positive k and sizes": min(k, block_bytes, bucket_size) > 0,
            "k1 of 0 or more": scoring.k1_tenths >= 0,
            "b from 0 to 100": 0 <= scoring.b_percent <= 100,
        }
    )
    texts = docs.select(
        corpus.document_key()["id"].alias("id"), corpus.text_bytes().alias("text")
    )
    query_texts = queries.select("item_id", corpus.text_bytes().alias("text"))
    id_type = query_texts.schema["item_id"].dataType.simpleString()
    return corpus.union(
        _search_block(texts, block, id_type, k, scoring, bucket_size)
        for block in _blocks(corpus.materialize(query_texts.distinct()), block_bytes)
    )


def _blocks(queries: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    (total_bytes,) = queries.select(F.sum(F.length("text") + 16)).first()
    n_blocks = -(-(total_bytes or 1) // block_bytes)
    for block_id in range(n_blocks):
        yield queries.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).collect()


@corpus.settled
def _search_block(
    texts: DataFrame,
    block: list[Row],
    id_type: str,
    k: int,
    scoring: Bm25Params,
    bucket_size: int,
) -> DataFrame:
    spark = texts.sparkSession
    query_bags = [
        Counter(bytes(row.text).translate(_TERM_TRANSLATION_TABLE).split())
        for row in block
    ]
    vocabulary = {
        term: term_id for term_id, term in enumerate(sorted(set().union(*query_bags)))
    }
    term_counts = _count_terms(texts, list(vocabulary))
    weights, vectors = _build_impact_vectors(term_counts, len(vocabulary), scoring)
    rankings = []
    for bag in query_bags:
        terms = np.array([vocabulary[term] for term in bag], np.int64)
        rankings.append(
            TopKRanking(terms, np.array([*bag.values()], np.int64), weights[terms], k)
        )

    (norm_cutoff,) = vectors.select(
        F.percentile_approx("norm", 1 - _LEADING_SHARE, 100)
    ).first()
    is_high_norm = F.col("norm") > (norm_cutoff or 0.0)
    initial_hits = corpus.materialize(
        _merge_top_k(
            _scan_vectors(vectors.filter(is_high_norm), rankings, bucket_size), k
        )
    )
    for query_index, score in (
        initial_hits.filter(F.col("rank") == k).select("query", "score").collect()
    ):
        rankings[query_index].threshold = score
    remaining_hits = _scan_vectors(vectors.filter(~is_high_norm), rankings, bucket_size)

    item_rows = [(query_index, row.item_id) for query_index, row in enumerate(block)]
    item_ids = create_local_table(spark, item_rows, f"query int, item_id {id_type}")
    top_hits = _merge_top_k(initial_hits.drop("rank").union(remaining_hits), k).join(
        F.broadcast(item_ids), "query"
    )
    return top_hits.selectExpr(
        "item_id", "rank", f"nullif(id, {corpus.NULL_ID}) AS doc_id", "score"
    )


def _count_terms(texts: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Return each document's length ``n`` in terms, and its vocabulary ``terms`` and ``counts``."""
    vocabulary_array = pa.array(vocabulary, pa.large_binary())

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        normalized = [
            text.translate(_TERM_TRANSLATION_TABLE)
            for text in batch["text"].to_pylist()
        ]
        words, word_offsets = split_on_spaces(normalized)
        terms = pc.index_in(words, vocabulary_array).fill_null(-1).to_numpy()
        cells, counts = np.unique(
            (parent_indices(word_offsets) << 32 | terms)[terms >= 0], return_counts=True
        )
        cell_offsets = np.searchsorted(cells, np.arange(len(word_offsets)) << 32)
        list_arrays = (
            to_list_array(values.astype(np.int32), cell_offsets)
            for values in (cells, counts)
        )
        yield batch["id"], np.diff(word_offsets), *list_arrays

    ddl = "id bigint, n bigint, terms array<int>, counts array<int>"
    return corpus.materialize(
        corpus.map_batches(texts, count_batch, ddl).filter("n > 0")
    )


def _build_impact_vectors(
    term_counts: DataFrame, vocabulary_size: int, scoring: Bm25Params
) -> tuple[np.ndarray, DataFrame]:
    """Return IDF weights and a materialized table of ``id``, ``norm``, ``terms``, ``impacts``."""
    n_docs, n_terms = term_counts.select(F.count("*"), F.sum("n")).first()
    weights = np.zeros(vocabulary_size, np.int64)
    idf = F.floor(1000 * F.log(F.lit(2 * n_docs + 2) / (2 * F.count("*") + 1)))
    idf_table = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(idf)
        .toArrow()
    )
    weights[idf_table[0].to_numpy()] = idf_table[1].to_numpy()
    k1, b = scoring.k1_tenths, scoring.b_percent

    def compute_impacts(batch: pa.RecordBatch) -> Iterator[tuple]:
        terms, offsets = from_list_array(batch["terms"])
        counts = from_list_array(batch["counts"])[0].astype(np.int64)
        row_indices = parent_indices(offsets)
        impacts = (
            10**9
            * counts
            // (1000 * counts + k1 * batch["damping"].to_numpy()[row_indices])
        )
        norms = np.sqrt(
            np.bincount(row_indices, weights[terms] * impacts**2, len(batch))
        )
        yield batch["id"], norms, batch["terms"], to_list_array(
            impacts.astype(np.int32), offsets
        )

    damping_expr = f"{100 - b} + cast(n AS decimal(20)) * {b * n_docs} div {n_terms or 1} AS damping"
    matching_docs = term_counts.filter("size(terms) > 0").selectExpr(
        "id", "terms", "counts", damping_expr
    )
    ddl = "id bigint, norm double, terms array<int>, impacts array<int>"
    return weights, corpus.materialize(
        corpus.map_batches(matching_docs, compute_impacts, ddl)
    )


def _scan_vectors(
    vectors: DataFrame, rankings: list[TopKRanking], bucket_size: int
) -> DataFrame:
    """Return each partition's top hits per query, skipping norms too small for every query."""
    n_terms = 1 + max(
        (int(ranking.terms.max(initial=0)) for ranking in rankings), default=0
    )
    min_norm = min((ranking.least_norm for ranking in rankings), default=np.inf)
    broadcast_states = vectors.sparkSession.sparkContext.broadcast(
        [vars(ranking) for ranking in rankings]
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active_rankings = local_rankings = [
            TopKRanking(**state) for state in broadcast_states.value
        ]
        for batch in batches:
            for start in range(0, len(batch), bucket_size):
                rows = batch.slice(start, bucket_size)
                ids, norms = rows["id"].to_numpy(), rows["norm"].to_numpy()
                if active_rankings := [
                    ranking
                    for ranking in active_rankings
                    if ranking.least_norm <= norms[0]
                ]:
                    terms, _ = from_list_array(rows["terms"])
                    bucket = NormBucket(
                        ids, norms, terms, *from_list_array(rows["impacts"]), n_terms
                    )
                    for ranking in active_rankings:
                        ranking.visit(bucket)
        if local_rankings:
            query_indices = np.repeat(
                np.arange(len(local_rankings), dtype=np.int32),
                [len(r.ids) for r in local_rankings],
            )
            ids, scores = np.hstack(
                [(ranking.ids, ranking.scores) for ranking in local_rankings]
            )
            yield pa.record_batch({"query": query_indices, "id": ids, "score": scores})

    sorted_vectors = vectors.filter(F.col("norm") >= min_norm).sortWithinPartitions(
        F.desc("norm")
    )
    return corpus.map_partitions(sorted_vectors, scan_partition, _HITS_DDL)


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query, using a salted two-stage merge to limit task fan-in."""
    n_salts = hits.sparkSession.sparkContext.defaultParallelism
    for partition_keys in (["query", F.pmod(F.hash("id"), n_salts)], ["query"]):
        rank_window = Window.partitionBy(*partition_keys).orderBy(F.desc("score"), "id")
        hits = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
    return hits
