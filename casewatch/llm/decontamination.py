"""Detect verbatim and paraphrased benchmark items in a corpus.

Documents are split into overlapping passages, which are compared with benchmark passages by the
cosine similarity of their latent semantic vectors. A similar pair makes the whole item a candidate.
It is confirmed as a leak if most of the item's words appear in order, or if half of them do and its
answer is nearby.

Short passages are diluted by the surrounding words, and a fixed-rank space can only represent a
limited number of passages well. Cosine search would miss the rest, so only those go into an
inverted index. This also bounds the dense comparisons by the rank, regardless of benchmark size.

The benchmark is sent to the executors in blocks of bounded size, and no text is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import corpus
from casewatch.llm.arrays import chunk_slices, enumerate_groups
from casewatch.llm.corpus import KEY, KEY_DDL
from casewatch.llm.latent import (
    N_TERMS,
    PASSAGE_WORDS,
    LatentSpace,
    fit_latent_space,
    to_term_ids,
)
from casewatch.llm.passages import (
    STRIDE,
    DISTINCTIVE_NGRAM_WORDS,
    Passages,
    prepare_benchmark_items,
)

# Pairs of (word position in the documents, id of a benchmark passage that may start near it).
Candidates = Iterable[tuple[int, int]]

# Items with fewer words than this only match when they are the entire document.
_EMBEDDED_WORDS = 4
# Fraction of its norm that a passage must retain after projection for cosine search to find it.
_MIN_RETAINED_SHARE = 0.6
_COSINES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class MatchThresholds:
    """Cosine threshold for candidates, and the word overlap or word count that confirms them."""

    cosine: float = 0.4
    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    words: int = 50

    def needed(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of in-order words needed to match a passage of this size."""
        min_by_overlap = np.ceil(self.overlap_with_answer * size - 1e-9).astype(int)
        return np.maximum(min_by_overlap, np.minimum(size - 1, DISTINCTIVE_NGRAM_WORDS))


class WordIndex:
    """Inverted index that finds every window of twice a passage's length with ``min_matches`` hits.

    Each passage is indexed by all its words except the ``min_matches // 2`` most frequent, so the
    other half of any match is among the indexed words. Only indexed words add to the lookup cost.
    """

    def __init__(
        self,
        passage_ids: np.ndarray,
        terms: np.ndarray,
        min_matches: np.ndarray,
        idf: np.ndarray,
    ):
        sizes = np.count_nonzero(terms, axis=1)
        self._numbers = passage_ids
        self._spans = 2 * sizes
        self._needed = min_matches - min_matches // 2
        rarest_first = np.take_along_axis(
            terms, np.argsort(-idf[terms], axis=1), axis=1
        )
        rows, positions = np.nonzero(
            np.arange(PASSAGE_WORDS) < (sizes - min_matches // 2)[:, None]
        )
        indexed_terms, self._rows = np.unique(
            [rarest_first[rows, positions], rows], axis=1
        )
        self._bounds = np.searchsorted(indexed_terms, np.arange(N_TERMS + 1)).astype(
            np.int32
        )

    def candidates(self, passages: Passages) -> Candidates:
        terms = to_term_ids(passages.hashes)
        posting_starts = self._bounds[terms]
        positions, offsets = enumerate_groups(self._bounds[terms + 1] - posting_starts)
        hits = np.sort(
            self._rows[posting_starts[positions] + offsets] << 32 | positions
        )
        rows = hits >> 32
        last_idx = np.arange(len(hits)) + self._needed[rows] - 1
        in_window = (last_idx < len(hits)) & (
            hits.take(last_idx, mode="clip") - hits < self._spans[rows]
        )
        rows, positions = np.divmod(hits[in_window], 1 << 32)
        return zip(positions.tolist(), self._numbers[rows].tolist(), strict=True)


class LatentIndex:
    """Finds document passages that are similar to a benchmark passage in the latent space."""

    def __init__(
        self,
        passage_ids: np.ndarray,
        terms: np.ndarray,
        space: LatentSpace,
        cosine: float,
    ):
        self._numbers = passage_ids
        self._space = space
        self._cosine = cosine
        vectors, _ = space.project(terms)
        self._directions = vectors.T / np.linalg.norm(vectors, axis=1)
        self._retained = space.retained(terms)

    def candidates(self, passages: Passages) -> Candidates:
        """Yield the candidates that meet the cosine threshold.

        A passage mostly outside the space projects to a short vector with an unreliable direction,
        so its retained fraction of the norm is floored at that of the benchmark passage.
        """
        if not len(self._numbers):
            return
        vectors, squared_norms = passages.project(self._space)
        min_products = self._cosine * np.linalg.norm(vectors, axis=1, keepdims=True)
        floors = self._cosine * np.sqrt(squared_norms)
        batch_size = _COSINES_PER_BATCH // len(self._numbers) + 1
        for start in range(0, len(vectors), batch_size):
            products = vectors[start : start + batch_size] @ self._directions
            is_similar = products >= min_products[start : start + batch_size]
            query_rows, index_rows = np.unravel_index(
                np.flatnonzero(is_similar), is_similar.shape
            )
            mask = (
                products[query_rows, index_rows]
                >= floors[query_rows + start] * self._retained[index_rows]
            )
            positions = passages.starts[query_rows[mask] + start]
            yield from zip(
                positions.tolist(),
                self._numbers[index_rows[mask]].tolist(),
                strict=True,
            )


class BenchmarkIndex:
    """Index of a block of items. Each passage goes into the latent index or the inverted index."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, thresholds: MatchThresholds
    ):
        self._items = items.drop_columns(["words", "terms"])
        self._thresholds = thresholds
        passages = items["terms"].combine_chunks()
        terms = passages.flatten().flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
        self._item_of = passages.value_parent_indices().to_numpy()
        self._words = items["words"].to_numpy()
        self._places = (
            items["passages"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        sizes = np.count_nonzero(terms, axis=1)
        is_exact = items["exact"].to_numpy()[self._item_of]
        self._needed = np.where(is_exact, sizes, thresholds.needed(sizes))
        self.is_latent = (
            ~is_exact
            & (sizes >= STRIDE)
            & (space.retained(terms) >= _MIN_RETAINED_SHARE)
        )
        latent_ids = np.flatnonzero(self.is_latent)
        lexical_ids = np.flatnonzero(~self.is_latent)
        self.by_cosine = LatentIndex(
            latent_ids, terms[latent_ids], space, thresholds.cosine
        )
        self.by_words = WordIndex(
            lexical_ids, terms[lexical_ids], self._needed[lexical_ids], space.idf
        )

    def leaks(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Yield the document key, ``item_id`` and ``overlap`` columns for confirmed candidates."""
        texts, matches = batch["text"].to_pylist(), []
        for chunk in chunk_slices(texts):
            passages = Passages(texts[chunk])
            candidates = [
                *self.by_cosine.candidates(passages),
                *self.by_words.candidates(passages),
            ]
            leaks = self.confirm(passages, candidates)
            matches += (
                (chunk.start + row, item_idx, overlap)
                for row, item_idx, overlap in leaks
            )
        if matches:
            rows, item_indices, overlaps = map(list, zip(*matches, strict=True))
            item_ids = self._items["item_id"].take(item_indices).combine_chunks()
            yield [*batch.select(KEY).take(rows).columns, item_ids, overlaps]

    def confirm(self, passages: Passages, candidates: Candidates) -> Iterator[tuple]:
        """Verify candidates and yield ``(document index, item index, overlap)`` for each leak."""
        starts_by_pair = defaultdict(set)
        for position, passage_id in candidates:
            doc_idx = int(passages.owners[position])
            item_idx = int(self._item_of[passage_id])
            words = self._words[item_idx]
            offsets = self._places[passage_id]
            if _common(
                passages,
                doc_idx,
                position - offsets[0],
                words,
                offsets,
                self._needed[passage_id],
            ):
                starts_by_pair[doc_idx, item_idx].add(
                    (position - offsets[0]) // STRIDE * STRIDE
                )
        for (doc_idx, item_idx), starts in starts_by_pair.items():
            if overlap := self._overlap(passages, doc_idx, item_idx, starts):
                yield doc_idx, item_idx, overlap

    def _overlap(
        self, passages: Passages, doc_idx: int, item_idx: int, starts: set[int]
    ) -> float | None:
        """Return the fraction of an item matched near ``starts``, or None if it is not a leak."""
        (row,) = self._items.slice(item_idx, 1).to_pylist()
        words = self._words[item_idx]
        answer = np.array(row["answer"], np.int64)
        before = 2 * PASSAGE_WORDS
        after = len(words) + len(answer) + 3 * PASSAGE_WORDS
        windows = [
            passages.words(doc_idx, pos - before, pos + after).tobytes()
            for pos in starts
        ]
        if row["exact"]:
            is_eligible = len(words) >= _EMBEDDED_WORDS or np.diff(passages.bounds)[
                doc_idx
            ] == len(words)
            return (
                1.0
                if is_eligible and any(words.tobytes() in window for window in windows)
                else None
            )
        item_passages = list(map(np.array, row["passages"]))
        thresholds = self._thresholds
        n_matched = sum(
            max(
                _common(passages, doc_idx, pos, words, offsets, min_matches)
                for pos in starts
            )
            for offsets, min_matches in (
                (offsets, thresholds.needed(len(offsets))) for offsets in item_passages
            )
        )
        has_answer = any(answer.tobytes() in window for window in windows)
        overlap = n_matched / sum(map(len, item_passages))
        min_overlap = (
            thresholds.overlap_with_answer if has_answer else thresholds.overlap
        )
        return (
            overlap if overlap >= min_overlap or n_matched >= thresholds.words else None
        )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    thresholds: MatchThresholds = MatchThresholds(),
    shared_by: int = 3,
    rank: int = 192,
    sample_passages: int = 10_000,
    common_terms: int = 4096,
    block_passages: int = 20_000,
) -> DataFrame:
    """Add ``contaminated``, the matched ``item_ids``, and the maximum ``overlap`` with any of them.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. An item without
    an answer is treated as a completion task whose answer is its last words. Words are
    case-insensitive alphanumeric runs, or single characters in scripts without spaces. Text shared
    by ``shared_by`` distinct items is ignored as boilerplate, and ``overlap`` is the matched
    fraction of an item's remaining words.

    An item with fewer than eight non-boilerplate words must match verbatim, and one with fewer than
    four words in total must be the entire document. Null items and items without words never match.

    Term weights are computed over all documents. Every passage is scanned once per block of
    ``block_passages`` benchmark passages. Each block's ``rank``-dimensional space is fitted on the
    block and at most ``sample_passages`` corpus passages, with a vocabulary of the block's terms
    plus the ``common_terms`` most frequent corpus terms.
    """
    texts = corpus.select_with_key(docs, text=corpus.text_bytes())
    items = corpus.materialize(prepare_benchmark_items(benchmark, shared_by))
    corpus_stats = CorpusStatistics(texts, sample_passages, common_terms)
    (n_passages,) = items.select(F.sum(F.size("passages"))).first()
    n_blocks = -(-(n_passages or 1) // block_passages)

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks)) == block_id
        )
        index = BenchmarkIndex(
            block.toArrow(), corpus_stats.space_for(block, rank), thresholds
        )
        ddl = f"{KEY_DDL}, item_id bigint, overlap double"
        return corpus.materialize(corpus.map_batches(texts, index.leaks, ddl))

    leaks = (
        corpus.union(map(search_block, range(n_blocks)))
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
        )
    )
    joined = corpus.join_results(docs, corpus.materialize(leaks))
    return joined.withColumn("contaminated", F.isnotnull("overlap")).withColumns(
        {
            "item_ids": F.coalesce("item_ids", F.array()),
            "overlap": F.zeroifnull("overlap"),
        }
    )


class CorpusStatistics:
    """IDF weights, most frequent terms and a passage sample of the corpus."""

    def __init__(self, texts: DataFrame, n_sampled: int, n_common: int):
        partial_counts = corpus.map_partitions(
            texts.select("text"), _count_terms, "term bigint, n bigint"
        )
        # Safe to collect: term hashing bounds the row count.
        terms, counts = partial_counts.groupBy("term").sum("n").toArrow().columns
        passage_freq = np.zeros(N_TERMS)
        passage_freq[terms.to_numpy()] = counts.to_numpy()
        n_passages, passage_freq[0] = passage_freq[0], 0
        self._idf = (np.log((n_passages + 1) / (passage_freq + 1)) + 0.1).astype(
            np.float32
        )
        self._idf[0] = 0
        top_terms = np.argsort(-passage_freq, kind="stable")[:n_common]
        self._common = top_terms[passage_freq[top_terms] > 0]
        sampled_texts = corpus.sample_by_hash(
            texts, n_sampled / max(n_passages, 1), KEY
        ).select("text")
        sample = corpus.map_batches(
            sampled_texts, _extract_passages, "terms array<int>"
        )
        self._sample = sample.orderBy(F.xxhash64("terms")).limit(n_sampled)
        self._n_sampled = max(min(n_passages, n_sampled), 1)

    def space_for(self, items: DataFrame, rank: int) -> LatentSpace:
        passages = items.select(F.explode("terms").alias("terms"))
        terms = passages.toArrow()["terms"].combine_chunks()
        vocabulary = np.setdiff1d(
            np.union1d(terms.flatten().to_numpy(), self._common), [0]
        )
        # The sample contributes corpus word usage; its total weight is capped at that of the items.
        weight = F.lit(float(min(1, len(terms) / self._n_sampled)))
        matrix = passages.withColumn("weight", F.lit(1.0)).union(
            self._sample.select("*", weight)
        )
        return fit_latent_space(corpus.materialize(matrix), self._idf, vocabulary, rank)


def lcs_length(first: list[int], second: list[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel DP (Hyyrö, 2004)."""
    position_masks = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for matches in filter(None, map(position_masks.get, second)):
        row = (row + (row & matches)) | (row & ~matches)
    return len(first) - (row & full_mask).bit_count()


def _common(
    passages: Passages,
    doc_idx: int,
    start: int,
    words: np.ndarray,
    offsets: np.ndarray,
    min_matches: int,
) -> int:
    """Return the maximum LCS length between an item's passage and a window of twice its length,
    for an item starting near ``start``. Return 0 if it is below ``min_matches``.
    """
    query = words[offsets].tolist()
    window_size = 2 * int(offsets[-1] - offsets[0] + 1)
    lo = start + offsets[0] - window_size - STRIDE
    hi = start + offsets[0] + window_size + 3 * STRIDE
    context = passages.words(doc_idx, lo, hi).tolist()
    if (upper_bound := lcs_length(query, context)) < min_matches:
        return 0
    best, query_words = 0, set(query)
    for pos in (
        pos
        for pos, word in enumerate(context)
        if word in query_words and best < upper_bound
    ):
        best = max(best, lcs_length(query, context[pos : pos + window_size]))
    return best if best >= min_matches else 0


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the passages containing each term. Term 0 stores the total passage count."""
    passage_freq = np.zeros(N_TERMS, np.int64)
    for batch in batches:
        texts = batch["text"].to_pylist()
        for chunk in chunk_slices(texts):
            terms = np.sort(Passages(texts[chunk]).terms(), axis=1)
            np.add.at(passage_freq, terms[np.diff(terms, axis=1, prepend=0) > 0], 1)
            passage_freq[0] += len(terms)
    terms = np.flatnonzero(passage_freq)
    yield pa.record_batch({"term": terms, "n": passage_freq[terms]})


def _extract_passages(batch: pa.RecordBatch) -> Iterator[list]:
    texts = batch["text"].to_pylist()
    return ([list(Passages(texts[chunk]).terms())] for chunk in chunk_slices(texts))
