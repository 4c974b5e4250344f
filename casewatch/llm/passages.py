"""Split documents and benchmark items into passages of hashed words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import corpus
from casewatch.llm.arrays import RollingHash, TokenizedWords, enumerate_groups
from casewatch.llm.latent import PASSAGE_WORDS, LatentSpace, pad_ranges, to_term_ids
from casewatch.operators.skew import lookup

STRIDE = PASSAGE_WORDS // 2
# Shorter n-grams can match by chance, so they only count if they make up an entire item.
DISTINCTIVE_NGRAM_WORDS = 8

_COMPLETION_WORDS = 4
# Scripts that are written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003134f]"
)


def tokenize_words(texts: Sequence[bytes]) -> TokenizedWords:
    """Split texts into lowercase alphanumeric tokens, one per character for unspaced scripts."""
    lowercased = (text.decode(errors="replace").lower() for text in texts)
    spaced = [
        text if text.isascii() else _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
        for text in lowercased
    ]
    return TokenizedWords(spaced, str.isalnum)


class Passages:
    """Sliding-window passages over a batch of documents.

    Each passage is two consecutive blocks of words, or one if the document has only one block.
    ``hashes`` holds the word hashes of all documents, and ``bounds`` holds the document offsets.
    """

    def __init__(self, texts: Sequence[bytes]):
        words = tokenize_words(texts)
        self.hashes = words.hashes.view(np.int64)
        self.owners = words.owners
        self.bounds = np.append(0, np.cumsum(words.counts))
        doc_indices, block_indices = enumerate_groups(-(-words.counts // STRIDE))
        starts = self.bounds[doc_indices] + block_indices * STRIDE
        ends = self.bounds[doc_indices + 1]
        has_next = starts + STRIDE < ends
        self._firsts = np.flatnonzero(has_next | (block_indices == 0))
        # Single-block passages are padded with an empty sentinel block, appended at the end.
        self._seconds = np.where(has_next[self._firsts], self._firsts + 1, -1)
        block_bounds = np.append(starts, 0), np.append(ends, 0)
        self._blocks = pad_ranges(to_term_ids(self.hashes), *block_bounds, STRIDE)
        self.starts = starts[self._firsts]

    def terms(self) -> np.ndarray:
        return np.hstack([self._blocks[self._firsts], self._blocks[self._seconds]])

    def project(self, space: LatentSpace) -> list[np.ndarray]:
        """Apply ``LatentSpace.project`` once per block and sum the results for each passage."""
        return [
            part[self._firsts] + part[self._seconds]
            for part in space.project(self._blocks)
        ]

    def words(self, doc_index: int, start: int, end: int) -> np.ndarray:
        """Return the word hashes in ``[start, end)``, clipped to the document's bounds."""
        doc_start = self.bounds[doc_index]
        doc_end = self.bounds[doc_index + 1]
        return self.hashes[max(doc_start, start) : max(doc_start, min(doc_end, end))]


def prepare_benchmark_items(
    benchmark_df: DataFrame, min_shared_texts: int
) -> DataFrame:
    """Return deduplicated items with their ``words``, ``answer`` and ``passages`` to search for.

    A passage is a list of positions in ``words``. Passages exclude n-grams of
    ``DISTINCTIVE_NGRAM_WORDS`` words that occur in at least ``min_shared_texts`` distinct texts,
    such as a common instruction. If fewer than ``DISTINCTIVE_NGRAM_WORDS`` words remain, the item
    is flagged ``exact`` and its passages cover all of its words.
    """
    answer = (
        corpus.text_bytes("answer") if "answer" in benchmark_df.columns else F.lit(b"")
    )
    input_df = benchmark_df.select(
        F.col("item_id").cast("bigint"),
        corpus.text_bytes().alias("text"),
        answer.alias("answer"),
    )
    ddl = "words array<bigint>, answer array<bigint>, runs array<bigint>"
    tokenized_df = corpus.with_computed_columns(
        input_df, _tokenize_items, [F.col("text"), F.col("answer")], ddl
    )
    items_df = corpus.materialize(
        tokenized_df.withColumn("text", F.xxhash64("words")).distinct()
    )
    ngrams_df = items_df.selectExpr("text", "posexplode(runs) AS (place, run)")
    common_df = (
        ngrams_df.groupBy("run")
        .agg(F.count_distinct("text").alias("n"))
        .filter(f"n >= {min_shared_texts}")
    )
    shared_df = (
        lookup(ngrams_df, common_df, ["run"], "left_semi")
        .groupBy("text")
        .agg(F.collect_set("place"))
    )
    joined_df = items_df.filter("size(words) > 0").join(
        shared_df.toDF("text", "shared"), "text", "left"
    )
    ddl = "exact boolean, passages array<array<int>>, terms array<array<int>>"
    passages_df = corpus.with_computed_columns(
        joined_df, _split_items_into_passages, [F.col("words"), F.col("shared")], ddl
    )
    return passages_df.select(
        "item_id", "words", "answer", "exact", "passages", "terms"
    )


def _tokenize_items(texts: list[bytes], answers: list[bytes]) -> Iterator[tuple]:
    for pair in zip(texts, answers, strict=True):
        words, answer = (tokenize_words([part]).hashes for part in pair)
        starts = np.arange(len(words) - DISTINCTIVE_NGRAM_WORDS + 1)
        ngrams = RollingHash(words).spans(starts, starts + DISTINCTIVE_NGRAM_WORDS)
        answer = answer if len(answer) else words[-_COMPLETION_WORDS:]
        yield tuple(hashes.view(np.int64) for hashes in (words, answer, ngrams))


def _split_items_into_passages(
    items: list[list[int]], shared: list[list[int] | None]
) -> Iterator[tuple]:
    for words, shared_starts in zip(items, shared, strict=True):
        shared_positions = np.add.outer(
            shared_starts or [], np.arange(DISTINCTIVE_NGRAM_WORDS)
        )
        positions = np.setdiff1d(np.arange(len(words)), shared_positions)
        if is_exact := len(positions) < DISTINCTIVE_NGRAM_WORDS:
            positions = np.arange(len(words))
        passages = np.array_split(
            positions.astype(np.int32), -(-len(positions) // PASSAGE_WORDS)
        )
        terms = to_term_ids(np.array(words, np.int64))
        yield is_exact, passages, [
            np.pad(terms[passage], (0, PASSAGE_WORDS - len(passage)))
            for passage in passages
        ]
