"""Remove boilerplate lines shared by many documents, such as menus and legal notices.

Bloom filters over the line hashes identify candidate duplicates. Only those are shuffled, and they
are counted by their full text, so false positives and hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import bloom, corpus
from casewatch.llm.corpus import KEY, KEY_DDL
from casewatch.operators.skew import lookup


def dedup_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Remove duplicate lines from ``text``; add ``n_lines`` (original count) and ``n_dropped``.

    Lines are split on line feeds, and a null or empty text is one empty line. A line's key is the
    line with ASCII whitespace trimmed and A-Z lowercased. A line is removed if its key has at least
    ``min_chars`` code points and appears in at least ``min_documents`` rows. With ``keep_first``,
    the first occurrence in the first document is kept. Duplicate rows are counted separately, and
    no row is removed, even if all of its lines are.

    ``filter_bytes`` limits the size of the broadcast Bloom filter. It affects how many lines are
    shuffled, but not the result. About one byte per ten corpus lines keeps the filter selective.
    """
    corpus.require({"min_documents >= 2": min_documents >= 2})
    texts = corpus.select_with_key(docs, text=corpus.text_bytes())
    candidates = corpus.materialize(
        find_candidate_lines(texts, min_chars, filter_bytes)
    )
    dropped = corpus.materialize(
        _confirm_duplicates(candidates, min_documents, keep_first)
    )
    line_numbers_col = corpus.temp_column_name()
    joined = corpus.join_results(
        docs, dropped.withColumnRenamed("lines", line_numbers_col)
    )
    inputs = [corpus.text_bytes(), F.col(line_numbers_col)]
    ddl = "text binary, n_lines bigint, n_dropped bigint"
    cleaned = corpus.with_computed_columns(joined, _remove_lines, inputs, ddl)
    return cleaned.withColumn("text", F.col("text").cast("string")).drop(
        line_numbers_col
    )


def find_candidate_lines(
    texts: DataFrame, min_chars: int, filter_bytes: int
) -> DataFrame:
    """Return one row per document and candidate duplicate ``key``, with its ``lines`` indices."""

    def hash_lines(batch: pa.RecordBatch) -> Iterator[list]:
        line_groups = (
            _group_lines_by_key(text, min_chars) for text in batch["text"].to_pylist()
        )
        yield [_hash_keys(key for keys in line_groups for key in keys)]

    all_hashes = corpus.materialize(
        corpus.map_batches(texts.select("text"), hash_lines, "hash bigint")
    )
    sc = texts.sparkSession.sparkContext
    duplicate_filter = sc.broadcast(
        bloom.build_duplicate_filter(all_hashes, filter_bytes)
    )

    def filter_candidates(batch: pa.RecordBatch) -> Iterator[list]:
        entries = [
            (row, key, lines)
            for row, text in enumerate(batch["text"].to_pylist())
            for key, lines in _group_lines_by_key(text, min_chars).items()
        ]
        is_candidate = bloom.may_be_duplicate(
            duplicate_filter.value, _hash_keys(key for _, key, _ in entries)
        )
        if is_candidate.any():
            rows, keys, lines = zip(
                *(entries[i] for i in np.flatnonzero(is_candidate)), strict=True
            )
            yield [*batch.select(KEY).take(list(rows)).columns, keys, lines]

    return corpus.map_batches(
        texts, filter_candidates, f"{KEY_DDL}, key binary, lines array<int>"
    )


def _confirm_duplicates(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the indices of the ``lines`` to remove from each document."""
    document_key = F.struct(*KEY)
    lines = F.col("lines")
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(F.count("*").alias("documents"), F.min(document_key).alias("first"))
        .filter(F.col("documents") >= min_documents)
        .select("key", *(["first"] if keep_first else []))
    )
    if keep_first:
        later_lines = F.slice(lines, 2, F.size(lines))
        lines = F.when(document_key == F.col("first"), later_lines).otherwise(lines)
    confirmed = lookup(
        candidates, duplicate_keys, ["key"], "inner", rows_are_stored=True
    )
    return confirmed.groupBy(*KEY).agg(F.flatten(F.collect_set(lines)).alias("lines"))


def _group_lines_by_key(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    lines_by_key = defaultdict(list)
    for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            lines_by_key[key].append(line_number)
    return lines_by_key


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64).view(np.int64)


def _remove_lines(
    texts: list[bytes], dropped: list[list[int] | None]
) -> Iterator[tuple]:
    for text, line_numbers in zip(texts, dropped, strict=True):
        lines, to_drop = text.split(b"\n"), set(line_numbers or ())
        remaining_lines = (
            line for line_number, line in enumerate(lines) if line_number not in to_drop
        )
        yield b"\n".join(remaining_lines), len(lines), len(to_drop)
