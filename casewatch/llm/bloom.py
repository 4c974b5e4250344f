"""A pair of Bloom filters for detecting hashes that may be duplicates.

Each hash sets four bits of one 64-bit word in the once-seen filter. Bits that were already set are
also set in the twice-seen filter, so a hash added twice always matches that filter. Filter pairs
merge word by word, so each task builds its own and no node holds the full once-seen filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.arrays import enumerate_groups, find_run_starts
from casewatch.llm.corpus import map_partitions

_FILTER_PAIR_DDL = "word bigint, once bigint, twice bigint"
_FILTER_PAIR_COLUMNS = ["word", "once", "twice"]
_BITS_PER_HASH = 4
_HASHES_PER_WORD = 4
_WORDS_PER_SHARD = 1 << 12
_HASHES_PER_CHUNK = 1 << 20


def build_duplicate_filter(hashes_df: DataFrame, max_bytes: int) -> np.ndarray:
    """Build the twice-seen filter from a materialized DataFrame of ``hash`` values.

    Both filters are sized from the row count and merged per shard. The sparse twice-seen filter is
    then folded to at most ``max_bytes``, which adds false positives but no false negatives.
    """
    n_words = 1 << (hashes_df.count() // _HASHES_PER_WORD).bit_length()
    folded_filter = np.zeros(
        min(n_words, 1 << (max_bytes // 16).bit_length()), np.int64
    )
    filter_words = (
        map_partitions(
            hashes_df,
            lambda batches: _build_partition_filters(batches, n_words),
            _FILTER_PAIR_DDL,
        )
        .withColumn("shard", F.expr(f"word DIV {_WORDS_PER_SHARD}"))
        .groupBy("shard")
        .applyInArrow(_merge_shard, _FILTER_PAIR_DDL)
        .filter(F.bit_count("twice") >= _BITS_PER_HASH)
        .groupBy((F.col("word") % len(folded_filter)).alias("word"))
        .agg(F.bit_or("twice").alias("twice"))
        .toArrow()
    )
    folded_filter[filter_words["word"].to_numpy()] = filter_words["twice"].to_numpy()
    return folded_filter


def may_be_duplicate(twice_seen: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = _bit_masks(hashes)
    return twice_seen[hashes % len(twice_seen)] & masks == masks


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return masks with one bit set per 16-bit lane, selected by the high bits of each hash."""
    positions = (
        16 * lane + (hashes >> (48 + 4 * lane) & 15) for lane in range(_BITS_PER_HASH)
    )
    return np.bitwise_or.reduce([1 << position for position in positions])


def _build_partition_filters(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero words of one partition's filter pair."""
    for hashes in _buffer_hashes(batches):
        filter_pair = _merge_filter_words(
            hashes % n_words, _bit_masks(hashes), np.zeros_like(hashes)
        )
        yield pa.record_batch(filter_pair, _FILTER_PAIR_COLUMNS)


def _buffer_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(batch["hash"].to_numpy())
        if sum(map(len, buffer)) >= _HASHES_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _merge_shard(pairs: pa.Table) -> pa.Table:
    return pa.table(
        _merge_filter_words(*(pairs[name].to_numpy() for name in _FILTER_PAIR_COLUMNS)),
        _FILTER_PAIR_COLUMNS,
    )


def _merge_filter_words(
    word_ids: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> list[np.ndarray]:
    """Merge entries with the same word index by pairwise reduction."""
    order = np.argsort(word_ids)
    word_ids, once, twice = word_ids[order], once[order], twice[order]
    while len(starts := find_run_starts(word_ids)) < len(word_ids):
        _, positions = enumerate_groups(np.diff(starts, append=len(word_ids)))
        right = np.flatnonzero(positions % 2)
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        word_ids, once, twice = (
            np.delete(column, right) for column in (word_ids, once, twice)
        )
    return [word_ids, once, twice]
