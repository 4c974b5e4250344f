"""Exact substring deduplication using suffix arrays.

A large corpus doesn't fit in one index, so it is partitioned such that equal substrings stay
together. A substring's anchor (minimizer) is its shorter substring with the minimum hash, and
consecutive substrings with the same anchor form a fragment. Equal substrings have equal anchors, so:

1. A fragment whose anchor occurs only once contains no duplicates, and its text is never shuffled.
2. Only the first copy of identical fragments is indexed. All later copies are duplicates.
3. Fragments whose anchor still repeats are partitioned by anchor. Within a partition, a much longer
   anchor filters out substrings that only share a short phrase.
4. The remaining candidates are grouped into shards of a configured size. Each shard gets a
   Burrows-Wheeler transform with longest common prefixes (``bwt``). Adjacent suffixes with a long
   enough common prefix are duplicates.
5. Fragments whose anchor is too frequent for one task are repartitioned using longer anchors.

Hashes are only used to partition and filter fragments. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.llm import bwt, corpus
from casewatch.llm.arrays import CHUNK_SIZE, RollingHash, chunk_slices, find_run_starts
from casewatch.llm.corpus import KEY, KEY_DDL
from casewatch.operators.skew import HotKeys, lookup
from casewatch.sources.files import HadoopFiles
from casewatch.sources.scratch import scratch_path

# Hadoop URI schemes that have a different name in PyArrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LOCATION_COLUMNS = [*KEY, "start"]
_SPAN_DDL = f"{KEY_DDL}, start int, end int"
_POSITION_MASK = np.uint64((1 << 20) - 1)


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    fragments_per_anchor: int = 4096,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``kept`` (the remaining UTF-8 bytes) and ``removed`` (the deleted spans).

    A byte is removed if it is part of a ``min_bytes``-long substring that also starts earlier, in
    the same or an earlier document. Substrings may overlap, never cross document boundaries, and
    are matched against the original input. Spans are maximal, sorted byte ranges from ``start``
    (inclusive) to ``end`` (exclusive). They may split a multi-byte character, which is why ``kept``
    is binary. Rows with the same id and text count as one document, not as duplicates of each other.

    Each transform indexes up to ``shard_bytes``, or one Arrow batch if that is larger. Larger shards
    need fewer file operations but more memory. ``fragments_per_anchor`` limits the size of a task.
    Neither setting affects the result.
    """
    corpus.require({"3 <= min_bytes <= 16000": 3 <= min_bytes <= 16000})
    spans = _find_spans_to_remove(docs, min_bytes, fragments_per_anchor, shard_bytes)
    docs_with_spans = corpus.join_results(docs, spans)
    docs_with_spans = docs_with_spans.withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    input_columns = [corpus.text_bytes(), F.col("removed.start"), F.col("removed.end")]
    return corpus.with_computed_columns(
        docs_with_spans, _remove_spans, input_columns, "kept binary"
    )


@corpus.settled
def _find_spans_to_remove(
    docs: DataFrame, min_bytes: int, limit: int, shard_bytes: int
) -> DataFrame:
    return _merge_spans(
        corpus.union(_find_duplicate_spans(docs, min_bytes, limit, shard_bytes))
    )


def _find_duplicate_spans(
    docs: DataFrame, min_bytes: int, limit: int, shard_bytes: int
) -> Iterator[DataFrame]:
    folder_uri = _create_working_dir(docs.sparkSession)
    find_duplicates = partial(
        _find_duplicates_in_fragments,
        min_bytes=min_bytes,
        shard_bytes=shard_bytes,
        folder_uri=folder_uri,
    )
    pieces = corpus.select_with_key(docs, start=F.lit(0), text=corpus.text_bytes())
    for anchor_bytes in (min_bytes // 3, 2 * min_bytes // 3, min_bytes):
        fragments = _find_candidate_fragments(pieces, anchor_bytes, min_bytes)
        first_copy = F.min(F.struct(*_LOCATION_COLUMNS, "end", "occurrences")).alias(
            "first"
        )
        distinct_fragments = corpus.materialize(
            fragments.groupBy("anchor", "text")
            .agg(first_copy)
            .select("anchor", "text", "first.*")
        )
        yield fragments.select(*_LOCATION_COLUMNS, "end").join(
            distinct_fragments.select(*_LOCATION_COLUMNS),
            _LOCATION_COLUMNS,
            "left_anti",
        )

        anchor_counts = distinct_fragments.groupBy("anchor").count()
        hot_anchors = corpus.materialize(
            anchor_counts.filter(F.col("count") > limit).select("anchor")
        )
        if anchor_bytes == min_bytes or hot_anchors.isEmpty():
            yield find_duplicates(distinct_fragments)
            return
        join_hot_anchors = partial(
            lookup, distinct_fragments, hot_anchors, ["anchor"], table_is_stored=True
        )
        yield find_duplicates(join_hot_anchors("left_anti"))
        pieces = join_hot_anchors("left_semi").select(*_LOCATION_COLUMNS, "text")


@corpus.settled
def _find_candidate_fragments(
    pieces: DataFrame, anchor_bytes: int, min_bytes: int
) -> DataFrame:
    """Return the fragments of ``pieces`` whose anchor occurs more than once, with their ``text``."""
    compute_metadata = partial(
        _compute_fragment_metadata, anchor_bytes=anchor_bytes, min_bytes=min_bytes
    )
    ddl = f"{KEY_DDL}, start int, skip int, length int, anchor bigint, occurrences int"
    metadata = corpus.materialize(corpus.map_batches(pieces, compute_metadata, ddl))
    # Hot anchors are known to repeat and need no exact count, so salt them to avoid skew.
    is_hot = HotKeys(metadata, ["anchor"]).is_hot()
    anchor_window = Window.partitionBy(
        "anchor", F.when(is_hot, F.hash(*_LOCATION_COLUMNS, "skip"))
    )
    is_repeated = is_hot | (F.sum("occurrences").over(anchor_window) > 1)
    candidates = metadata.withColumn("repeats", is_repeated).filter("repeats")
    ranges = F.sort_array(
        F.collect_set(F.struct("skip", "length", "anchor", "occurrences"))
    )
    ranges_by_piece = corpus.materialize(
        candidates.groupBy(*_LOCATION_COLUMNS).agg(ranges.alias("cuts"))
    )
    ddl = f"{_SPAN_DDL}, anchor bigint, occurrences int, text binary"
    return corpus.map_batches(
        pieces.join(ranges_by_piece, _LOCATION_COLUMNS), _extract_fragments, ddl
    )


def _compute_fragment_metadata(
    batch: pa.RecordBatch, anchor_bytes: int, min_bytes: int
) -> Iterator[list]:
    """Yield each fragment's location, offset, length, anchor and anchor occurrence count.

    Long texts are split into overlapping segments, at offsets that depend only on the text.
    """
    segments = [
        (row, offset, text[offset : offset + CHUNK_SIZE + min_bytes - 1])
        for row, text in enumerate(batch["text"].to_pylist())
        for offset in range(0, len(text) - min_bytes + 1, CHUNK_SIZE)
    ]
    for chunk in chunk_slices([text for _, _, text in segments]):
        rows, offsets, texts = zip(*segments[chunk], strict=True)
        segment_indices, starts, *metadata = _find_fragments(
            texts, anchor_bytes, min_bytes
        )
        locations = (
            batch.select(_LOCATION_COLUMNS).take(np.take(rows, segment_indices)).columns
        )
        yield [*locations, np.take(offsets, segment_indices) + starts, *metadata]


def _find_fragments(
    texts: Sequence[bytes], anchor_bytes: int, min_bytes: int
) -> list[np.ndarray]:
    """Return each fragment's text index, start, length, anchor and anchor occurrence count."""
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = RollingHash(buffer).spans(slice(-anchor_bytes), slice(anchor_bytes, None))
    window_size = min_bytes - anchor_bytes + 1
    anchor_positions = _sliding_window_argmin(hashes, window_size)

    # Find runs of substrings that share an anchor position and lie entirely within one text.
    starts = np.union1d(
        find_run_starts(anchor_positions), [bounds[1:-1], bounds[1:-1] - min_bytes + 1]
    )
    ends = np.append(starts[1:], len(anchor_positions))
    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    in_bounds = starts + min_bytes <= bounds[text_indices + 1]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    text_indices = text_indices[in_bounds]
    anchors = hashes[anchor_positions[starts]].view(np.int64)
    offsets = starts - bounds[text_indices]

    # Periodic text has an anchor in every period, so merge adjacent runs with equal anchors.
    run_starts = find_run_starts(text_indices, anchors, offsets // window_size)
    occurrences = np.diff(run_starts, append=len(starts))
    lengths = ends[run_starts + occurrences - 1] - starts[run_starts] + min_bytes - 1
    return [
        text_indices[run_starts],
        offsets[run_starts],
        lengths,
        anchors[run_starts],
        occurrences,
    ]


def _sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while step := min(current_size, window_size - current_size):
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & _POSITION_MASK).view(np.int64)


def _extract_fragments(batch: pa.RecordBatch) -> Iterator[list]:
    texts = batch["text"].to_pylist()
    rows = batch["cuts"].value_parent_indices().to_numpy()
    offsets, lengths, *anchor_columns = (
        field.to_numpy() for field in batch["cuts"].flatten().flatten()
    )
    ranges = zip(rows.tolist(), offsets.tolist(), lengths.tolist(), strict=True)
    fragments = [texts[row][offset : offset + length] for row, offset, length in ranges]
    starts = batch["start"].to_numpy()[rows] + offsets
    yield [
        *batch.select(KEY).take(rows).columns,
        starts,
        starts + lengths,
        *anchor_columns,
        fragments,
    ]


def to_arrow_uri(hadoop_path: str) -> str:
    """Convert a Hadoop path to the equivalent PyArrow URI."""
    scheme, _, path = hadoop_path.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe=':/@')}"


def _create_working_dir(spark: SparkSession) -> str:
    """Create a shared directory and return its URI, with any mount point resolved.

    Fails fast if PyArrow can't access the directory.
    """
    hadoop_fs, working_dir = HadoopFiles(spark).locate(scratch_path(spark))
    hadoop_fs.mkdirs(working_dir)
    uri = to_arrow_uri(hadoop_fs.resolvePath(working_dir).toString())
    try:
        arrow_fs, path = fs.FileSystem.from_uri(uri)
        arrow_fs.create_dir(path)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"expected a shared folder that PyArrow can open, got {uri}"
        ) from error
    return uri


def _find_duplicates_in_fragments(
    fragments: DataFrame, min_bytes: int, shard_bytes: int, folder_uri: str
) -> DataFrame:
    """Return the duplicate spans within ``fragments``.

    All fragments of an anchor go to the same shard, and each shard is indexed independently.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = (
            _extract_candidate_substrings(batch, min_bytes)
            for batch in filter(len, batches)
        )
        for shard in group_into_shards(candidates, shard_bytes):
            yield from _find_duplicates_in_shard(
                shard, min_bytes, folder_uri
            ).to_batches()

    fragment_list = F.collect_list(F.struct(*_LOCATION_COLUMNS, "text")).alias("all")
    anchor_groups = fragments.groupBy("anchor").agg(
        fragment_list, F.sum("occurrences").alias("occurrences")
    )
    repeated_groups = anchor_groups.filter("occurrences > 1").select("all")
    return corpus.materialize(
        corpus.map_partitions(repeated_groups, search_partition, _SPAN_DDL)
    )


def group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches up to ``shard_bytes`` of ``text``, never splitting a batch."""
    shard, current_bytes = [], 0
    for batch in filter(len, batches):
        batch_bytes = batch["text"].total_values_length
        if shard and current_bytes + batch_bytes > shard_bytes:
            yield pa.Table.from_batches(shard)
            shard, current_bytes = [], 0
        shard.append(batch)
        current_bytes += batch_bytes
    if shard:
        yield pa.Table.from_batches(shard)


def _extract_candidate_substrings(
    anchor_groups: pa.RecordBatch, min_bytes: int
) -> pa.RecordBatch:
    """Return the location and ``text`` of candidate duplicates within complete anchor groups."""
    fragments = pa.RecordBatch.from_struct_array(anchor_groups["all"].flatten())
    texts = fragments["text"].to_pylist()
    rows, offsets, ends = _find_candidate_ranges(
        texts, min_bytes - min_bytes // 20, min_bytes
    )
    ranges = zip(rows.tolist(), offsets.tolist(), ends.tolist(), strict=True)
    substrings = pa.array(
        [texts[row][offset:end] for row, offset, end in ranges], pa.binary()
    )
    starts = pa.array(fragments["start"].to_numpy()[rows] + offsets)
    keys = fragments.select(KEY).take(rows).columns
    return pa.record_batch([*keys, starts, substrings], [*_LOCATION_COLUMNS, "text"])


def _find_duplicates_in_shard(
    shard: pa.Table, min_bytes: int, folder_uri: str
) -> pa.Table:
    # Sort by location so that a lower buffer offset means an earlier position in the corpus.
    shard = shard.sort_by([(name, "ascending") for name in _LOCATION_COLUMNS])
    texts = shard["text"].to_pylist()
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([*map(len, texts)])
    suffix_array = bwt.build_suffix_array(buffer, lengths, folder_uri)

    is_duplicate = np.ones(len(suffix_array.starts), bool)
    group_starts = np.flatnonzero(suffix_array.shared < min_bytes)
    is_duplicate[np.minimum.reduceat(suffix_array.starts, group_starts)] = False
    run_bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    run_starts = run_bounds[::2]
    run_ends = run_bounds[1::2]
    offsets = np.cumsum(lengths) - lengths
    text_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    locations = shard.select(_LOCATION_COLUMNS).take(text_indices)
    starts = locations["start"].to_numpy() + run_starts - offsets[text_indices]
    span_columns = np.array(
        [starts, starts + run_ends - run_starts + min_bytes - 1], np.int32
    )
    return pa.table(
        [*locations.select(KEY).columns, *span_columns], [*_LOCATION_COLUMNS, "end"]
    )


def _find_candidate_ranges(
    texts: list[bytes], anchor_bytes: int, min_bytes: int
) -> list[np.ndarray]:
    """Return the text index, start and end of the range covering each text's candidate fragments.

    A fragment is a candidate if its anchor repeats within ``texts``. Texts with none are omitted.
    """
    chunk_results = []
    for chunk in chunk_slices(texts):
        rows, *metadata = _find_fragments(texts[chunk], anchor_bytes, min_bytes)
        chunk_results.append([rows + chunk.start, *metadata])
    rows, starts, lengths, anchors, occurrences = map(
        np.concatenate, zip(*chunk_results, strict=True)
    )
    anchor_ids = np.unique_inverse(anchors).inverse_indices
    is_repeated = np.bincount(anchor_ids, occurrences)[anchor_ids] > 1
    rows, starts, ends = (
        rows[is_repeated],
        starts[is_repeated],
        (starts + lengths)[is_repeated],
    )
    run_starts = find_run_starts(rows)
    return [rows[run_starts], starts[run_starts], np.maximum.reduceat(ends, run_starts)]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _remove_spans(
    texts: list[bytes], starts: list[list], ends: list[list]
) -> Iterator[tuple]:
    for text, span_starts, span_ends in zip(texts, starts, ends, strict=True):
        retained_ranges = zip([0, *span_ends], [*span_starts, len(text)], strict=True)
        yield (b"".join(text[start:end] for start, end in retained_ranges),)
