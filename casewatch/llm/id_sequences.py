"""Dictionary-encode documents as id sequences, using a dictionary of any size.

A *unit* is a word or a pair of adjacent ids, keyed by its bytes. The dictionary ranks frequent
units by count. Its head, which contains all hot keys, is broadcast up to a size limit in bytes. Any
tail is resolved with a join, where skew is bounded by the frequency of the last head entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import corpus
from casewatch.llm.byte_words import (
    to_list_array,
    from_list_array,
    filter_offsets,
    parent_indices,
)
from casewatch.operators.ordered import prepare_ordered_rows, sum_before

# Sentinel that separates non-adjacent units and terminates every sequence.
GAP = -1

# Overhead of a head entry in addition to its key: an id and an offset.
_ENTRY_BYTES = 16


class EncodedBatch(NamedTuple):
    """A batch's distinct ``keys``, and each row's units as indexes into them or ``GAP``."""

    keys: pa.Array
    indexes: np.ndarray
    bounds: np.ndarray


def find_adjacent_pairs(ids: np.ndarray) -> np.ndarray:
    """Return the start position of every pair of consecutive non-gap ids."""
    return np.flatnonzero((ids[:-1] != GAP) & (ids[1:] != GAP))


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Build a dictionary from ``key`` and ``count`` rows, adding ``id`` and cumulative ``bytes``."""
    entry_size = F.length("key") + _ENTRY_BYTES
    ordered = prepare_ordered_rows(
        counts.withColumn("rarity", -F.col("count")), [], ["rarity", "key"]
    )
    ranked = ordered.scan(id=sum_before(F.lit(1)), bytes=sum_before(entry_size)).rows
    return corpus.materialize(
        ranked.withColumn("bytes", F.col("bytes") + entry_size).drop("rarity")
    )


@corpus.settled
def renumber(
    rows: DataFrame,
    units_of: Callable[[pa.RecordBatch], EncodedBatch],
    dictionary: DataFrame,
    head_bytes: int,
) -> DataFrame:
    """Encode each row's units as ``ids``, keeping only runs of two or more dictionary units."""
    in_head = F.col("bytes") <= head_bytes
    head_entries = dictionary.filter(in_head).select("key", "id").toArrow()
    head_broadcast = rows.sparkSession.sparkContext.broadcast(
        head_entries.combine_chunks()
    )

    def lookup_head_ids(units: EncodedBatch) -> np.ndarray:
        head_keys, head_ids = head_broadcast.value.columns
        matched_ids = head_ids.take(
            pc.index_in(units.keys, head_keys.cast(units.keys.type))
        )
        return np.append(matched_ids.fill_null(GAP).to_numpy(), GAP)[units.indexes]

    def encode_head_only(batch: pa.RecordBatch) -> Iterator[list]:
        units = units_of(batch)
        yield [_compact_sequences(lookup_head_ids(units), units.bounds)]

    def encode_with_unresolved(batch: pa.RecordBatch) -> Iterator[list]:
        units = units_of(batch)
        ids = lookup_head_ids(units)
        is_unresolved = (ids == GAP) & (units.indexes != GAP)
        positions = (np.arange(len(ids)) - units.bounds[parent_indices(units.bounds)])[
            is_unresolved
        ]
        keys = units.keys.take(units.indexes[is_unresolved]).cast(pa.binary())
        offsets = filter_offsets(units.bounds, is_unresolved)
        yield [
            to_list_array(ids, units.bounds),
            to_list_array(positions, offsets),
            to_list_array(keys, offsets),
        ]

    if len(head_entries) == dictionary.count():
        return corpus.map_batches(rows, encode_head_only, "ids array<bigint>")
    ddl = "ids array<bigint>, place array<bigint>, key array<binary>"
    partial_df = corpus.materialize(
        corpus.map_batches(rows, encode_with_unresolved, ddl)
    )
    return _resolve_tail_ids(
        partial_df, dictionary.filter(~in_head).select("key", "id")
    )


def _resolve_tail_ids(partial_df: DataFrame, tail: DataFrame) -> DataFrame:
    """Fill in the unresolved ids of a materialized table by joining it to the dictionary tail."""
    row_key = ["file", "row_index"]
    partial_df = partial_df.selectExpr(
        "*", "xxhash64(_metadata.file_name) AS file", "_metadata.row_index"
    )
    matches = (
        partial_df.select(*row_key, F.inline(F.arrays_zip("place", "key")))
        .join(tail, "key")
        .groupBy(*row_key)
        .agg(F.expr("collect_list(struct(place, id)) AS found"))
    )

    def fill_tail_ids(batch: pa.RecordBatch) -> Iterator[list]:
        ids, offsets = from_list_array(batch["ids"])
        positions, match_offsets = from_list_array(batch["place"])
        ids = ids.copy()
        ids[offsets[parent_indices(match_offsets)] + positions] = from_list_array(
            batch["id"]
        )[0]
        yield [_compact_sequences(ids, offsets)]

    joined = partial_df.join(corpus.materialize(matches), row_key, "left").select(
        "ids", "found.place", "found.id"
    )
    return corpus.map_batches(joined, fill_tail_ids, "ids array<bigint>")


def _compact_sequences(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Keep only runs of two or more ids, each with its trailing gap, and drop empty rows."""
    mask = np.zeros(len(ids), bool)
    pair_starts = find_adjacent_pairs(ids)
    mask[pair_starts] = mask[pair_starts + 1] = mask[pair_starts + 2] = True
    return to_list_array(ids[mask], np.unique(filter_offsets(offsets, mask)))
