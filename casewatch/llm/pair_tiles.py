"""Count id pairs by direct addressing into square tiles of the co-occurrence matrix.

Ids are frequency ranks, so most pairs fall in a few tiles near the origin. Those tiles are counted
in dense arrays. Pairs in the remaining tiles are sorted and run-length encoded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from casewatch.llm.arrays import find_run_starts

# A tile is dense if it has at least one pair per this many cells. This also bounds counter memory.
_CELLS_PER_PAIR = 8


def count_pairs(
    left: np.ndarray, right: np.ndarray, tile_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs and their counts. Ids must be below ``2 ** (32 + tile_bits)``."""
    cell_bits = 2 * tile_bits
    offset_mask = (1 << tile_bits) - 1
    tile_keys = (left >> tile_bits).astype(np.uint64) << 32 | (
        right >> tile_bits
    ).astype(np.uint64)
    encoded = pa.array(tile_keys).dictionary_encode()
    tiles, tile_keys = (
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary.to_numpy(),
    )
    cells = (left & offset_mask) << tile_bits | right & offset_mask

    is_dense = np.bincount(tiles) * _CELLS_PER_PAIR >= 1 << cell_bits
    in_dense_tile = is_dense[tiles]
    partial_counts = (
        _count_dense(tiles[in_dense_tile], cells[in_dense_tile], is_dense, cell_bits),
        _count_sparse(tiles[~in_dense_tile], cells[~in_dense_tile], cell_bits),
    )
    tiles, cells, counts = np.hstack(partial_counts)
    rows, columns = (
        coords.astype(np.int64)[tiles] for coords in np.divmod(tile_keys, 1 << 32)
    )
    return (
        rows << tile_bits | cells >> tile_bits,
        columns << tile_bits | cells & offset_mask,
        counts,
    )


def _count_dense(
    tiles: np.ndarray, cells: np.ndarray, is_dense: np.ndarray, cell_bits: int
) -> tuple[np.ndarray, ...]:
    slots = np.cumsum(is_dense) - 1
    counters = np.bincount(slots[tiles] << cell_bits | cells)
    nonzero = np.flatnonzero(counters)
    slots, cells = np.divmod(nonzero, 1 << cell_bits)
    return np.flatnonzero(is_dense)[slots], cells, counters[nonzero]


def _count_sparse(
    tiles: np.ndarray, cells: np.ndarray, cell_bits: int
) -> tuple[np.ndarray, ...]:
    coordinates = np.sort(tiles << cell_bits | cells)
    starts = find_run_starts(coordinates)
    return *np.divmod(coordinates[starts], 1 << cell_bits), np.diff(
        starts, append=len(coordinates)
    )
