"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many strings.

The strings are treated as left-aligned rows and processed one column at a time, from right to left.
Each step inserts the suffixes that start in that column, adding one symbol per string to the BWT.
Short strings are therefore added late, which keeps the BWT small for as long as possible.

The BWT and LCP array are spilled to a file. Each step rewrites it sequentially with the new
suffixes inserted, and computes the next step's insert positions in the same pass. Only one block
and a few integers per string are held in memory (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
construction for next-generation sequencing datasets", 2012).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
from pyarrow import fs

# One entry per suffix: the preceding symbol, and the LCP with the previous suffix in sort order.
# A symbol is a byte value plus one; zero is the sentinel that precedes the start of a string.
_ENTRY_DTYPE = np.dtype([("symbol", np.int16), ("shared", np.int16)])
_ALPHABET_SIZE = 257
_BLOCK_ENTRIES = 1 << 17
MAX_LENGTH = np.iinfo(np.int16).max - 1


@dataclass(frozen=True)
class SuffixArray:
    """The sorted non-empty suffixes of a string collection, with ties broken by string index.

    ``starts`` holds offsets into the concatenated strings, and ``shared`` holds each suffix's LCP
    with the previous one. Suffixes never cross string boundaries.
    """

    starts: np.ndarray
    shared: np.ndarray


def build_suffix_array(
    concatenated: np.ndarray, lengths: np.ndarray, folder_uri: str
) -> SuffixArray:
    """Build the suffix array of concatenated non-empty strings, spilling under ``folder_uri``."""
    offsets = np.cumsum(lengths) - lengths
    n_columns = int(lengths.max())

    def get_preceding_symbols(string_ids: np.ndarray, column: int) -> np.ndarray:
        return (concatenated[offsets[string_ids] + column - 1].astype(np.int16) + 1) * (
            column > 0
        )

    with _SpillFile(folder_uri) as spill_file:
        # Start with the empty suffixes. A string counts as empty until its last column is reached.
        entries = np.zeros(len(lengths), _ENTRY_DTYPE)
        string_ids = positions = np.flatnonzero(lengths == n_columns)
        entries["symbol"][positions] = symbols = get_preceding_symbols(
            string_ids, n_columns
        )
        written_blocks = spill_file.rewrite([entries])
        for column in reversed(range(n_columns)):
            changed_positions, lcp, is_new = _compute_insertions(
                written_blocks, positions, len(lengths)
            )
            added, new_string_ids = changed_positions[is_new], np.flatnonzero(
                lengths == column
            )
            # New suffixes sort by first symbol, then by the order of the suffixes they extend.
            string_ids = np.append(
                new_string_ids, string_ids[np.argsort(symbols, kind="stable")]
            )
            positions, symbols = np.append(
                new_string_ids, added
            ), get_preceding_symbols(string_ids, column)
            updates = {
                "symbol": (positions, symbols),
                "shared": (changed_positions, lcp),
            }
            written_blocks = spill_file.rewrite(
                _insert_entries(spill_file.blocks(), added, updates)
            )
        entries = np.concatenate([block for _, block in written_blocks])
    starts = _invert_bwt(entries["symbol"], lengths)
    return SuffixArray(starts[len(lengths) :], entries["shared"][len(lengths) :])


class _SpillFile:
    """A temporary file in its own directory that is only read and written sequentially."""

    def __init__(self, parent_uri: str):
        self._system, parent = fs.FileSystem.from_uri(parent_uri)
        self._folder = f"{parent}/transform-{uuid4().hex}"
        self._version = 0

    def __enter__(self) -> _SpillFile:
        self._system.create_dir(self._folder)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete_dir(self._folder)

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(offset, block)`` pairs, where the offset is the index of the first entry."""
        with self._system.open_input_stream(
            f"{self._folder}/{self._version}"
        ) as stream:
            offset = 0
            while block := stream.read(_BLOCK_ENTRIES * _ENTRY_DTYPE.itemsize):
                yield offset, np.frombuffer(block, _ENTRY_DTYPE)
                offset += len(block) // _ENTRY_DTYPE.itemsize

    def rewrite(self, blocks: Iterable[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        """Write and yield each block. The old file is replaced once the generator is exhausted."""
        with self._system.open_output_stream(
            f"{self._folder}/{self._version + 1}"
        ) as stream:
            offset = 0
            for block in blocks:
                stream.write(block.view(np.uint8))
                yield offset, block
                offset += len(block)
        if self._version:
            self._system.delete_file(f"{self._folder}/{self._version}")
        self._version += 1


def _compute_insertions(
    blocks: Iterable[tuple[int, np.ndarray]], newest: np.ndarray, n_strings: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the updates from extending the suffixes at positions ``newest`` left by one symbol.

    By LF mapping, the k-th occurrence of a symbol in the BWT corresponds to the k-th suffix that
    starts with it. That suffix's LCP is one plus the minimum LCP since the previous occurrence.
    Returns ascending positions in the extended BWT, the LCP at each position, and whether it holds
    a new suffix.
    """
    symbol_counts = np.zeros(_ALPHABET_SIZE, np.int64)
    running_min_lcp = np.full(_ALPHABET_SIZE, -1, np.int16)
    block_updates = []
    for offset, block in blocks:
        active_positions = (
            newest[slice(*np.searchsorted(newest, [offset, offset + len(block)]))]
            - offset
        )
        symbols, starts, ends = _runs_by_symbol(block["symbol"], active_positions)
        symbol_bounds = np.searchsorted(
            symbols, np.arange(_ALPHABET_SIZE + 1, dtype=np.int16)
        )
        present_symbols = np.flatnonzero(np.diff(symbol_bounds))
        run_offsets = np.append(0, np.cumsum(ends - starts))
        is_active = np.zeros(len(block), bool)
        is_active[active_positions] = True

        # A new suffix affects its own entry and the next one, which may map from a later block.
        is_affected = is_active.take(starts)
        is_affected[1:] |= is_affected[:-1].copy()
        is_affected[symbol_bounds[present_symbols]] = True
        runs = np.flatnonzero(is_affected[symbol_bounds[1] :]) + symbol_bounds[1]

        lcp = np.append(block["shared"], np.int16(MAX_LENGTH))
        symbol, run_starts = symbols[runs], starts[runs]
        rank = run_offsets[runs] - run_offsets[symbol_bounds[symbol]]
        min_lcp = _range_min(lcp, ends[runs - 1] * (rank > 0), run_starts + 1)
        min_lcp = np.where(
            rank > 0, min_lcp, np.minimum(min_lcp, running_min_lcp[symbol])
        )
        block_updates.append(
            (symbol, symbol_counts[symbol] + rank, min_lcp + 1, is_active[run_starts])
        )

        symbol_counts += np.diff(run_offsets[symbol_bounds])
        running_min_lcp = np.minimum(running_min_lcp, lcp.min())
        running_min_lcp[present_symbols] = _min_to_end(
            lcp, ends[symbol_bounds[present_symbols + 1] - 1]
        )
    symbol, rank, lcp, is_new = map(np.concatenate, zip(*block_updates, strict=True))
    bucket_starts = (
        n_strings + np.cumsum(symbol_counts) - symbol_counts - symbol_counts[0]
    )
    order = np.argsort(symbol, kind="stable")
    return (bucket_starts[symbol] + rank)[order], lcp[order], is_new[order]


def _runs_by_symbol(symbols: np.ndarray, singletons: np.ndarray) -> list[np.ndarray]:
    """Run-length encode the symbols, returning each run's symbol, start and end, sorted by symbol.

    Each position in ``singletons`` forms its own run. The BWT of repetitive text has several times
    fewer runs than entries.
    """
    symbols, is_boundary = np.ascontiguousarray(symbols), np.ones(
        len(symbols) + 1, bool
    )
    np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
    is_boundary[singletons] = is_boundary[singletons + 1] = True
    bounds = np.flatnonzero(is_boundary)
    run_symbols = symbols.take(bounds[:-1])
    # NumPy's stable sort uses radix sort for 16-bit values, which takes linear time on any CPU.
    order = np.argsort(run_symbols, kind="stable")
    return [run_symbols.take(order), bounds.take(order), bounds[1:].take(order)]


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each range's minimum. Reversing the ranges lets ``reduceat`` skip the gaps."""
    bounds = np.stack([starts[::-1], ends[::-1]], axis=1).ravel()
    return np.minimum.reduceat(values, bounds)[::2][::-1]


def _min_to_end(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values[start:]`` for each of the distinct starts, in a single pass."""
    sorted_starts = np.sort(starts)
    suffix_minima = np.minimum.accumulate(
        np.minimum.reduceat(values, sorted_starts)[::-1]
    )[::-1]
    return suffix_minima[np.searchsorted(sorted_starts, starts)]


def _insert_entries(
    blocks: Iterable[tuple[int, np.ndarray]],
    added: np.ndarray,
    updates: Mapping[str, tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Yield blocks with entries inserted at ``added``. ``updates`` maps field to (positions, values)."""
    insertion_points = added - np.arange(len(added))
    for offset, block in blocks:
        first, last = np.searchsorted(
            insertion_points, [offset, offset + len(block)], side="right"
        )
        new_block = np.empty(len(block) + last - first, _ENTRY_DTYPE)
        start = offset + first
        is_existing = np.ones(len(new_block), bool)
        is_existing[added[first:last] - start] = False
        new_block.view(np.uint32)[is_existing] = block.view(np.uint32)
        for field, (positions, values) in updates.items():
            in_block = slice(
                *np.searchsorted(positions, [start, start + len(new_block)])
            )
            new_block[field][positions[in_block] - start] = values[in_block]
        yield new_block


def _invert_bwt(bwt: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Recover each suffix's start offset by following the LF mapping from the end of each string."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    starts = np.empty(len(bwt), np.int32)
    positions = np.arange(len(lengths))
    offsets = np.cumsum(lengths)
    while len(positions):
        starts[positions] = offsets
        is_active = bwt[positions] > 0
        positions = lf_mapping[positions[is_active]]
        offsets = offsets[is_active] - 1
    return starts
