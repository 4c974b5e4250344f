"""Vectorized tokenization and hashing of text batches with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

# Characters per chunk, chosen so that the working arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 17

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def chunk_slices(texts: Sequence[bytes], size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, ending each once it reaches ``size`` bytes."""
    start = chunk_bytes = 0
    for end, text in enumerate(texts, start=1):
        chunk_bytes += len(text) + 1
        if chunk_bytes >= size or end == len(texts):
            yield slice(start, end)
            start, chunk_bytes = end, 0


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche step to 64-bit values so that each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indexes where a run starts, i.e. where any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


class RollingHash:
    """Polynomial rolling hash that hashes any span of an array in constant time."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols) + 1
        powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(symbols * powers[:-1], out=self._sums[1:])
        self._inverse_powers = powers[::-1] * np.uint64(pow(_HASH_BASE, -size, 2**64))

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix_hash_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


class TokenizedWords:
    """A tokenized batch of texts. A word is a run of characters whose ``kind`` is nonzero.

    ``kinds`` has one entry per character. ``starts``, ``ends``, ``hashes`` and ``owners`` (the
    index of the source text) have one per word, and ``counts`` has one per text.
    """

    def __init__(self, texts: Sequence[str], kind: Callable[[str], int]):
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        distinct_codes = np.flatnonzero(np.bincount(code_points))
        kind_lookup = np.zeros(distinct_codes[-1] + 1, np.uint8)
        kind_lookup[distinct_codes] = [kind(chr(code)) for code in distinct_codes]
        self.kinds = kind_lookup.take(code_points)
        is_word_char = self.kinds != 0
        word_bounds = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = word_bounds[::2]
        self.ends = word_bounds[1::2]
        # All separators hash to the same value, so within a span they only mark a word boundary.
        self.rolling = RollingHash((code_points * is_word_char) + np.uint32(1))
        self.hashes = self.rolling.spans(self.starts, self.ends)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self.starts, text_offsets))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)


def tokenize_lowercase(texts: Sequence[bytes]) -> TokenizedWords:
    """Lowercase the texts and split them into alphanumeric tokens."""
    return TokenizedWords(
        [text.decode(errors="replace").lower() for text in texts], str.isalnum
    )
