"""Tokenize UTF-8 texts on ASCII separators into Arrow arrays that preserve each word's bytes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))


def split_on_spaces(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the list offsets that delimit each text's words."""
    tokens = pc.split_pattern(pa.array(texts, pa.large_binary()), " ")
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    offsets = filter_offsets(
        tokens.offsets.to_numpy(), is_word.to_numpy(zero_copy_only=False)
    )
    return tokens.values.filter(is_word), offsets


def filter_offsets(offsets: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    """Recompute list offsets after filtering the elements by ``keep_mask``."""
    return np.searchsorted(np.flatnonzero(keep_mask), offsets)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a numeric list array."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(), offsets - offsets[0]
