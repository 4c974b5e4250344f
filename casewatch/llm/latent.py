"""Latent semantic vectors of passages, from a distributed randomised SVD of their TF-IDF matrix.

A passage has at most ``PASSAGE_WORDS`` words, each hashed to one of ``N_TERMS`` terms. The matrix
has one row per passage and is never collected. Each task multiplies its rows by a tall-and-skinny
matrix with one row per term, and Spark sums the partial products. A few such passes find the top
singular vectors (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import corpus

PASSAGE_WORDS = 32
# Term 0 pads short passages and has zero weight.
N_TERMS = 1 << 18

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_NEGLIGIBLE_THRESHOLD = 1e-5
_ROWS_PER_BLOCK = 512
_BLOCK_DDL = "block int, cells binary"


@dataclass(frozen=True)
class LatentSpace:
    """Per-term ``idf`` weights, and the ``rows`` that map terms to IDF-weighted latent ``vectors``.

    Row 0 is the zero vector, used for out-of-vocabulary terms.
    """

    idf: np.ndarray
    rows: np.ndarray
    vectors: np.ndarray

    def project(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the latent vector and the sum of squared IDF weights for each row of terms."""
        return _sum_rows(self.vectors, self.rows[terms]), np.square(
            self.idf[terms]
        ).sum(axis=1)

    def retained(self, terms: np.ndarray) -> np.ndarray:
        """Return the fraction of each row's norm that is retained after projection."""
        vectors, squared_norms = self.project(terms)
        return np.linalg.norm(vectors, axis=1) / np.sqrt(squared_norms)


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes.view(np.uint64) % np.uint64(N_TERMS - 1)).astype(np.int32) + 1


def pad_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the given ranges of ``values`` as the rows of a zero-padded matrix."""
    indices = starts[:, None] + np.arange(width)
    return np.append(values, values.dtype.type(0))[
        np.where(indices < ends[:, None], indices, -1)
    ]


def fit_latent_space(
    passages: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, rank: int
) -> LatentSpace:
    """Fit a truncated SVD to a materialized table of passages with padded ``terms`` and ``weight``.

    Each matrix row is scaled to norm ``sqrt(weight)`` before being restricted to ``vocabulary``.
    """
    term_to_row = np.zeros(N_TERMS, np.int32)
    term_to_row[vocabulary] = np.arange(1, len(vocabulary) + 1)
    scale = np.append(np.float32(0), idf[vocabulary])[:, None]
    shape = len(scale), min(rank + _OVERSAMPLING, len(scale))
    product = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(product).Q
        product = scale * _multiply_by_gram(
            passages, LatentSpace(idf, term_to_row, scale * basis)
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > _NEGLIGIBLE_THRESHOLD * eigenvalues.max()
    # The sketch is A.T @ Q, where Q is an orthonormal basis for the sampled range of the matrix A.
    sketch = (
        product @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return LatentSpace(
        idf, term_to_row, scale * np.linalg.svd(sketch, full_matrices=False).U[:, :rank]
    )


def _multiply_by_gram(passages: DataFrame, space: LatentSpace) -> np.ndarray:
    """Return, for each term, the weighted sum of the vectors of the passages containing it."""
    space_broadcast = passages.sparkSession.sparkContext.broadcast(
        (space.idf, space.rows, space.vectors)
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        space = LatentSpace(*space_broadcast.value)
        total = np.zeros(space.vectors.shape)
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
            projected, squared_norms = space.project(terms)
            projected *= (batch["weight"].to_numpy() / squared_norms)[:, None]
            passage_idx, word_idx = np.nonzero(rows := space.rows[terms])
            vocab_rows = rows[passage_idx, word_idx]
            for column, values in enumerate(projected.T):
                total[:, column] += np.bincount(
                    vocab_rows, values[passage_idx], len(total)
                )
        for start in range(0, len(total), _ROWS_PER_BLOCK):
            if (block := total[start : start + _ROWS_PER_BLOCK]).any():
                cells = [block.astype(np.float32).tobytes()]
                yield pa.record_batch(
                    {"block": pa.array([start], pa.int32()), "cells": cells}
                )

    partial_sums = corpus.map_partitions(passages, multiply_partition, _BLOCK_DDL)
    product = np.zeros_like(space.vectors)
    for start, cells in (
        partial_sums.groupBy(F.col("block"))
        .applyInArrow(_sum_blocks, _BLOCK_DDL)
        .collect()
    ):
        block = np.frombuffer(cells, np.float32).reshape(-1, product.shape[1])
        product[start : start + len(block)] = block
    space_broadcast.destroy()
    return product


def _sum_blocks(parts: pa.Table) -> pa.Table:
    blocks = [np.frombuffer(cells, np.float32) for cells in parts["cells"].to_pylist()]
    total = np.sum(blocks, axis=0, dtype=np.float64).astype(np.float32)
    return pa.table({"block": parts["block"][:1], "cells": [total.tobytes()]})


def _sum_rows(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.zeros((len(rows), vectors.shape[1]), np.float32)
    for column in rows.T:
        total += vectors.take(column, axis=0)
    return total
