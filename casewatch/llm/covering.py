"""Connect all 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing.

Each bit position is assigned a non-zero code of ``radius + 1`` bits. Each non-zero vector of that
length defines a mask of the positions whose code has an odd dot product with it. The codes of
``radius`` positions can't span the space, so some mask excludes all of them: two fingerprints
within the radius always collide under at least one mask (Pagh, "CoveringLSH", 2016).
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import corpus
from casewatch.operators.skew import lookup_materialized
from casewatch.sources.tables import create_local_table


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return signed masks that include ``fixed_bits`` and cover the radius on the remaining bits."""
    vectors = range(1, 2 ** (radius + 1))
    codes = random.Random(0).sample(vectors, len(vectors))
    # Assign unit vectors first, so that every mask gains a bit even if few free bits remain.
    codes.sort(key=lambda code: code.bit_count() > 1)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    bit_codes = list(zip(free_bits, cycle(codes)))
    masks = (
        sum(1 << bit for bit, code in bit_codes if (code & v).bit_count() % 2)
        for v in vectors
    )
    return [fixed_bits | (mask + 2**63) % 2**64 - 2**63 for mask in masks]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    Edges connect distinct fingerprints. Buckets with more than ``bucket_size`` members are split
    recursively on their unmasked bits, so no task compares more than that many at once and no pair
    is missed.
    """
    corpus.require({"0 <= radius <= 8": 0 <= radius <= 8})
    corpus.require({"bucket_size >= 2 ** radius": bucket_size >= 2**radius})
    pending = fingerprints.selectExpr("fingerprint", "0L AS mask", "0L AS bucket")
    masks, completed = [0], []
    while masks:
        pending = _split_buckets(pending, masks, radius)
        sizes = pending.groupBy("bucket").agg(F.count("*").alias("size"))
        oversized = corpus.materialize(
            sizes.filter(F.col("size") > bucket_size).select("bucket")
        )
        completed.append(
            lookup_materialized(pending, oversized, ["bucket"], "left_anti")
        )
        if oversized.isEmpty():
            break
        pending = corpus.materialize(
            lookup_materialized(pending, oversized, ["bucket"], "left_semi")
        )
        masks = [mask for (mask,) in pending.select("mask").distinct().collect()]
    members = F.collect_set("fingerprint").alias("held")
    buckets = corpus.union(completed).groupBy("bucket").agg(members)

    def build_edges(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.hstack(
            [
                _find_bucket_edges(bucket.values.to_numpy(), radius)
                for bucket in batch["held"]
            ]
        )

    return corpus.map_batches(
        buckets.filter("size(held) > 1"), build_edges, "a bigint, b bigint"
    )


def _split_buckets(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Split buckets using finer masks. The fan-out depends only on the radius."""
    refinements = [(mask, covering_masks(radius, mask)) for mask in masks]
    mask_lookup = create_local_table(
        df.sparkSession, refinements, "mask bigint, finer array<bigint>"
    )
    return (
        df.join(F.broadcast(mask_lookup), "mask")
        .selectExpr("fingerprint", "bucket", "posexplode(finer) AS (number, mask)")
        .selectExpr(
            "fingerprint",
            "mask",
            "xxhash64(bucket, number, fingerprint & mask) AS bucket",
        )
    )


def _find_bucket_edges(members: np.ndarray, radius: int) -> np.ndarray:
    """Return an edge from each member to the minimum of its connected component in the bucket."""
    members = np.sort(members)
    adjacency = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
    labels = adjacency.argmax(axis=1)
    while (
        (min_labels := np.where(adjacency, labels, len(members)).min(axis=1)) < labels
    ).any():
        labels = min_labels[min_labels]
    edges = np.stack([members, members[labels]])
    return edges[:, edges[0] != edges[1]]
