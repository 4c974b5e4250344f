"""Detect near-duplicate documents by the Hamming distance between SimHash fingerprints.

Exact duplicates share a fingerprint, so each distinct fingerprint is searched only once.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm import corpus
from casewatch.llm.corpus import KEY
from casewatch.llm.covering import find_spanning_edges
from casewatch.operators.components import connected_components
from casewatch.operators.skew import lookup

_HASH_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return one row per input row with its key, ``doc_id``, ``fingerprint`` and group.

    Groups are the connected components formed by linking fingerprints that differ in at most
    ``max_distance`` bits. ``component_id`` is the id of the group's first document, which
    ``is_first`` flags. Texts with no words are grouped like any others. ``bucket_size`` limits the
    work per task and does not affect the result.
    """
    corpus.require({"shingle_words >= 1": shingle_words >= 1})
    hashed_df = corpus.with_computed_columns(
        corpus.select_with_key(
            docs_df, doc_id=F.col("doc_id"), text=corpus.text_bytes()
        ),
        lambda texts: [(fingerprint(text, shingle_words),) for text in texts],
        [F.col("text")],
        "fingerprint bigint",
    )
    fingerprints_df = corpus.materialize(hashed_df.drop("text"))
    doc_key = F.struct(*KEY, "doc_id")
    distinct_df = corpus.materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance, bucket_size)
    )
    members_df = corpus.materialize(
        distinct_df.join(
            components_df.toDF("fingerprint", "component"), "fingerprint", "left"
        )
    )
    linked_df = members_df.filter("component IS NOT NULL")
    representatives_df = linked_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    assignments_df = lookup(
        linked_df.drop("first"), representatives_df, ["component"]
    ).unionByName(members_df.filter("component IS NULL"))
    return lookup(
        fingerprints_df,
        assignments_df.drop("component"),
        ["fingerprint"],
        rows_are_stored=True,
    ).select(
        *fingerprints_df.columns,
        F.col("first.doc_id").alias("component_id"),
        (doc_key == F.col("first")).alias("is_first"),
    )


def deduplicate_by_group(docs_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Keep each group's first document. Ties on id and text go to the row whose JSON sorts first."""
    count_col = corpus.temp_column_name()
    order_col = corpus.temp_column_name()
    representatives_df = corpus.materialize(
        groups_df.filter("is_first").groupBy(*KEY).agg(F.count("*").alias(count_col))
    )
    matched_df = corpus.join_results(docs_df, representatives_df)
    unique_df = matched_df.filter(F.col(count_col) == 1).drop(count_col)
    if representatives_df.filter(F.col(count_col) > 1).isEmpty():
        return unique_df
    dedup_window = Window.partitionBy(*corpus.document_key().values()).orderBy(
        F.col(order_col)
    )
    ranked_df = (
        matched_df.filter(F.col(count_col) > 1)
        .withColumn(order_col, F.to_json(F.struct("*")))
        .withColumn(order_col, F.row_number().over(dedup_window))
    )
    return unique_df.union(
        ranked_df.filter(F.col(order_col) == 1).drop(count_col, order_col)
    )
