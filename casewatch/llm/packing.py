"""Bin-pack document pieces into training sequences, using linear grouping and best fit.

This follows Fernandez de la Vega and Lueker (1981). Large pieces are rounded up to the longest
length in their group, and the packing is optimised over the few distinct sizes that remain. The
actual pieces then replace the rounded ones, and the small pieces are packed by best fit into the
actual remaining capacity.

Lengths are integers up to the capacity, so the driver plans from histograms of bounded size. A plan
refers to pieces and sequences by rank. Spark computes the ranks in slices, so ranking stays
distributed even when many rows have the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm import configurations, corpus
from casewatch.llm.configurations import PlacementRun
from casewatch.operators.ordered import prepare_ordered_rows, sum_before
from casewatch.operators.skew import join_materialized


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 4096,
    n_groups: int = 512,
    small_share: float = 0.25,
) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises an error. Pieces of at most ``small_share`` of the capacity count as small. Rounding the
    rest into ``n_groups`` groups adds at most as many sequences as there are pieces in one group.

    Every row is placed separately, including duplicates, and the result is deterministic. Other
    columns pass through and are shuffled at most once. Empty input produces empty output.
    """
    corpus.require(
        {"a group or more": n_groups > 0, "a share up to 1": 0 <= small_share <= 1}
    )
    row_id_col = corpus.temp_column_name()
    row_id = F.expr(
        "struct(xxhash64(_metadata.file_name) AS file, _metadata.row_index)"
    )
    materialized = corpus.materialize(pieces.drop("sequence_id", "offset")).withColumn(
        row_id_col, row_id
    )
    lengths = materialized.select(
        F.col("length").cast("bigint"),
        "doc_id",
        "piece",
        F.col(row_id_col).alias("address"),
    )
    placements = _places(lengths, capacity, n_groups, int(small_share * capacity))
    return join_materialized(
        materialized, placements.withColumnRenamed("address", row_id_col), [row_id_col]
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids``, total ``length`` and ``pieces``."""
    piece_expr = "struct(offset, doc_id, piece, length) AS place"
    sorted_pieces = F.expr(
        f"sort_array(collect_list(struct({piece_expr}, ids))) AS held"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.expr("sum(length) AS length"))
        .selectExpr(
            "sequence_id",
            "aggregate(held.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "length",
            "held.place AS pieces",
        )
    )


@corpus.settled
def _places(lengths: DataFrame, capacity: int, n_groups: int, small: int) -> DataFrame:
    histogram = _collect_histogram(
        lengths, F.when(F.col("length").between(1, capacity), F.col("length"))
    )
    corpus.require({f"lengths from 1 to {capacity}": None not in histogram})
    large_sizes = Counter({size: n for size, n in histogram.items() if size > small})
    longest_first = ["slack", "doc_id", "piece", "address"]
    ranked = _with_rank(
        lengths.withColumn("slack", capacity - F.col("length")), longest_first
    )
    items = corpus.materialize(ranked.select("rank", "length", "address"))

    rounded_sizes = configurations.round_up_sizes(large_sizes, n_groups)
    plan = configurations.plan_configurations(rounded_sizes, capacity)
    large_items = corpus.materialize(
        _assign_bins(items.filter(F.col("length") > small), plan)
    )

    remaining_capacity = large_items.groupBy("bin").agg(
        (capacity - F.sum("length")).alias("room")
    )
    bins = corpus.materialize(
        _with_rank(remaining_capacity, ["room", "bin"]).withColumnRenamed(
            "rank", "sequence_id"
        )
    )
    plan = configurations.plan_best_fit(
        histogram - large_sizes, _collect_histogram(bins, "room"), capacity
    )
    small_placements = _assign_bins(
        items.filter(F.col("length") <= small), plan, large_sizes.total()
    )

    large_placements = join_materialized(large_items, bins, ["bin"]).drop("bin", "room")
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("rank")
    )
    return large_placements.unionByName(
        small_placements.withColumnRenamed("bin", "sequence_id")
    ).select(
        "address", "sequence_id", (cumulative_length - F.col("length")).alias("offset")
    )


def _collect_histogram(df: DataFrame, column: Column | str) -> Counter[int]:
    return Counter(dict(df.groupBy(column).count().collect()))


def _with_rank(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return prepare_ordered_rows(df, [], order_by).scan(rank=sum_before(F.lit(1))).rows


def _assign_bins(
    items: DataFrame, plan: Sequence[PlacementRun], first_rank: int = 0
) -> DataFrame:
    """Add the planned ``bin`` for each rank. The plan's size is bounded by the capacity."""
    first_items, first_bins, items_per_bin = np.array(plan, np.int64).reshape(-1, 3).T

    def lookup_bins(ranks: pa.Array) -> pa.Array:
        item_indices = ranks.to_numpy() - first_rank
        run_indices = np.searchsorted(first_items, item_indices, "right") - 1
        return pa.array(
            first_bins[run_indices]
            + (item_indices - first_items[run_indices]) // items_per_bin[run_indices]
        )

    return items.withColumn("bin", F.arrow_udf(lookup_bins, "bigint")("rank"))
