"""Connected components by randomised contraction.

In each iteration, every vertex merges into the member of its neighbourhood with the smallest hash.
This removes a constant fraction of the vertices, so even a long chain takes a logarithmic number of
iterations, each on a smaller graph (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). All per-vertex work is an aggregation or a skew-safe lookup, so high-degree
vertices are not a bottleneck.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.skew import lookup_materialized
from casewatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of the edges ``(a, b)`` with its ``component``, a representative vertex."""
    active_edges = materialize(_normalize_edges(edges))
    leader_maps = []
    for iteration in count():
        leaders = materialize(_choose_leaders(active_edges, iteration))
        leader_maps.append(leaders)
        active_edges = materialize(
            _normalize_edges(
                _relabel(_relabel(active_edges, "a", leaders), "b", leaders)
            )
        )
        if active_edges.isEmpty():
            break
    labels, *remaining_maps = leader_maps
    for leaders in remaining_maps:
        labels = _relabel(labels, "leader", leaders)
    return materialize(labels.toDF("vertex", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_expr(vertex: str) -> str:
        return f"struct(xxhash64({iteration}, {vertex}) AS rank, {vertex} AS leader)"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS vertex",
        f"least({rank_expr('a')}, {rank_expr('b')}) AS candidate",
    )
    return candidates.groupBy("vertex").agg(F.expr("min(candidate).leader AS leader"))


def _relabel(df: DataFrame, vertex_column: str, leaders: DataFrame) -> DataFrame:
    joined = lookup_materialized(
        df, leaders.toDF(vertex_column, "_leader"), [vertex_column]
    )
    return joined.withColumn(
        vertex_column, F.coalesce("_leader", vertex_column)
    ).select(*df.columns)
