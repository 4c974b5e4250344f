"""Exact absorption probabilities for the state transition graph, computed by state elimination.

Eliminating a state replaces every path through it with a direct edge. Once only edges into
terminal states remain, their weights are the result, however likely a cycle is to repeat; stepwise
iteration would need millions of passes to converge on a looping state.

Each edge has three weights: ``probability``, the sum over the paths it represents; ``best``, the
probability of the most likely single path; and ``moves``, the length of the shortest path.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from casewatch.functions.states import TERMINAL_STATES, is_terminal
from casewatch.operators.skew import lookup, lookup_materialized
from casewatch.sources.scratch import materialize
from casewatch.sources.tables import create_local_table

MAX_CORE_STATES = 500
_EDGE_DDL = "source string, target string, probability double, best double, moves int"


def compute_terminal_routes(
    transition_counts: DataFrame, max_core_states: int = MAX_CORE_STATES
) -> DataFrame:
    """Return one edge from each non-terminal state to each terminal state it can reach.

    ``transition_counts`` has one row per ``(from_state, to_state, moves)``. A state machine has few
    states, but misspellings can add many more. States are therefore eliminated with joins until at
    most ``max_core_states`` remain, and that core is solved on the driver as a small matrix.
    """
    counts = transition_counts.filter(~is_terminal("from_state"))
    totals = counts.groupBy("from_state").agg(F.expr("sum(moves) AS total"))
    edges = lookup(counts, totals, ["from_state"]).selectExpr(
        "from_state AS source",
        "to_state AS target",
        "moves / total AS probability",
        "moves / total AS best",
        "1 AS moves",
    )
    eliminated = []
    while (core_edges := _collect_core_edges(edges, max_core_states)) is None:
        out_edges, edges = _eliminate_independent_states(
            _remove_self_loops(edges), len(eliminated)
        )
        eliminated.append(out_edges)
    routes = create_local_table(edges.sparkSession, _solve_core(core_edges), _EDGE_DDL)
    for out_edges in reversed(eliminated):
        known_routes = materialize(routes)
        routes = known_routes.unionByName(
            _merge_parallel_edges(
                out_edges.filter(is_terminal("target")),
                _compose_edges(out_edges, known_routes),
            )
        )
    return routes


def _collect_core_edges(edges: DataFrame, max_states: int) -> list[Row] | None:
    """Collect the edges, or return None if there are more than ``max_states`` source states.

    Non-terminal states without outgoing edges are merged into a single null target.
    """
    sources = [
        row.source for row in edges.select("source").distinct().take(max_states + 1)
    ]
    if len(sources) > max_states:
        return None
    is_source_or_terminal = F.col("target").isin(*sources, *TERMINAL_STATES)
    return _merge_parallel_edges(
        edges.withColumn("target", F.when(is_source_or_terminal, F.col("target")))
    ).collect()


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay absorption, and renormalize the remaining probabilities."""
    non_loop_edges = edges.filter("source <> target")
    totals = non_loop_edges.groupBy("source").agg(F.expr("sum(probability) AS total"))
    normalized = F.expr("coalesce(try_divide(probability, total), 0)")
    return materialize(
        lookup(non_loop_edges, totals, ["source"])
        .withColumn("probability", normalized)
        .drop("total")
    )


def _eliminate_independent_states(
    edges: DataFrame, iteration: int
) -> tuple[DataFrame, DataFrame]:
    """Eliminate each state whose degree is lower than all its neighbours', breaking ties by hash.

    These states form an independent set, so they can be eliminated in a single pass. Returns their
    outgoing edges and the reduced graph.
    """
    ranks = materialize(
        edges.selectExpr("posexplode(array(source, target)) AS (side, state)")
        .groupBy("state")
        .agg(F.expr("count(*) AS degree"), F.expr("min(side) = 0 AS has_exits"))
        .filter("has_exits")
        .selectExpr(
            "state", f"struct(degree, xxhash64({iteration}, state), state) AS rank"
        )
    )
    ranked = lookup_materialized(edges, ranks.toDF("source", "source_rank"), ["source"])
    ranked = lookup_materialized(
        ranked, ranks.toDF("target", "target_rank"), ["target"], "inner"
    )
    higher_ranked = ranked.selectExpr(
        "if(source_rank > target_rank, source, target) AS source"
    )
    retained_states = materialize(higher_ranked.distinct())
    out_edges = materialize(
        lookup_materialized(edges, retained_states, ["source"], "left_anti")
    )
    retained_edges = lookup_materialized(
        edges, retained_states, ["source"], "left_semi"
    )
    eliminated_states = out_edges.selectExpr("source AS target").distinct()
    direct_edges = lookup(retained_edges, eliminated_states, ["target"], "left_anti")
    return out_edges, materialize(
        _merge_parallel_edges(direct_edges, _compose_edges(retained_edges, out_edges))
    )


def _compose_edges(first: DataFrame, materialized_second: DataFrame) -> DataFrame:
    """Compose each edge of ``first`` with the ``materialized_second`` edges leaving its target."""
    second = materialized_second.selectExpr(
        "source AS target", "struct(* EXCEPT (source)) AS next"
    )
    return lookup_materialized(first, second, ["target"], "inner").selectExpr(
        "source",
        "next.target",
        "probability * next.probability AS probability",
        "best * next.best AS best",
        "moves + next.moves AS moves",
    )


def _merge_parallel_edges(
    edges: DataFrame, extra_edges: DataFrame | None = None
) -> DataFrame:
    """Aggregate edges that have the same source and target."""
    return (
        (edges if extra_edges is None else edges.unionByName(extra_edges))
        .groupBy("source", "target")
        .agg(
            F.expr("sum(probability) AS probability"),
            F.expr("max(best) AS best"),
            F.expr("min(moves) AS moves"),
        )
    )


def _solve_core(edges: list[Row]) -> list[tuple]:
    """Run state elimination on dense matrices, avoiding subtraction to preserve precision."""
    sources = sorted({edge.source for edge in edges})
    index = {state: i for i, state in enumerate([*sources, *TERMINAL_STATES, None])}
    shape = (len(sources), len(index))
    probability, best, moves = np.zeros(shape), np.zeros(shape), np.full(shape, np.inf)
    for edge in edges:
        cell = index[edge.source], index[edge.target]
        probability[cell], best[cell], moves[cell] = (
            edge.probability,
            edge.best,
            edge.moves,
        )
    for pivot in range(len(sources)):
        probability[pivot, pivot], best[pivot, pivot], moves[pivot, pivot] = (
            0,
            0,
            np.inf,
        )
        probability[pivot] /= probability[pivot].sum() or 1
        if not np.isfinite(moves[pivot]).any():
            continue
        probability += np.outer(probability[:, pivot], probability[pivot])
        best = np.maximum(best, np.outer(best[:, pivot], best[pivot]))
        moves = np.minimum(moves, np.add.outer(moves[:, pivot], moves[pivot]))
        probability[:, pivot], best[:, pivot], moves[:, pivot] = 0, 0, np.inf
    cells = (
        (source, terminal, (index[source], index[terminal]))
        for source in sources
        for terminal in TERMINAL_STATES
    )
    return [
        (source, terminal, min(probability[cell], 1.0), best[cell], int(moves[cell]))
        for source, terminal, cell in cells
        if np.isfinite(moves[cell])
    ]
