"""Reference graph algorithms used to verify the distributed implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tests.support.plain_model import TERMINAL_STATES


def terminal_routes(transition_counts):
    """Compute routes to terminal states from transition counts keyed by ``(from_state, to_state)``.

    Uses edge relaxation for the shortest and most likely paths, and a linear solve for absorption
    probabilities.
    """
    outgoing_counts = Counter()
    for (source, _), count in transition_counts.items():
        outgoing_counts[source] += count
    edge_probs = {
        edge: count / outgoing_counts[edge[0]]
        for edge, count in transition_counts.items()
        if edge[0] not in TERMINAL_STATES
    }
    routes = []
    for terminal in TERMINAL_STATES:
        min_hops = {terminal: 0}
        max_path_probs = {terminal: 1.0}
        for _ in outgoing_counts:
            for (source, target), edge_prob in edge_probs.items():
                if target in max_path_probs:
                    min_hops[source] = min(
                        min_hops.get(source, len(outgoing_counts)), min_hops[target] + 1
                    )
                    max_path_probs[source] = max(
                        max_path_probs.get(source, 0),
                        max_path_probs[target] * edge_prob,
                    )
        states = sorted(max_path_probs.keys() - {terminal})
        transition_matrix = np.array(
            [[edge_probs.get((a, b), 0) for b in states] for a in states]
        ).reshape(len(states), len(states))
        absorption_probs = np.linalg.solve(
            np.eye(len(states)) - transition_matrix,
            [edge_probs.get((a, terminal), 0) for a in states],
        )
        for state, probability in zip(states, absorption_probs.tolist(), strict=True):
            metrics = {
                "probability": probability,
                "best": max_path_probs[state],
                "moves": min_hops[state],
            }
            routes.append({"source": state, "target": terminal, **metrics})
    return routes


def components(edges):
    """Return the connected components that have more than one vertex."""
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {frozenset(group) for group in groups.values() if len(group) > 1}
