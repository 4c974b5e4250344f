"""A tree-structured conditional random field (CRF) that labels each node as content (1) or not (0).

A node's unary potential is linear in its features. A pairwise potential table links its label to
its parent's. Each node kind has its own weights and table. On a tree, one upward and one downward
sum-product pass give exact marginals, and therefore the exact gradient of the likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from casewatch.llm.arrays import find_run_starts
from casewatch.llm.learning import minimize, sigmoid

_STEPS, _RATE, _RIDGE = 150, 0.5, 0.05


class Forest:
    """The nodes of many trees in topological order (parents first). A root's parent is -1."""

    def __init__(self, parents: np.ndarray, kinds: np.ndarray, features: np.ndarray):
        self.parents = parents
        self.kinds = kinds
        self.features = features
        depths = []
        for parent in parents.tolist():
            depths.append(depths[parent] + 1 if parent >= 0 else 0)
        order = np.argsort(depths, kind="stable")
        # Group nodes by depth so that message passing is vectorized per level.
        self.levels = np.split(order, find_run_starts(np.array(depths)[order]))[2:]


@dataclass(frozen=True)
class TreeModel:
    """Log-potentials: unary ``weights[kind]`` and pairwise ``edges[kind, parent, child]``."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's P(content), both marginal and conditional on each parent label."""
        unary = np.take_along_axis(
            forest.features @ self.weights.T, forest.kinds[:, None], axis=1
        )
        upward_logits = unary[:, 0]
        conditionals = np.zeros((len(unary), 2))
        for nodes in reversed(forest.levels):
            edges = self.edges[forest.kinds[nodes]]
            content_scores = edges[:, :, 1] + upward_logits[nodes, None]
            message = np.logaddexp(edges[:, :, 0], content_scores)
            conditionals[nodes] = np.exp(content_scores - message)
            np.add.at(
                upward_logits, forest.parents[nodes], message[:, 1] - message[:, 0]
            )
        probs = sigmoid(upward_logits)
        for nodes in forest.levels:
            p_parent = probs[forest.parents[nodes]]
            probs[nodes] = (1 - p_parent) * conditionals[
                nodes, 0
            ] + p_parent * conditionals[nodes, 1]
        return probs, conditionals


def fit_tree_model(forest: Forest, labels: np.ndarray, n_kinds: int) -> TreeModel:
    """Fit the CRF to the labels of all nodes by maximum likelihood with light L2 regularization."""
    kind_mask = np.eye(n_kinds)[forest.kinds].T
    non_root_mask = kind_mask * (forest.parents >= 0)

    def compute_sufficient_stats(
        probs: np.ndarray, conditionals: np.ndarray
    ) -> list[np.ndarray]:
        p_parent = probs[forest.parents]
        parent_dist = np.stack([1 - p_parent, p_parent], axis=1)
        pairs = [
            non_root_mask @ (parent_dist * child)
            for child in (1 - conditionals, conditionals)
        ]
        return [(kind_mask * probs) @ forest.features, np.stack(pairs, axis=2)]

    observed = compute_sufficient_stats(
        labels.astype(float), labels[:, None].astype(float)
    )

    def compute_gradients(*parameters: np.ndarray) -> list[np.ndarray]:
        expected = compute_sufficient_stats(*TreeModel(*parameters).marginals(forest))
        return [
            e - o + _RIDGE * p
            for e, o, p in zip(expected, observed, parameters, strict=True)
        ]

    initial_params = [np.zeros_like(stat) for stat in observed]
    return TreeModel(*minimize(compute_gradients, initial_params, _STEPS, _RATE))
