"""A conditional random field with one binary variable per node of a forest.

Each node has a unary potential computed from its features and a pairwise potential with its parent.
An upward and a downward pass of sum-product belief propagation give exact marginals. Both passes
are vectorised over all nodes at the same depth, across all trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_EDGE_KINDS = 2


@dataclass(frozen=True)
class Forest:
    """A forest stored as arrays of each node's parent (-1 for a root), depth and parent edge kind.

    Features are stored sparsely: node `feature_nodes[i]` has feature `feature_ids[i]`.
    """

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    feature_nodes: np.ndarray
    feature_ids: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return the node indices grouped by depth, starting at depth 1."""
        by_depth = np.argsort(self.depths, kind="stable")
        return np.split(by_depth, np.flatnonzero(np.diff(self.depths[by_depth])) + 1)[
            1:
        ]


@dataclass(frozen=True)
class TreeModel:
    """Log-potentials: `weights[feature]` for state 1, and `edges[kind, parent state, state]`."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of state 1 and its joint distribution with its parent."""
        n_nodes = len(forest.parents)
        levels = forest.levels()
        edges = self.edges[forest.edge_kinds]
        # Upward pass: compute the log-odds of each node's state given only its subtree.
        logits = (
            np.bincount(forest.feature_nodes, self.weights[forest.feature_ids], n_nodes)
            * 1.0
        )
        for nodes in reversed(levels):
            messages = np.logaddexp(
                edges[nodes, :, 0], edges[nodes, :, 1] + logits[nodes, None]
            )
            np.add.at(logits, forest.parents[nodes], messages[:, 1] - messages[:, 0])
        # Downward pass: given its parent's state, a node depends only on its subtree.
        conditional = _sigmoid(edges[:, :, 1] - edges[:, :, 0] + logits[:, None])
        conditional = np.stack([1 - conditional, conditional], axis=2)
        marginal = _sigmoid(logits)
        joint = np.zeros((n_nodes, 2, 2))
        for nodes in levels:
            p_parent = marginal[forest.parents[nodes]]
            joint[nodes] = (
                np.column_stack([1 - p_parent, p_parent])[:, :, None]
                * conditional[nodes]
            )
            marginal[nodes] = joint[nodes, :, 1].sum(axis=1)
        return marginal, joint


def fit_tree_model(
    forest: Forest,
    states: np.ndarray,
    n_features: int,
    penalty: float = 1.0,
    n_steps: int = 150,
) -> TreeModel:
    """Maximise the L2-regularised log-likelihood of the nodes' `states` using Adam.

    The gradient is the observed minus the expected count of each feature and pair of states.
    """
    children = np.flatnonzero(forest.parents >= 0)
    observed = np.zeros((len(states), 2, 2))
    observed[children, states[forest.parents[children]], states[children]] = 1

    def build_model(parameters: np.ndarray) -> TreeModel:
        return TreeModel(
            parameters[:n_features], parameters[n_features:].reshape(-1, 2, 2)
        )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        marginal, joint = build_model(parameters).marginals(forest)
        residuals = (states - marginal)[forest.feature_nodes]
        edge_grad = np.eye(N_EDGE_KINDS)[forest.edge_kinds].T @ (
            observed - joint
        ).reshape(-1, 4)
        loglik_grad = np.append(
            np.bincount(forest.feature_ids, residuals, n_features), edge_grad
        )
        return loglik_grad - penalty * parameters

    parameters, moment1, moment2 = np.zeros((3, n_features + 4 * N_EDGE_KINDS))
    for step in range(1, n_steps + 1):
        gradient = compute_gradient(parameters)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        parameters = parameters + 0.2 * (1 - step / (n_steps + 1)) * direction
    return build_model(parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
