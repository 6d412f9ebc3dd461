"""A tree-structured conditional random field with exact inference by sum-product message passing.

Each node is a *wrapper* around the article, *content* or *boilerplate*. A node has a potential for
every (parent state, node state) pair, computed from the weights of its categorical features.
Message passing is vectorized across all trees in a batch, one depth level at a time.
"""

from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import run_starts, runs

WRAPPER, CONTENT, BOILERPLATE = range(3)

# Log potentials by (parent, child) state: content cannot contain a wrapper, and boilerplate can
# only contain boilerplate.
_LOG_ZERO = -1e4
_TRANSITION_MASK = np.array([[0, 0, 0], [_LOG_ZERO, 0, 0], [_LOG_ZERO, _LOG_ZERO, 0]])


class Trees(NamedTuple):
    """Nodes in document order, each with a parent index (-1 for a root), depth and feature ids."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray


def log_potentials(trees: Trees, weights: np.ndarray) -> np.ndarray:
    """Score every (parent state, node state) pair for each node. A leaf cannot be a wrapper."""
    return _apply_constraints(
        trees, sum(weights[column] for column in trees.features.T)
    )


def edge_marginals(trees: Trees, potentials: np.ndarray) -> np.ndarray:
    """Compute the joint probability of every (parent state, node state) pair for each node.

    A root is treated as the child of a wrapper.
    """
    depth_order = np.argsort(trees.depths, kind="stable")
    levels = [depth_order[nodes] for _, nodes in runs(trees.depths[depth_order])]
    child_messages = np.zeros((len(potentials), 3))
    joint = np.empty_like(potentials)
    for depth, nodes in reversed(list(enumerate(levels))):
        scores = potentials[nodes] + child_messages[nodes, None, :]
        max_scores = np.maximum(
            np.maximum(scores[..., 0], scores[..., 1]), scores[..., 2]
        )
        exp_scores = np.exp(np.maximum(scores - max_scores[..., None], -500))
        totals = exp_scores @ np.ones(3)
        joint[nodes] = exp_scores / totals[..., None]
        if depth:
            group_starts = run_starts(trees.parents[nodes])
            messages = max_scores + np.log(totals)
            child_messages[trees.parents[nodes[group_starts]]] = np.add.reduceat(
                messages, group_starts
            )
    for depth, nodes in enumerate(levels):
        parent_probs = (
            np.ones(3) @ joint[trees.parents[nodes]] if depth else np.eye(3)[[WRAPPER]]
        )
        joint[nodes] *= parent_probs[:, :, None]
    return joint


def content_marginals(trees: Trees, weights: np.ndarray) -> np.ndarray:
    """Return the marginal probability that each node is content."""
    return edge_marginals(trees, log_potentials(trees, weights))[:, :, CONTENT].sum(
        axis=1
    )


def fit(
    trees: Trees, states: np.ndarray, n_features: int, steps: int = 80
) -> np.ndarray:
    """Fit weights to the labelled states by maximum likelihood, using Adam and a small L2 penalty.

    The gradient is each feature's observed minus expected state-pair counts. A feature has one
    weight per node state and one per state pair. Boilerplate is the reference class, with weights
    fixed at 0.
    """
    observed = np.zeros((len(states), 3, 3))
    parent_states = np.where(trees.parents < 0, WRAPPER, states[trees.parents])
    observed[np.arange(len(states)), parent_states, states] = 1
    unique_rows, row_indices = np.unique(trees.features, axis=0, return_inverse=True)
    design_matrix = np.zeros((len(unique_rows), n_features), np.float32)
    np.put_along_axis(design_matrix, unique_rows, 1, axis=1)

    # The fourth entry on the parent-state axis holds the weights shared across all parent states.
    weights, momentum, second_moment = np.zeros((3, n_features, 4, 3), np.float32)
    for step in range(1, steps + 1):
        scores = design_matrix @ (weights[:, :3] + weights[:, 3:]).reshape(-1, 9)
        potentials = _apply_constraints(trees, scores[row_indices].reshape(-1, 3, 3))
        residuals = (observed - edge_marginals(trees, potentials)).reshape(-1, 9)
        row_residuals = np.column_stack(
            [np.bincount(row_indices, pair) for pair in residuals.T]
        )
        pair_grad = (design_matrix.T @ row_residuals.astype(np.float32)).reshape(
            -1, 3, 3
        )
        grad = (
            np.concatenate([pair_grad, pair_grad.sum(axis=1, keepdims=True)], axis=1)
            - 0.3 * weights
        )
        grad[..., BOILERPLATE] = 0
        momentum += 0.2 * (grad - momentum)
        second_moment += 0.1 * (grad**2 - second_moment)
        direction = (
            momentum
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-6)
        )
        weights += 0.2 * (1 - step / (steps + 1)) * direction
    return (weights[:, :3] + weights[:, 3:]).astype(float)


def _apply_constraints(trees: Trees, scores: np.ndarray) -> np.ndarray:
    potentials = scores + _TRANSITION_MASK
    is_leaf = np.bincount(trees.parents + 1, minlength=len(scores) + 1)[1:] == 0
    potentials[is_leaf, :, WRAPPER] = _LOG_ZERO
    return potentials
