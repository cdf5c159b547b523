"""Single-machine reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, float)])


def standardize(features, train_mask) -> np.ndarray:
    features = np.asarray(features, float)
    return (features - features[train_mask].mean(axis=0)) / features[train_mask].std(
        axis=0
    )


def fit_logistic_weights(features, labels, reg_param: float) -> np.ndarray:
    """Minimize the summed log loss plus ``reg_param / 2 * ||coef||^2`` with Newton's method."""
    inputs = add_intercept(features)
    labels = np.asarray(labels, float)
    penalty = reg_param * np.diag([0] + [1] * (inputs.shape[1] - 1))
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + penalty
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - labels) + penalty @ weights
        )
    return weights


def logistic_probabilities(
    features, labels, train_mask, reg_param: float
) -> np.ndarray:
    features = np.asarray(features, float)
    labels = np.asarray(labels)
    weights = fit_logistic_weights(features[train_mask], labels[train_mask], reg_param)
    return 1 / (1 + np.exp(-add_intercept(features) @ weights))


def multinomial_probabilities(
    features, labels, train_mask, reg_param: float
) -> np.ndarray:
    design_matrix = add_intercept(
        np.asarray(features) - np.mean(np.asarray(features), axis=0)
    )
    inputs = design_matrix[train_mask]
    targets = np.eye(3)[np.asarray(labels)[train_mask]]
    penalty = reg_param * np.diag(([0] + [1] * (inputs.shape[1] - 1)) * 3)
    weights = np.zeros((3, inputs.shape[1]))
    for _ in range(30):
        probs = softmax(inputs @ weights.T)
        jacobian = probs[:, :, None] * (np.eye(3) - probs[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", jacobian, inputs, inputs).reshape(
            penalty.shape
        )
        gradient = ((probs - targets).T @ inputs).ravel() + penalty @ weights.ravel()
        weights -= np.linalg.lstsq(hessian + penalty, gradient)[0].reshape(
            weights.shape
        )
    return softmax(design_matrix @ weights.T)


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def within_cluster_sum_of_squares(points: np.ndarray, labels) -> float:
    clusters = [points[np.asarray(labels) == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def best_k_means_inertia(points: np.ndarray, k: int, num_runs: int) -> float:
    """Return the lowest inertia across ``num_runs`` converged runs of k-means++."""
    rng = np.random.default_rng(1)
    best_inertia = np.inf
    for _ in range(num_runs):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        prev_labels, labels = None, squared_distances(points, centroids).argmin(axis=1)
        while not np.array_equal(prev_labels, labels):
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
            prev_labels, labels = labels, squared_distances(points, centroids).argmin(
                axis=1
            )
        best_inertia = min(best_inertia, within_cluster_sum_of_squares(points, labels))
    return best_inertia


def ward_clusters(points: np.ndarray, k: int) -> np.ndarray:
    """Compute exact Ward cluster labels from the full pairwise cost matrix."""
    costs = squared_distances(points, points)
    np.fill_diagonal(costs, np.inf)
    labels = np.arange(len(points))
    sizes = np.ones(len(points))
    for _ in range(len(points) - k):
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        merged_costs = (
            (sizes[a] + sizes) * costs[a]
            + (sizes[b] + sizes) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = merged_costs / (sizes[a] + sizes[b] + sizes)
        costs[b] = costs[:, b] = np.inf
        sizes[a] += sizes[b]
        labels[labels == b] = a
    return labels
