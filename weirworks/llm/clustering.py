"""Seeded in-memory k-means, used to fit codebooks and centroids on bounded samples."""

import numpy as np

# Lloyd's algorithm stops when an iteration reduces the squared error by less than this fraction.
TOLERANCE = 1e-3


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with shape (n_points, n_centroids)."""
    squared_norm_sums = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum(
        "ij,ij->i", centroids, centroids
    )
    return np.maximum(squared_norm_sums - 2 * (points @ centroids.T), 0)


def k_means(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Fit up to k centroids with k-means++ initialization, dropping empty clusters. Requires at least one point."""
    rng = np.random.default_rng(seed)
    init_indices = [rng.integers(len(points))]
    min_distances = squared_distances(points, points[init_indices])[:, 0].astype(float)
    while len(init_indices) < k and min_distances.sum() > 0:
        init_indices.append(
            rng.choice(len(points), p=min_distances / min_distances.sum())
        )
        min_distances = np.minimum(
            min_distances, squared_distances(points, points[init_indices[-1:]])[:, 0]
        )

    centroids = points[init_indices]
    previous_error = np.inf
    while True:
        distances = squared_distances(points, centroids)
        labels, error = distances.argmin(axis=1), distances.min(axis=1).sum()
        centroids = np.stack(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        if error >= previous_error * (1 - TOLERANCE):
            return centroids
        previous_error = error
