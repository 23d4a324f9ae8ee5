"""Brute-force, all-pairs reference implementations. Points are ordered by fiscal document."""

import numpy as np


def distances(points, others=None):
    others = points if others is None else others
    return np.sqrt(
        sum(
            (points[:, None, dim] - others[:, dim]) ** 2
            for dim in range(points.shape[1])
        )
    )


def nearest_neighbours(points, k=10):
    """Return the indices of each point's nearest neighbours, by rounded distance and then index."""
    dist = np.rint(distances(points) * 1e9)
    np.fill_diagonal(dist, np.inf)
    return np.argsort(dist, axis=1, kind="stable")[:, : min(k, len(points) - 1)]


def connectivity_penalties(points, labels):
    neighbours = nearest_neighbours(points)
    return (
        (labels[neighbours] != labels[:, None]) / np.arange(1, neighbours.shape[1] + 1)
    ).sum(axis=1)


def diameters_and_separations(points, labels):
    """Return each cluster's (diameter, separation), keyed by label."""
    dist = distances(points)
    return {
        label: (
            dist[labels == label][:, labels == label].max(),
            dist[labels == label][:, labels != label].min(initial=np.inf),
        )
        for label in np.unique(labels).tolist()
    }


def dunn(points, labels):
    diameters, separations = zip(*diameters_and_separations(points, labels).values())
    return (
        min(separations) / max(diameters)
        if len(diameters) > 1 and max(diameters)
        else None
    )


def silhouettes(dist, labels):
    """Return each point's silhouette width and nearest other cluster, given a distance matrix."""
    unique_labels, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    sums = dist @ (labels[:, None] == unique_labels)
    rows = np.arange(len(labels))
    within = sums[rows, cluster_idx] / np.maximum(sizes[cluster_idx] - 1, 1)
    means = sums / sizes
    means[rows, cluster_idx] = np.inf
    between = means.min(axis=1)
    widths = (between - within) / np.maximum(np.maximum(between, within), 1e-300)
    return (
        np.where(sizes[cluster_idx] == 1, 0, widths),
        unique_labels[means.argmin(axis=1)],
    )


def lloyd_kmeans(points, centroids, iterations=50):
    """Run Lloyd's algorithm and return the final centroids and each point's centroid index."""
    for _ in range(iterations):
        labels = distances(points, centroids).argmin(axis=1)
        centroids = centroids.copy()
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return centroids, distances(points, centroids).argmin(axis=1)


def sum_of_squares(points, labels):
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((members - members.mean(axis=0)) ** 2).sum() for members in clusters)


def average_linkage(points, k):
    dist = distances(points)
    indices = np.arange(len(points))
    np.fill_diagonal(dist, np.inf)
    labels = indices.copy()
    sizes = np.ones(len(points))
    nearest = dist.argmin(axis=1)
    for _ in range(len(points) - k):
        target = dist[indices, nearest].argmin()
        source = nearest[target]
        merged_dist = np.average(
            dist[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        dist[target] = dist[:, target] = merged_dist
        dist[source] = dist[:, source] = np.inf
        sizes[target] += sizes[source]
        labels[labels == source] = target
        is_stale = (labels == indices) & np.isin(nearest, [target, source])
        nearest[is_stale] = dist[is_stale].argmin(axis=1)
    return labels


def spanning_tree_weights(weights):
    """Return the sorted minimum spanning tree edge weights of a dense matrix (Prim's algorithm).

    The result is the same for every minimum spanning tree of the graph.
    """
    unvisited = np.arange(1, len(weights))
    min_weights = weights[0]
    mst_weights = []
    while len(unvisited):
        nearest = unvisited[min_weights[unvisited].argmin()]
        mst_weights.append(min_weights[nearest])
        unvisited = unvisited[unvisited != nearest]
        min_weights = np.minimum(min_weights, weights[nearest])
    return sorted(mst_weights)


def pam_cost(points, k):
    """Return the total distance to the nearest medoids after PAM's BUILD and SWAP phases."""
    dist, medoids = distances(points), []

    def add_best_medoid(current_medoids):
        costs = np.minimum(dist, dist[current_medoids].min(axis=0, initial=np.inf)).sum(
            axis=1
        )
        return costs.min(), [*current_medoids, costs.argmin()]

    for _ in range(k):
        cost, medoids = add_best_medoid(medoids)
    while True:
        best_swap = min(
            add_best_medoid(medoids[:i] + medoids[i + 1 :]) for i in range(k)
        )
        if best_swap[0] >= cost - 1e-12:
            return cost
        cost, medoids = best_swap


def dbscan(points, radius, min_neighbours):
    """Return each point's role (core, border or noise) and its cluster's first core point index."""
    dist = distances(points)
    is_neighbour = dist <= radius
    is_core = is_neighbour.sum(axis=1) >= min_neighbours
    clusters = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        frontier = [seed] if clusters[seed] < 0 else []
        while len(frontier):
            clusters[frontier] = seed
            frontier = np.flatnonzero(
                is_neighbour[frontier].any(axis=0) & is_core & (clusters < 0)
            )
    dist_to_cores = np.where(is_neighbour & is_core, dist, np.inf)

    def classify_point(i):
        if is_core[i]:
            return "core", clusters[i]
        if dist_to_cores[i].min() < np.inf:
            return "border", clusters[dist_to_cores[i].argmin()]
        return "noise", None

    return [classify_point(i) for i in range(len(points))]
