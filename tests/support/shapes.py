"""Point cloud generators that exercise edge cases of the spatial algorithms."""

import numpy as np

from payrank.operators.small_tables import create_literal_table

NUM_POINTS = 1_500


def lattice(random):
    """Generate grid points with many duplicates and tied distances; a third are identical."""
    points = random.integers(0, 4, (NUM_POINTS, 5)) / 32
    points[::3] = points[0]
    return points


def sphere(random):
    """Generate points on a sphere, so nearly every point is a candidate diameter endpoint."""
    directions = random.normal(size=(NUM_POINTS, 5))
    return 0.5 + 0.08 * directions / np.linalg.norm(directions, axis=1, keepdims=True)


def islands(random):
    """Generate dense clusters roughly one DBSCAN radius apart, plus distant outliers."""
    centers = np.cumsum(random.uniform(0.014, 0.026, (30, 5)), axis=0) + 0.1
    points = centers[random.integers(0, 30, NUM_POINTS)] + random.normal(
        0, 0.004, (NUM_POINTS, 5)
    )
    points[:20] = random.random((20, 5))
    return points


def document(position):
    return f"{position:05}"


def create_points_df(spark, points, labels):
    rows = zip(map(document, range(len(points))), points.tolist(), labels.tolist())
    schema = "fiscaldocument string, features array<double>, labels array<int>"
    return create_literal_table(spark, rows, schema).repartition(5).checkpoint()
