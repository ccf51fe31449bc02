import hashlib

import numpy as np
import pytest

from trialframe.llm.clustering import cluster_vectors


def direct(rows, clusters, rounds):
    """K-means over whole vectors, one distance matrix a round."""
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), np.floor(256 * np.array(r[1])).tolist()))
    vectors = np.array([np.floor(256 * np.array(v)) for _, v in rows], np.int64)
    centroids = vectors[:clusters].copy()
    for last in [*[False] * rounds, True]:
        distance = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = distance.argmin(1)
        if not last:
            for c in set(nearest.tolist()):
                centroids[c] = vectors[nearest == c].sum(0) // (nearest == c).sum()
    least = distance.min(1)
    return sorted(
        (rows[i][0], int(c), int(least[i]), int(least[nearest == c].sum()), int(least.sum()), centroids[c].tolist())
        for i, c in enumerate(nearest)
    )


@pytest.mark.parametrize("dimensions", [3, 4])
def test_clusters_equal_a_direct_computation(spark, dimensions):
    draw = np.random.default_rng(4)
    # few values, so that equal distances, repeated vectors and empty clusters occur
    rows = [(int(i), (draw.integers(-3, 3, dimensions) / 8).tolist()) for i in range(400)]
    rows += [(7, rows[7][1]), (7, rows[7][1]), (8, rows[9][1])]
    odd = [(900, None), (901, [0.5] * (dimensions - 1)), (902, [None] + [0.5] * (dimensions - 1)), (903, [float("nan")] * dimensions), (904, [float("-inf")] * dimensions)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>").selectExpr("id", "vector", "1 as cluster", "2 as centroid").repartition(5)
    found = cluster_vectors(table, "id", "vector", 9, 4, dimensions)
    assert found.columns == ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted(map(tuple, found.collect())) == direct(rows, 9, 4)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.1])], "id long, vector array<double>")
    assert sorted((r.id, r.distance) for r in cluster_vectors(table, "id", "vector", 5, 2, 2).collect()) == [(1, 0), (2, 0)]
    assert cluster_vectors(table.limit(0), "id", "vector", 5, 2, 2).count() == 0
