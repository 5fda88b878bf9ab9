"""Clusters of vectors against a plain k-means over whole numbers."""

import hashlib
from itertools import product

import numpy as np
import pytest

from drivewatch.llm.clusters import cluster_vectors, embedding_clusters, hilbert_position, nearest_centroids
from drivewatch.sources.files import read_table


def plain_clusters(vectors, centroids, rounds=3):
    for n in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if n < rounds:
            groups = [vectors[nearest == c] for c in range(len(centroids))]
            centroids = np.array([g.sum(axis=0) // len(g) if len(g) else c for g, c in zip(groups, centroids)])
    return nearest, distances.min(axis=1), centroids


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3), (5, 2), (8, 1)])
def test_curve_visits_every_cell_once_and_moves_to_a_neighbour(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    positions = hilbert_position(cells, bits)
    assert sorted(positions) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[positions.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_boxes_leave_out_only_centroids_that_are_not_nearest():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-50, 50, (20, 3))
    for centre in rng.integers(-50, 50, (50, 3)):
        vectors = centre + rng.integers(-4, 5, (30, 3))
        found, distances = nearest_centroids(vectors, vectors.min(axis=0), vectors.max(axis=0), centroids)
        every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert (found == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()


@pytest.mark.parametrize("block_rows", [1, 7, 256])
def test_clusters_match_plain_rounds(spark, block_rows):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-9, 9, (150, 4)), np.full((200, 4), 3), rng.integers(90, 99, (30, 4))])
    starts = np.array([vectors[0], vectors[0], vectors[1], [5000] * 4, vectors[-1]])  # a tie and a cluster that stays empty
    odd = [None, [], [1, 2, 3], [1, None, 2, 3], [1, 2, 3, 4, 5]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<int>, cluster int")
    assigned, centroids = cluster_vectors(table, starts.tolist(), block_rows=block_rows)
    nearest, distances, moved = plain_clusters(vectors, starts)
    assert sorted(map(tuple, assigned.collect())) == list(zip(range(len(vectors)), nearest, distances))
    assert centroids == moved.tolist()


def test_no_vectors_no_starts_and_components_beyond_exact_distances(spark):
    table = spark.createDataFrame([(None, [1, 2]), (None, [1, 2])], "vec_id long, embedding array<long>")
    assert [tuple(r) for r in cluster_vectors(table, [[0, 2]])[0].collect()] == [(None, 0, 0)] * 2
    assert cluster_vectors(table.limit(0), [[0, 2]])[0].count() == 0
    assert cluster_vectors(table, [])[0].count() == 0
    with pytest.raises(ValueError, match="exact"):
        cluster_vectors(spark.createDataFrame([(1, [1 << 40])], "vec_id long, embedding array<long>"), [[0]])


def test_embedding_clusters_and_their_sums(spark, odd):
    usable = lambda v: v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, odd, "embeddings").collect() if usable(r.embedding)]
    ids, vectors = [i for i, _ in rows], np.floor(64 * np.array([v for _, v in rows])).astype(int)
    by_hash = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    nearest, distances, centroids = plain_clusters(vectors, vectors[by_hash[:16]])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [
        (i, c, d, distances[nearest == c].sum(), distances.sum(), digests[c]) for i, c, d in zip(ids, nearest, distances)
    ]
    assert sorted(map(tuple, embedding_clusters(spark, odd).collect())) == sorted(expected)
