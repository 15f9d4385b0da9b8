import hashlib
from collections import Counter

import numpy as np
import pytest

from delaylake.llm import centroid_clusters, near_vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, cluster int"


def made_up_vectors(seed=1, count=400, width=64):
    """Vectors around a few centres, with copies, a hot one and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (12, width))
    rows = [centres[i % 12] + rng.normal(0, 0.05, width) for i in range(count)]
    rows += [rows[0]] * 150 + rows[5:15]
    rows = [[float(np.float32(v)) for v in row] for row in rows]
    odd = [None, [], [0.1] * 3, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [None] + [0.1] * (width - 1)]
    return list(enumerate(rows + odd)) + [(3, rows[3])]


def is_usable(vector):
    return vector is not None and None not in vector and np.isfinite(vector).all()


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(i, v, 0, "x", 7) for i, v in made_up_vectors()], SCHEMA).repartition(3)


def plain_clusters(vectors, clusters, rounds):
    """Centroids and assignments with Python integers, one vector at a time."""
    kept = [(i, [int(np.floor(256 * c)) for c in v]) for i, v in vectors if v and len(v) == 64 and is_usable(v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [x for _, x in first]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, x in kept:
            members[nearest(x)[1]].append(x)
        centroids = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centroids)]
    return [(i, *nearest(x)[::-1]) for i, x in kept], centroids


def test_clusters_equal_plain_integer_clustering(vectors):
    expected, centroids = plain_clusters(made_up_vectors(), 10, 3)
    inertia = Counter()
    for _, cluster, distance in expected:
        inertia[cluster] += distance
    rows = centroid_clusters.clustered_vectors(vectors, 10, 3).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == sorted(expected)
    for r in rows:
        digest = hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert (r.cluster_inertia, r.inertia, r.centroid_sha256) == (inertia[r.cluster], sum(inertia.values()), digest)


def test_equal_distance_goes_to_the_smaller_centroid():
    best, distance = centroid_clusters.nearest(np.array([[0, 0], [4, 0]]), np.array([[2, 0], [-2, 0], [4, 0]]))
    assert (best.tolist(), distance.tolist()) == ([0, 2], [4, 0])


def test_fewer_vectors_than_clusters_and_none(vectors):
    assert {r.distance for r in centroid_clusters.clustered_vectors(vectors.where("vec_id between 20 and 25")).collect()} == {0}
    assert centroid_clusters.clustered_vectors(vectors.where("false")).collect() == []


def test_whitening_equals_numpy(vectors):
    usable = [(i, v) for i, v in made_up_vectors() if v and len(v) == 64 and is_usable(v)]
    x = np.floor(64 * np.array([v for _, v in usable])).astype(int) + 1_000_000
    sums, n = x.sum(axis=0), len(x)
    centred = x - sums / n
    variances = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    rows = whitening.whitened_rows(vectors.where("size(embedding) = 64")).collect()
    assert Counter(r.vec_id for r in rows) == Counter({i: 32 * c for i, c in Counter(i for i, _ in usable).items()})
    deviation = {i: int(((n * row - sums) ** 2).sum()) for (i, _), row in zip(usable, x)}
    found = {}
    for r in rows:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        found[r.vec_id, r.component] = r.whitened
    whitened = np.array([[found[i, c] for c in range(1, 33)] for i, _ in usable])
    assert np.abs(whitened.T @ whitened / n - np.eye(32)).max() < 1e-9
    # Each component lies along an eigenvector: projecting back gives its variance again.
    along = centred.T @ whitened / n
    assert np.linalg.norm(along, axis=0) == pytest.approx(np.sqrt(variances[:32]), rel=1e-9)


def test_lengths_are_fitted_apart_and_constant_vectors_give_nothing(spark):
    rows = [(i, [float(i % 3), float(i % 5)], 0, "", 0) for i in range(15)] + [(99, [1.0, 2.0, 3.0], 0, "", 0)]
    found = whitening.whitened_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(r.vec_id for r in found) == Counter({i: 2 for i in range(15)}) and {r.n for r in found} == {15}
    assert whitening.whitened_rows(spark.createDataFrame(rows[:0], SCHEMA)).collect() == []


def test_rows_of_a_very_common_vector_are_dealt_over_keys(vectors, monkeypatch):
    expected = sorted((r.vec_id, r.component, r.deviation) for r in whitening.whitened_rows(vectors).collect())
    monkeypatch.setattr(whitening, "ROWS_PER_COPY", 9)
    assert sorted((r.vec_id, r.component, r.deviation) for r in whitening.whitened_rows(vectors).collect()) == expected


def test_deviation_is_exact_and_none_beyond_64_bits():
    fit = whitening.Whitening(10**9, np.array([10**15 + 3] * 64, dtype=object), np.zeros((64, 1)), np.zeros(1), 0.0)
    near, far = np.full((1, 64), 1_000_000), np.full((1, 64), 1_000_009)
    assert fit.deviation(near) == [9 * 64]
    assert fit.deviation(far) == [None]


def test_near_vectors_ignore_clashing_columns(vectors):
    few = vectors.where("vec_id < 40").withColumnsRenamed({"label": "n_links", "x": "component_id"})
    assert sorted(near_vectors.linked_vectors(few).collect()) == sorted(near_vectors.linked_vectors(few.select("vec_id", "embedding")).collect())
