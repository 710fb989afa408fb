import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.operators import cluster
from murmur.operators import vectors as vx
from murmur.plans import cluster_jobs


def _vecs(spark, pts, labels=None):
    rows = [(i, [float(x) for x in np.atleast_1d(p)], None if labels is None else labels[i]) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "id long, v array<double>, label int")


def test_knn_matches_brute_force(spark):
    rng = np.random.RandomState(3)
    pts = rng.normal(size=(60, 5))
    pts[7] = pts[3]  # identical vectors are separate rows at distance 0
    got = vx.knn_join(_vecs(spark, pts), 4).collect()
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    for r in got:
        order = sorted(range(len(pts)), key=lambda j: (d[r.vec_id, j], j))
        assert order[r.rank - 1] == r.nbr_id and abs(d[r.vec_id, r.nbr_id] - r.dist) < 1e-12
    assert len(got) == 60 * 4


def test_radius_and_cosine_pairs_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vx, "BLOCK_ROWS", 7)  # force several blocks
    rng = np.random.RandomState(5)
    pts = rng.normal(size=(40, 3))
    pts[0] = 0.0
    got = {(r.a_id, r.b_id) for r in vx.radius_join(_vecs(spark, pts), 1.0).collect()}
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    want = {(i, j) for i in range(40) for j in range(i + 1, 40) if d[i, j] <= 1.0}
    assert got == want
    cos = {(r.a_id, r.b_id) for r in vx.cosine_pairs(_vecs(spark, pts), 0.3).collect()}
    n = np.linalg.norm(pts, axis=1)
    want_c = {(i, j) for i in range(40) for j in range(i + 1, 40)
              if n[i] > 0 and n[j] > 0 and 1 - pts[i] @ pts[j] / (n[i] * n[j]) <= 0.3}
    assert cos == want_c


def test_radius_join_compares_near_regions_only(spark, monkeypatch):
    monkeypatch.setattr(vx, "BLOCK_ROWS", 20)
    rng = np.random.RandomState(8)
    centres = rng.uniform(-100, 100, size=(12, 4))
    pts = np.concatenate([centres[rng.randint(0, 12, 300)] + rng.normal(size=(300, 4)), np.tile(centres[0], (60, 1))])  # one dense spot
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    for eps in (0.0, 1.5, 90.0):
        got = [(r.a_id, r.b_id) for r in vx.radius_join(_vecs(spark, pts), eps).collect()]
        assert len(got) == len(set(got)) and set(got) == {(i, j) for i, j in np.argwhere(d <= eps) if i < j}
    cells = vx.pivot_cells(_vecs(spark, pts), 1.5)
    assert cells.filter("home").count() == len(pts) and cells.count() < 3 * len(pts)
    assert vx.radius_join(_vecs(spark, [1]).limit(0), 1.0).count() == 0


def test_clustering_scores_example(spark):
    df = _vecs(spark, [0, 1, 10, 11], [0, 0, 1, 1])
    assert abs(cluster.silhouette(df).first().score - 0.899749) < 1e-6
    assert abs(cluster.davies_bouldin(df).first().db_index - 0.1) < 1e-9
    elbow = cluster.kmeans_elbow(df.select("id", "v"), [2], 20).first()
    assert abs(elbow.sse - 1.0) < 1e-9


def test_dbscan_example(spark):
    df = _vecs(spark, [0, 1, 10, 11, 50])
    labels = {r.vec_id: r.cluster for r in cluster.dbscan(df.select("id", "v"), 1.0, 2).collect()}
    assert labels == {0: 0, 1: 0, 2: 2, 3: 2, 4: -1}
    s = cluster.dbscan_summary(cluster.dbscan(df.select("id", "v"), 1.0, 2)).first()
    assert (s.n_clusters, s.n_noise, s.n_points) == (2, 1, 5)


def test_dbscan_border_point_takes_smallest_cluster(spark):
    # Two dense groups; point 8 is within eps of a core point of each.
    df = _vecs(spark, [0, 0.3, 0.6, 0.9, 2.9, 3.2, 3.5, 3.8, 1.9])
    labels = {r.vec_id: (r.cluster, r.is_core) for r in cluster.dbscan(df.select("id", "v"), 1.0, 4).collect()}
    assert [labels[i][0] for i in range(8)] == [0, 0, 0, 0, 4, 4, 4, 4]
    assert labels[8] == (0, False)


def test_sweep_scores_equal_clusters_once(spark, monkeypatch):
    points = [0, 1, 2, 50, 51, 52, 53, 90]
    monkeypatch.setattr(cluster_jobs, "valid", lambda *args: _vecs(spark, points))
    scored = []
    score = cluster.silhouette
    monkeypatch.setattr(cluster, "silhouette", lambda rows: scored.append(1) or score(rows))
    rows = cluster_jobs.dbscan_sweep(spark, "", 3.0, [2, 3, 4, 5, 6]).orderBy("min_samples").collect()
    assert [(r.n_clusters, r.n_noise, r.chosen) for r in rows] == [
        (2, 1, True), (2, 1, False), (1, 4, False), (0, 8, False), (0, 8, False)]
    assert rows[0].score == rows[1].score > rows[2].score and rows[3].score is rows[4].score is None
    assert len(scored) == 3


def test_approx_knn_recall(spark):
    rng = np.random.RandomState(11)
    pts = rng.normal(size=(300, 8))
    got = vx.approx_knn_join(_vecs(spark, pts), 5, n_tables=8, bucket_rows=64).collect()
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    hits = 0
    for i in range(300):
        true = set(np.argsort(d[i])[:5])
        hits += len(true & {r.nbr_id for r in got if r.vec_id == i})
    assert hits / (300 * 5) >= 0.9
    assert len({r.vec_id for r in got}) == 300


def test_k_distance_and_eps(spark):
    df = _vecs(spark, [0, 1, 3, 7, 7])
    curve = [(r.pos, r.vec_id, r.dist) for r in vx.k_distance_curve(df.select("id", "v")).collect()]
    assert sorted(curve) == [(1, 3, 0.0), (2, 4, 0.0), (3, 0, 1.0), (4, 1, 1.0), (5, 2, 2.0)]
    eps = vx.estimate_eps(vx.k_distance_curve(df.select("id", "v"))).first()
    assert eps.pos == 2 and eps.eps == 0.0
    assert F is not None


def _greedy(X, method, k):
    """Merge the closest pair of clusters until k remain; ties by the smaller pair of ids."""
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    cl = {i: [i] for i in range(len(X))}

    def link(a, b):
        A, B = cl[a], cl[b]
        if method == "ward":
            return np.sqrt(2 * len(A) * len(B) / (len(A) + len(B))) * np.linalg.norm(X[A].mean(0) - X[B].mean(0))
        return {"single": np.min, "complete": np.max, "average": np.mean}[method](D[np.ix_(A, B)])

    while len(cl) > k:
        _, a, b = min((link(a, b), a, b) for a in cl for b in cl if a < b)
        cl[a] = cl[a] + cl.pop(b)
    return {p: c for c, ps in cl.items() for p in ps}


def test_searches_copy_rows_to_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(vx, "BLOCK_ROWS", 5)
    pts = np.random.RandomState(9).normal(size=(400, 3)) + 1000.0  # far from the origin, where products lose digits
    pts[:40] = pts[0]
    rows = _vecs(spark, pts, [i % 3 for i in range(400)])
    assert vx.facing_blocks(rows).count() == 400 * (vx.SPREAD + 1)
    assert vx.block_pairs(rows, vx.n_blocks(400)).count() == 400 * vx.SPREAD
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    got = {(r.vec_id, r["rank"]): (r.nbr_id, r.dist) for r in vx.knn_join(rows, 3, include_self=False).collect()}
    assert len(got) == 1200
    for i in range(400):
        order = sorted((d[i, j], j) for j in range(400) if j != i)[:3]
        assert [got[i, x + 1][0] for x in range(3)] == [j for _, j in order]
    mean = [[d[i, [j for j in range(400) if j % 3 == c and j != i]].mean() for c in range(3)] for i in range(400)]
    want = np.mean([(min(m[:i % 3] + m[i % 3 + 1:]) - m[i % 3]) / max(min(m[:i % 3] + m[i % 3 + 1:]), m[i % 3]) for i, m in enumerate(mean)])
    assert abs(cluster.silhouette(rows).first().score - want) < 1e-9


def test_rows_of_one_id_share_its_neighbours(spark):
    rows = _vecs(spark, [0, 1, 3, 7])
    rows = rows.unionByName(rows.filter("id = 0"))
    got = {(r.vec_id, r["rank"]): (r.nbr_id, r.dist) for r in vx.knn_join(rows, 3).collect()}
    assert vx.knn_join(rows, 3).count() == len(got) == 12
    assert [got[0, x] for x in (1, 2, 3)] == [(0, 0.0)] * 3
    assert [got[1, x] for x in (1, 2, 3)] == [(1, 0.0), (0, 1.0), (0, 1.0)]
