"""Small hand-made inputs with known answers, including odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelrank.operators import clustering as cl
from reelrank.operators import features as ft
from reelrank.operators import neighbors as nb
from reelrank.operators import ratings as rt
from reelrank.operators import splits as sp

# Made-up ratings: one duplicate (user 2, movie 1), one zero (user 3, movie 2), one isolated user (5).
LINES = """1::1::5::978300760
1::2::3::978302109
1::3::4::978301968
1::4::1::978300275
2::1::2::978299000
2::1::4::978299001
2::2::3::978299002
2::3::5::978299003
2::5::4::978299004
3::1::5::978298005
3::2::0::978298006
3::5::2::978298007
3::6::5::978298008
4::2::1::978297001
4::3::2::978297002
4::4::5::978297003
4::6::3::978297004
5::7::4::978296009"""


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for seq, line in enumerate(LINES.splitlines()):
        u, m, r, ts = line.split("::")
        rows.append((int(u), int(m), float(r), int(ts), seq))
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long, seq long")


@pytest.fixture(scope="module")
def matrix(log):
    return rt.latest_ratings(log)


def test_latest_ratings_drop_zero_and_keep_last(matrix):
    got = {(r.user_id, r.movie_id): r.rating for r in matrix.collect()}
    assert len(got) == 16
    assert got[(2, 1)] == 4.0
    assert (3, 2) not in got


def test_distances_and_padding(spark, matrix):
    targets = spark.createDataFrame([(1,)], "user_id long")
    nn = {r.neighbor_id: r for r in nb.nearest_neighbors(matrix, targets, 4).collect()}
    assert [nn[v].rank for v in (2, 3, 4, 5)] == [1, 2, 3, 4]
    assert math.isclose(nn[2].distance, 2 + 1 / 3)
    assert nn[3].distance == 5.0 and nn[3].mse == 0.0
    assert math.isclose(nn[4].distance, 9 + 2 / 3)
    assert math.isinf(nn[5].distance) and nn[5].n_common == 0


@pytest.mark.parametrize("k,expected", [
    (2, [(1, 5.5), (3, 5.5), (6, 5.5), (5, 4.0), (2, 3.5)]),
    (4, [(4, 5.25), (1, 5.0), (6, 4.5), (7, 4.25), (3, 4.0), (5, 3.5), (2, 2.5)]),
])
def test_scores_ties_and_padded_voter(spark, matrix, k, expected):
    targets = spark.createDataFrame([(1,)], "user_id long")
    nn = nb.nearest_neighbors(matrix, targets, k)
    recs = nb.top_n(nb.neighbor_item_scores(nn, matrix), 10).orderBy("rank").collect()
    assert [(r.movie_id, round(r.score, 6)) for r in recs] == expected


def test_running_distance_totals(spark, matrix):
    targets = spark.createDataFrame([(1,)], "user_id long")
    rows = nb.neighbor_distance_by_k(nb.nearest_neighbors(matrix, targets, 5), (2, 3, 4)).collect()
    by_k = {r.k: r for r in rows}
    assert math.isclose(by_k[2].total, 7 + 1 / 3) and math.isclose(by_k[3].total, 17)
    assert math.isinf(by_k[4].total)
    assert by_k[2].is_best and not by_k[3].is_best


@pytest.fixture(scope="module")
def vectors(spark):
    # Made-up feature rows: two clear groups, one implicit zero, one constant feature.
    rows = [(1, [1, 3], [1.0, 7.0]), (2, [1, 2, 3], [1.0, 2.0, 7.0]), (3, [1, 2, 3], [2.0, 1.0, 7.0]),
            (4, [1, 2, 3], [9.0, 8.0, 7.0]), (5, [1, 2, 3], [9.0, 10.0, 7.0]),
            (6, [1, 2, 3], [8.0, 9.0, 7.0])]
    return spark.createDataFrame(rows, "movie_id long, feature_idx array<int>, feature_val array<double>")


def test_feature_deviation_counts_implicit_zeros(vectors):
    stats = {r.idx: r for r in ft.feature_stats(vectors).collect()}
    assert [round(stats[i].std, 6) for i in range(3)] == [4.049691, 4.472136, 0.0]
    scaled = {(r.movie_id, r.idx): r.val for r in
              ft.scale_entries(ft.to_long(vectors), ft.feature_stats(vectors)).collect()}
    assert round(scaled[(1, 0)], 6) == 0.246932 and scaled[(1, 2)] == 0.0


def test_invalid_feature_rows_are_quarantined(spark):
    # Made-up broken rows: out of order, repeated index, index 0, NaN, length mismatch.
    rows = [(1, [2, 1], [1.0, 1.0]), (2, [1, 1], [1.0, 1.0]), (3, [0, 1], [1.0, 1.0]),
            (4, [1], [float("nan")]), (5, [1, 2], [1.0]), (6, [], []), (7, [1], [1.0]), (7, [1], [2.0])]
    df = spark.createDataFrame(rows, "movie_id long, feature_idx array<int>, feature_val array<double>")
    assert sorted(r.movie_id for r in ft.valid_vectors(df).collect()) == [6]
    reasons = {r.movie_id: r.reason for r in ft.quarantined_vectors(df).collect()}
    assert reasons == {1: "not_ascending", 2: "not_ascending", 3: "bad_index", 4: "not_finite",
                       5: "length_mismatch", 7: "conflicting_vectors"}


def test_folds_leave_remainder_in_training(spark):
    ids = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    folds = [r.fold for r in sp.contiguous_folds(ids, "id", 4).orderBy("id").collect()]
    assert folds == [0, 1, 2, 3, -1, -1]
    with pytest.raises(ValueError):
        sp.contiguous_folds(ids, "id", 7)


def _brute_lloyd(x: np.ndarray, k: int, iters: int = 10, tol: float = 1e-5):
    c = x[:k].copy()
    for _ in range(iters):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        new = c.copy()
        for j in range(k):
            if (a == j).any():
                new[j] = x[a == j].mean(0)
        moved = np.sqrt(((new - c) ** 2).sum(1)).max()
        c = new
        if moved <= tol:
            break
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    return d.argmin(1), d.min(1)


def test_lloyd_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.random((40, 6)) * (rng.random((40, 6)) > 0.5) * 5, 1)
    rows = [(i + 1, j, float(x[i, j])) for i in range(40) for j in range(6) if x[i, j] != 0]
    points = spark.createDataFrame(rows, "id long, idx int, val double")
    ids = spark.createDataFrame([(i + 1,) for i in range(40)], "id long")
    got = cl.assign(points, ids, cl.lloyd(points, ids, 4), ).orderBy("id").collect()
    want_a, want_d = _brute_lloyd(x, 4)
    assert [r.cluster for r in got] == list(want_a)
    assert np.allclose([r.sq_dist for r in got], want_d, atol=1e-9)


def test_group_centres_and_cost(spark, vectors):
    points = ft.to_long(vectors).withColumnRenamed("movie_id", "id")
    ids = vectors.select(vectors.movie_id.alias("id"))
    from pyspark.sql import functions as F
    centers = cl.group_centers(points, ids, F.when(F.col("id") <= 3, 0).otherwise(1))
    got = {(r.cluster, r.idx): round(r.val, 6) for r in centers.collect()}
    assert got[(0, 0)] == 1.333333 and got[(1, 1)] == 9.0
    assert round(cl.cost(cl.assign(points, ids, centers)).first().cost, 6) == 5.333333
