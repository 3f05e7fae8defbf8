"""Cases with results worked out by hand: ties, line ends, constant features, crashes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from reelrank.operators import features as ft
from reelrank.operators import neighbors as nb
from reelrank.operators import ratings as rt
from reelrank.plans import  stream_jobs


def test_equal_distances_fall_back_to_the_lower_id(spark):
    # (19 + 5) / 15 and (11 + 5) / 10 are both 1.6, but 19/15 + 5/15 and 11/10 + 5/10 are not equal as doubles.
    sums = {20: [1.0] * 11 + [2.0] * 2 + [0.0] * 2, 30: [1.0] * 7 + [2.0] + [0.0] * 2}
    co = [(1, other, m, 1.0 + gap, 1.0) for other, gaps in sums.items() for m, gap in enumerate(gaps)]
    found = nb.user_distance(spark.createDataFrame(co, "user_id long, neighbor_id long, movie_id long, rating double, neighbor_rating double"))
    assert {r.distance for r in found.collect()} == {1.6}
    ranked = nb.rank_neighbors(found, found.limit(0), 1).collect()
    assert [r.neighbor_id for r in ranked] == [20]


def test_equal_scores_are_equal_numbers(spark):
    # 7/3 + 3/91 written with other totals: (14/6 + 6/182).
    rows = spark.createDataFrame([(7.0, 3, 91), (14.0, 6, 182)], "total double, support int, k int")
    scores = rows.select(nb.neighbor_score(F.col("total"), F.col("support"), F.col("k")).alias("s")).distinct()
    assert scores.count() == 1


def test_a_feature_that_never_varies_scales_to_zero(spark):
    vectors = spark.createDataFrame([(m, [1, 2], [0.1, float(m)]) for m in range(1, 8)],
                                    "movie_id long, feature_idx array<int>, feature_val array<double>")
    entries = ft.to_long(vectors)
    stats = ft.feature_stats(vectors)
    assert stats.where("idx = 0").first().std == 0.0
    for scaled in (ft.scale_entries(entries, stats), ft.standardize(vectors, entries, stats, 2)):
        assert {r.val for r in scaled.where("idx = 0").collect()} == {0.0}


def test_sketches_are_within_five_percent(spark, sf001):
    from reelrank.sources import tables

    log = tables.ratings(spark, sf001)
    got = rt.approx_rating_matrix_stats(log).first()
    seen = log.where("rating > 0")
    assert got.n_ratings == seen.select("seq").distinct().count()
    for name, columns in (("n_users", ["user_id"]), ("n_movies", ["movie_id"]), ("n_pairs", ["user_id", "movie_id"])):
        exact = seen.select(*columns).distinct().count()
        assert abs(got[name] - exact) <= 0.05 * exact


@pytest.mark.parametrize("job", ["stream_ratings_ingest", "stream_latest_ratings", "stream_user_profiles",
                                 "stream_rating_matrix_stats", "stream_rating_lines_ingest"])
def test_streams_go_on_in_their_run_folder(spark, sf0001, job):
    run_dir = tempfile.mkdtemp(prefix="again-")
    first = getattr(stream_jobs, job)(spark, sf0001, run_dir).count()
    assert getattr(stream_jobs, job)(spark, sf0001, run_dir).count() == first > 0


def test_similar_movies_rank_equal_vectors_first(spark):
    rows = [(1, [0], [1.0]), (2, [], []), (3, [0], [1.0]), (4, [0, 2], [1.0, 2.0]), (5, [], []), (6, [0], [1.0])]
    found = ft.most_similar(spark.createDataFrame(rows, "id long, idx array<int>, val array<double>"), 2, block=3)
    got = {}
    for r in found.orderBy("movie_id", "rank").collect():
        got.setdefault(r.movie_id, []).append((r.similar_movie_id, r.sq_dist))
    assert got == {1: [(3, 0), (6, 0)], 2: [(5, 0), (1, 1)], 3: [(1, 0), (6, 0)], 4: [(1, 4), (3, 4)], 5: [(2, 0), (1, 1)], 6: [(1, 0), (3, 0)]}
