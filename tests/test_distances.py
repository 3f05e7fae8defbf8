"""Pairs worked out block by block are those of a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.operators import distances
from reelrank.operators import neighbors as nb
from reelrank.operators import ratings as rt


def _tables(spark):
    """A made-up rating matrix of 60 users and 40 movies, and 7 targets, one of them unknown."""
    pair = F.xxhash64("user_id", "movie_id")
    users, movies = (spark.range(n).select(F.col("id").alias(name)) for n, name in ((60, "user_id"), (40, "movie_id")))
    matrix = (users.crossJoin(movies)
              .where(F.pmod(pair, F.lit(5)) == 0).withColumn("rating", (F.pmod(pair, F.lit(9)) + 1) / 2)).cache()
    return matrix, spark.createDataFrame([(i,) for i in (0, 7, 8, 20, 33, 59, 999)], "user_id long")


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(distances, "BLOCK_RATINGS", 100)


def test_distances_equal_those_of_shared_movies(spark, small_blocks):
    matrix, targets = _tables(spark)
    profiles = nb.target_profiles(matrix, targets)
    want = _rows(nb.user_distance(nb.co_ratings(profiles, matrix)))
    assert want and _rows(distances.pair_distances(profiles, matrix, nb.PENALTY)) == want
    few = distances.pair_distances(profiles, matrix, nb.PENALTY, k=3)
    assert few.count() < len(want)
    assert _rows(nb.rank_neighbors(few, few.limit(0), 3)) == _rows(
        nb.rank_neighbors(nb.user_distance(nb.co_ratings(profiles, matrix)), few.limit(0), 3))
    assert nb.neighbor_candidates(matrix, targets).count() == 6 * 59 + 60


def test_scores_equal_those_of_neighbour_ratings(spark, small_blocks):
    matrix, targets = _tables(spark)
    near = nb.nearest_neighbors(matrix, targets, 10)
    want = nb.score_items(nb.neighbor_ratings(near, matrix))
    assert _rows(nb.neighbor_item_scores(near, matrix)) == _rows(want)
    assert _rows(nb.top_n(nb.neighbor_item_scores(near, matrix, 3), 3)) == _rows(nb.top_n(want, 3))
    seen = nb.target_profiles(matrix, targets)
    few = nb.neighbor_item_scores(near, matrix, 3, unseen=True)
    assert few.count() < want.count()
    assert _rows(nb.top_n(few, 3)) == _rows(nb.top_n(want, 3, seen=seen))


def test_rating_matrix_is_stored_as_a_compact_table(spark):
    log = spark.createDataFrame([(1, 2, 3.0, 1), (1, 2, 4.0, 2), (2, 2, 0.0, 3)], "user_id long, movie_id long, rating double, seq long")
    stored = rt.stored_by_user(log)
    files = stored.inputFiles()
    assert files and all(name.endswith(".parquet") for name in files)
    assert _rows(stored) == [(1, 2, 4.0)]


def test_ratings_travel_to_their_block_in_a_few_bytes(spark):
    rows = spark.range(0, 60_000, numPartitions=1).select(
        F.lit(0).alias("block"), F.lit(False).alias("asks"), F.expr("id div 100 + 1").alias("id"),
        (F.pmod(F.xxhash64("id"), F.lit(40_000))).alias("key"), ((F.pmod(F.xxhash64("id"), F.lit(10)) + 1) / 2).alias("number"))
    size, n = distances._packed(rows).agg(F.sum(F.length("packed")), F.count("*")).first()
    assert n == 1 and size < 6 * 60_000
