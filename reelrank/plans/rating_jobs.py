"""Jobs over the rating log: cleaning, matrix shape, profiles and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import neighbors as nb
from reelrank.operators import ratings as rt
from reelrank.plans.sql import MATRIX_SQL, TARGETS_SQL
from reelrank.sinks import write_table
from reelrank.sources import tables


def matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated rating matrix of the log in ``data_dir``."""
    return rt.latest_ratings(tables.ratings(spark, data_dir))


POSITIVE_RATINGS_SQL = """SELECT DISTINCT seq, user_id, movie_id, rating, ts
FROM ratings WHERE rating > 0"""


def positive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real ratings only: one row per record with a rating above zero."""
    return rt.positive_ratings(tables.ratings(spark, data_dir))


LATEST_RATINGS_SQL = MATRIX_SQL


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per user and movie: the last positive one to arrive."""
    return matrix(spark, data_dir)


REBASE_IDS_SQL = f"""SELECT user_id, movie_id, rating, user_id - 1 AS user_pos, movie_id - 1 AS movie_pos
FROM ({MATRIX_SQL})"""


def rebase_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating matrix with 0-based row and column positions attached."""
    return rt.rebase_ids(matrix(spark, data_dir))


TIMESTAMP_BUCKET_SQL = """SELECT DISTINCT seq, user_id, movie_id, rating, CAST(((ts % 10) + 10) % 10 AS INTEGER) AS bucket
FROM ratings WHERE ts IS NOT NULL"""


def timestamp_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record keyed by the last digit of its event time."""
    return rt.timestamp_bucket(tables.ratings(spark, data_dir))


LIKED_ITEMS_SQL = f"""SELECT r.user_id, r.movie_id, r.seq FROM ({MATRIX_SQL}) r
WHERE r.rating = 5.0 AND r.user_id IN ({TARGETS_SQL})"""


def liked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-star movies of every requesting user."""
    return rt.liked_items(matrix(spark, data_dir),
                          nb.targets_of(tables.requests(spark, data_dir)))


RATING_MATRIX_STATS_SQL = f"""SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
count(DISTINCT movie_id) AS n_movies, max(user_id) AS user_dim, max(movie_id) AS movie_dim
FROM ({MATRIX_SQL})"""


def rating_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, users, movies and matrix dimensions (id gaps counted)."""
    return rt.rating_matrix_stats(matrix(spark, data_dir))


def approx_rating_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct users, movies and pairs in one pass."""
    return rt.approx_rating_matrix_stats(tables.ratings(spark, data_dir))


USER_PROFILES_SQL = f"""SELECT user_id, map_from_entries(list((movie_id, rating) ORDER BY movie_id)) AS profile,
CAST(count(*) AS INTEGER) AS n_ratings FROM ({MATRIX_SQL}) GROUP BY user_id"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's map from movie to latest positive rating."""
    return rt.user_profiles(matrix(spark, data_dir))


USER_VECTORS_SQL = f"""WITH R AS ({MATRIX_SQL})
SELECT user_id, CAST((SELECT max(movie_id) FROM R) AS INTEGER) AS size,
list(CAST(movie_id - 1 AS INTEGER) ORDER BY movie_id) AS indices,
list(rating ORDER BY movie_id) AS "values" FROM R GROUP BY user_id"""


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ratings as one sparse vector over all movies."""
    return rt.user_vectors(matrix(spark, data_dir))


SAMPLE_ROWS_SQL = f"""WITH R AS ({MATRIX_SQL}),
U AS (SELECT DISTINCT user_id FROM R ORDER BY user_id LIMIT 1 OFFSET 4)
SELECT R.user_id, R.movie_id, R.rating FROM R JOIN U USING (user_id)"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings of the fifth user in id order, a repeatable sample."""
    return rt.sample_rows(matrix(spark, data_dir), 5)


VALIDATE_RATINGS_SQL = """WITH L AS (SELECT DISTINCT * FROM ratings)
SELECT seq, user_id, movie_id, rating, ts, CASE
  WHEN rating IS NULL THEN 'null_rating'
  WHEN NOT (rating >= 0 AND rating <= 5 AND rating * 2 = floor(rating * 2)) THEN 'bad_rating'
  WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
  WHEN ts > epoch_us(loaded_at) // 1000000 THEN 'future_ts' END AS reason
FROM L WHERE reason IS NOT NULL"""


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that break a rule, once each with the first reason; written to quarantine."""
    bad = rt.validate_ratings(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))
    return write_table(bad, spark, "validate_ratings", "quarantine")
