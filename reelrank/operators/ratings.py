"""Cleaning and reshaping the rating log.

The log is append-only: records can arrive twice (same ``seq``, same row),
the same user can re-rate a movie, and zero, negative or null ratings mean
"no rating". Almost every job starts from :func:`latest_ratings`, the
deduplicated user x movie rating matrix in long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sinks import write_table

# The half-star scale: valid ratings are 0, 0.5, 1, ..., 5.
MAX_STARS = 5.0
LIKED_RATING = 5.0


def positive_ratings(ratings: DataFrame) -> DataFrame:
    """One row per distinct record (``seq``) whose rating is present and > 0.

    Re-ratings of a (user, movie) pair stay; values above 5 are kept as given.
    """
    return (ratings.where(F.col("rating") > 0)
            .select("seq", "user_id", "movie_id", "rating", "ts")
            .dropDuplicates(["seq"]))


def require_positive(ratings: DataFrame) -> DataFrame:
    """Fail fast when the log holds no positive rating at all."""
    if ratings.where(F.col("rating") > 0).isEmpty():
        raise ValueError("the rating log holds no positive rating")
    return ratings


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The rating matrix: per (user, movie) the last positive rating to arrive.

    Arrival order (``seq``) decides, not event time. A later zero, negative or
    null rating never erases an earlier positive one because those rows are
    filtered before the last-wins reduction. Repeated deliveries share a
    ``seq`` and carry the same row, so they cannot change the winner.

    The aggregate runs partially on the map side, so a bulk account that
    re-rates the same movies many times shuffles at most one row per movie
    per input partition.
    """
    return (ratings.where(F.col("rating") > 0)
            .groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", "seq").alias("rating"),
                 F.max("seq").alias("seq")))


def by_user(matrix: DataFrame) -> DataFrame:
    """Hash-partition the rating matrix by user.

    After deduplication a user holds at most one row per movie, so no user
    partition can be hotter than the catalogue. Partitioning by user keeps the
    per-neighbour work of the similarity and scoring joins local: the pair
    aggregation combines completely on the map side.
    """
    return matrix.repartition("user_id")


def stored_by_user(ratings: DataFrame) -> DataFrame:
    """The rating matrix, written once for a job that reads it several times.

    Ordered by user, a rating takes a few bytes of it.
    """
    matrix = latest_ratings(ratings).select("user_id", "movie_id", "rating")
    return write_table(matrix.sortWithinPartitions("user_id", "movie_id"), ratings.sparkSession, "rating_matrix", "latest")


def rebase_ids(matrix: DataFrame) -> DataFrame:
    """Attach 0-based matrix positions; public ids are never shifted."""
    return matrix.select(
        "user_id", "movie_id", "rating",
        (F.col("user_id") - 1).alias("user_pos"),
        (F.col("movie_id") - 1).alias("movie_pos"))


def timestamp_bucket(ratings: DataFrame, buckets: int = 10) -> DataFrame:
    """Key each distinct record by ``ts mod buckets`` (non-negative remainder)."""
    return (ratings.where(F.col("ts").isNotNull())
            .select("seq", "user_id", "movie_id", "rating",
                    F.pmod("ts", F.lit(buckets)).cast("int").alias("bucket"))
            .dropDuplicates(["seq"]))


def liked_items(matrix: DataFrame, targets: DataFrame,
                liked: float = LIKED_RATING) -> DataFrame:
    """Movies each target rated exactly ``liked`` stars, with the winning ``seq``."""
    return (matrix.where(F.col("rating") == liked)
            .join(targets.select("user_id").distinct(), "user_id", "left_semi")
            .select("user_id", "movie_id", "seq"))


def rating_matrix_stats(matrix: DataFrame) -> DataFrame:
    """Size of the rating matrix in one aggregate.

    Dimensions are the largest ids: matrix positions are ``id - 1``, so the
    dimensions count gaps in the ids.
    """
    return matrix.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.max("user_id").alias("user_dim"),
        F.max("movie_id").alias("movie_dim"))


def approx_rating_matrix_stats(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Cheap estimate of the matrix size from HyperLogLog sketches.

    ``n_ratings`` (distinct positive records) is exact; users, movies and
    (user, movie) pairs are HyperLogLog++ estimates with relative standard
    deviation ``rsd``, merged across partitions without shuffling the ids. Sketches
    take repeated records as they come; only the exact count removes them, in an
    aggregate of its own, so that no sketch is shuffled per record.
    """
    pos = ratings.where(F.col("rating") > 0)
    exact = pos.agg(F.count_distinct("seq").alias("n_ratings"))
    return exact.join(pos.agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies"),
        F.approx_count_distinct(F.struct("user_id", "movie_id"), rsd).alias("n_pairs")))


def user_profiles(matrix: DataFrame) -> DataFrame:
    """Each user's profile: a map movie -> latest positive rating.

    A profile holds at most one entry per catalogue movie, so the collected
    map is bounded by the catalogue, not by the volume of the log.
    """
    entries = F.sort_array(F.collect_list(F.struct("movie_id", "rating")))
    return (matrix.groupBy("user_id")
            .agg(F.map_from_entries(entries).alias("profile"))
            .select("user_id", "profile",
                    F.size("profile").cast("int").alias("n_ratings")))


def matrix_width(matrix: DataFrame) -> int:
    """Vector width W: the largest movie id (position ``movie_id - 1``)."""
    return int(matrix.agg(F.max("movie_id")).first()[0] or 0)


def user_vectors(matrix: DataFrame, width: int | None = None) -> DataFrame:
    """One sparse vector per user as (size, indices, values) columns.

    Unrated movies are implicit zeros. ``indices`` are 0-based positions in
    strictly ascending order; ``values`` follow the same order.
    """
    if width is None:
        width = matrix_width(matrix)
    entries = F.sort_array(F.collect_list(F.struct("movie_id", "rating")))
    return (matrix.groupBy("user_id").agg(entries.alias("e"))
            .select("user_id",
                    F.lit(width).cast("int").alias("size"),
                    F.transform("e", lambda x: (x["movie_id"] - 1).cast("int")).alias("indices"),
                    F.transform("e", lambda x: x["rating"]).alias("values")))


def sample_rows(matrix: DataFrame, position: int = 5) -> DataFrame:
    """All ratings of the ``position``-th user (1-based) in ascending id order.

    Only ``position`` ids reach the driver. Empty when there are fewer users.
    """
    ids = [r[0] for r in matrix.select("user_id").distinct()
           .orderBy("user_id").limit(position).collect()]
    if len(ids) < position:
        return matrix.select("user_id", "movie_id", "rating").limit(0)
    return (matrix.where(F.col("user_id") == F.lit(ids[-1]))
            .select("user_id", "movie_id", "rating"))


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every distinct record that breaks a rule, with the first reason.

    Rules in order: ``null_rating``; ``bad_rating`` (not on the half-star
    scale 0..5, NaN included); ``unknown_movie`` (not in the catalogue);
    ``future_ts`` (event time after the arrival second). A null ``ts`` breaks
    no rule.
    """
    known = movies.select("movie_id", F.lit(True).alias("_known")).distinct()
    r = F.col("rating")
    on_scale = (r >= 0) & (r <= MAX_STARS) & ((r * 2) == F.floor(r * 2))
    reason = (F.when(r.isNull(), "null_rating")
              .when(~on_scale, "bad_rating")
              .when(F.col("_known").isNull(), "unknown_movie")
              .when(F.col("ts") > F.unix_seconds("loaded_at"), "future_ts"))
    # Few records break a rule, so repeats are removed only among those that do.
    return (ratings.join(known, "movie_id", "left")
            .select("seq", "user_id", "movie_id", "rating", "ts", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["seq"]))
