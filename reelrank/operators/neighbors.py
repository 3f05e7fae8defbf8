"""User-based nearest neighbours and neighbour scoring.

Distance between a target user u and another user v, over the movies both
rated (``n_common`` of them)::

    mse      = sum((r_u - r_v) ** 2) / n_common
    distance = mse + penalty / n_common        (penalty = 5)

Users who share no movie are at +Infinity but still fill neighbour places,
ranked by id after every overlapping user. A movie rated by the k nearest
neighbours scores ``mean neighbour rating + support / K`` where ``support``
is how many neighbours rated it and K the neighbour count.

Plan shape, for any number of targets at once:

1. Pairs of a target with another user, or with a movie, are worked out block by block
   (:mod:`reelrank.operators.distances`), so that only those asked for leave a task.
2. The target side of other joins is measured and broadcast when small, so the full rating
   matrix is streamed through a hash join without being shuffled.
3. Padding with non-overlapping users never enumerates all users: ties are
   broken by id, so padding always comes from the ``k + 1`` lowest user ids.
4. Ranking uses ``row_number() <= k``, which Spark plans as a group limit
   applied before and after the shuffle, so at most k rows per target and
   map partition move even for a target who overlaps everybody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.distances import pair_distances, pair_scores
from reelrank.operators.sizing import (DEFAULT_BROADCAST_ROWS, broadcast_if_small,
                                       distinct_ids, materialize)

PENALTY = 5.0
DEFAULT_K = 91
TOP_N = 8
INF = float("inf")


def targets_of(requests: DataFrame) -> DataFrame:
    """Distinct users named by a requests table."""
    return requests.select("user_id").distinct()


def target_profiles(matrix: DataFrame, targets: DataFrame) -> DataFrame:
    """The targets' own rows of the rating matrix."""
    return (matrix.join(distinct_ids(targets), "user_id", "left_semi")
            .select("user_id", "movie_id", "rating"))


def _neighbour_side(matrix: DataFrame) -> DataFrame:
    return matrix.select(F.col("user_id").alias("neighbor_id"), "movie_id",
                         F.col("rating").alias("neighbor_rating"))


def prepare_profiles(profiles: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise a target-side profile table and broadcast it if it is small."""
    profiles = materialize(profiles)
    return broadcast_if_small(profiles, profiles.count(), max_broadcast_rows)


def co_ratings(profiles: DataFrame, matrix: DataFrame) -> DataFrame:
    """Movies a target and another user both rated, with both ratings.

    ``profiles`` is the target side (user_id, movie_id, rating); ``matrix`` the
    full rating matrix. A user is never paired with itself.
    """
    return (profiles.join(_neighbour_side(matrix), "movie_id")
            .where(F.col("user_id") != F.col("neighbor_id"))
            .select("user_id", "neighbor_id", "movie_id", "rating", "neighbor_rating"))


def user_distance(co: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Penalised mean squared rating difference per overlapping pair.

    The distance is a single division of exact sums, so that equal distances are
    equal numbers and fall back to the lower id.
    """
    d = F.col("rating") - F.col("neighbor_rating")
    n = F.col("n_common")
    return (co.groupBy("user_id", "neighbor_id")
            .agg(F.count(F.lit(1)).alias("n_common"), F.sum(d * d).alias("sse"))
            .select("user_id", "neighbor_id", "n_common",
                    (F.col("sse") / n).alias("mse"),
                    ((F.col("sse") + F.lit(penalty)) / n).alias("distance")))


def lowest_user_ids(matrix: DataFrame, n: int) -> list[int]:
    """The ``n`` lowest user ids of the matrix (a bounded top-n, not a collect)."""
    return [r[0] for r in matrix.select("user_id").distinct()
            .orderBy("user_id").limit(n).collect()]


def padding_candidates(targets: DataFrame, overlapping: DataFrame,
                       pool: list[int]) -> DataFrame:
    """Non-overlapping users that may fill places after the overlapping ones.

    With ties broken by lower id, the padding of a target always lies within
    the ``k + 1`` lowest user ids, so ``pool`` is bounded by k. ``overlapping``
    holds every pair of a target and a pool user who share a rated movie.
    """
    ids = F.array(*[F.lit(int(i)).cast("long") for i in pool]).cast("array<long>")
    return (targets.select("user_id", F.explode(ids).alias("neighbor_id"))
            .where(F.col("user_id") != F.col("neighbor_id"))
            .join(overlapping, ["user_id", "neighbor_id"], "left_anti")
            .select("user_id", "neighbor_id",
                    F.lit(0).cast("long").alias("n_common"),
                    F.lit(0.0).alias("mse"),
                    F.lit(INF).alias("distance")))


def rank_neighbors(distances: DataFrame, padding: DataFrame, k: int) -> DataFrame:
    """Keep the k nearest per target, ties by lower id, and count them as K."""
    w = Window.partitionBy("user_id").orderBy("distance", "neighbor_id")
    ranked = (distances.unionByName(padding)
              .withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k))
    return ranked.withColumn(
        "n_neighbors", F.count(F.lit(1)).over(Window.partitionBy("user_id")).cast("int"))


def nearest_neighbors(matrix: DataFrame, targets: DataFrame, k: int = DEFAULT_K,
                      profiles: DataFrame | None = None,
                      penalty: float = PENALTY,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The k nearest other users of every target, padded when overlap is short.

    ``profiles`` overrides the target side (for masked hold-out profiles);
    by default it is the targets' own ratings. Output: user_id, rank,
    neighbor_id, n_common, mse, distance, n_neighbors (K).
    """
    targets = targets.select("user_id").distinct()
    if profiles is None:
        profiles = target_profiles(matrix, targets)
    side = prepare_profiles(profiles, max_broadcast_rows)
    pool = lowest_user_ids(matrix, k + 1)
    overlapping = (co_ratings(side, matrix.where(F.col("user_id").isin(pool)))
                   .select("user_id", "neighbor_id").distinct())
    # Ranked as they are computed: only the k nearest of each target are ever written.
    return materialize(rank_neighbors(
        pair_distances(side, matrix, penalty, k),
        padding_candidates(targets, overlapping, pool), k).select(
            "user_id", F.col("rank").cast("int").alias("rank"), "neighbor_id",
            "n_common", "mse", "distance", "n_neighbors"))


def neighbor_candidates(matrix: DataFrame, targets: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Distance from every target to every other user, overlapping or not.

    The result has |targets| x |users| rows by definition. They are worked out a block of
    users at a time and never shuffled.
    """
    targets = targets.select("user_id").distinct()
    profiles = targets.join(target_profiles(matrix, targets), "user_id", "left")
    return pair_distances(materialize(profiles), matrix, penalty, everyone=True)


def neighbor_ratings(neighbors: DataFrame, matrix: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every rating of every chosen neighbour, keyed by target.

    The neighbour table has at most k rows per target; it is broadcast when
    that bound is within the limit, else joined by shuffle.
    """
    nbr = neighbors.select("user_id", "neighbor_id", "rank", "n_neighbors")
    n_targets = neighbors.select("user_id").distinct().count()
    max_k = neighbors.agg(F.max("rank")).first()[0] or 0
    nbr = broadcast_if_small(nbr, n_targets * max_k, max_broadcast_rows)
    return nbr.join(_neighbour_side(matrix), "neighbor_id")


def neighbor_score(total: Column, support: Column, n_neighbors: Column) -> Column:
    """``total / support + support / n_neighbors`` in one division, so that ties are exact."""
    return (total * n_neighbors + support * support) / (support * n_neighbors)


def score_items(rated: DataFrame) -> DataFrame:
    """Neighbour score per (target, movie) from neighbour ratings with K."""
    support = F.col("support")
    return (rated.groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).cast("int").alias("support"),
                 F.sum("neighbor_rating").alias("total"),
                 F.max("n_neighbors").alias("n_neighbors"))
            .select("user_id", "movie_id", "support",
                    (F.col("total") / support).alias("mean_rating"),
                    neighbor_score(F.col("total"), support, F.col("n_neighbors")).alias("score")))


def neighbor_item_scores(neighbors: DataFrame, matrix: DataFrame, n: int | None = None,
                         unseen: bool = False) -> DataFrame:
    """Score every movie rated by a target's neighbours (rated movies included, unless ``unseen``).

    With ``n`` only those that may be among a target's n best are passed on to :func:`top_n`.
    """
    return pair_scores(neighbors, matrix, n, unseen)


def top_n(scores: DataFrame, n: int = TOP_N, seen: DataFrame | None = None) -> DataFrame:
    """The n best-scored movies per target, ties by lower movie id.

    With ``seen`` (user_id, movie_id), those movies are dropped first.
    """
    if seen is not None:
        scores = scores.join(seen.select("user_id", "movie_id"),
                             ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score"))


def with_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach the stored title; null for movies missing from the catalogue."""
    return (recs.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "rank", "movie_id", "score", "title"))


def neighbor_overlap_counts(matrix: DataFrame, targets: DataFrame,
                            max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per target: own ratings, overlapping users and all other users."""
    targets = targets.select("user_id").distinct()
    profiles = prepare_profiles(target_profiles(matrix, targets), max_broadcast_rows)
    own = profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    overlap = (pair_distances(profiles, matrix, PENALTY).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_overlapping")))
    n_users = matrix.select("user_id").distinct().count()
    return (targets.join(own, "user_id", "left").join(overlap, "user_id", "left")
            .select("user_id",
                    F.coalesce("n_ratings", F.lit(0).cast("long")).alias("n_ratings"),
                    F.coalesce("n_overlapping", F.lit(0).cast("long")).alias("n_overlapping"),
                    (F.lit(n_users) - F.when(F.col("n_ratings") > 0, 1).otherwise(0))
                    .cast("long").alias("n_users")))


def neighbor_distance_by_k(neighbors: DataFrame, ks: tuple[int, ...] = (2, 3, 4, 5)) -> DataFrame:
    """Total and mean distance of the k nearest for each k, marking the lowest mean.

    ``neighbors`` must be ranked to at least ``max(ks)``. A k that a target
    cannot fill is omitted. Infinite means tie, and the smaller k wins.
    """
    w = (Window.partitionBy("user_id").orderBy("rank")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (neighbors.where(F.col("rank") <= max(ks))
               .withColumn("total", F.sum("distance").over(w))
               .where(F.col("rank").isin(list(ks)))
               .select("user_id", F.col("rank").cast("int").alias("k"), "total",
                       (F.col("total") / F.col("rank")).alias("mean")))
    best = Window.partitionBy("user_id").orderBy("mean", "k")
    return running.withColumn("is_best", F.row_number().over(best) == 1)
