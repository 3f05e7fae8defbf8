"""K-means jobs over user rating vectors and scaled movie feature vectors.

Stand-in models group points by ``id mod k``: they are fully reproducible,
so centre, assignment, cost and prediction logic can be checked exactly.
The same operators serve the Lloyd and ``pyspark.ml`` models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.hashing import split_label
from reelrank.operators import clustering as cl
from reelrank.operators import features as ft
from reelrank.operators import neighbors as nb
from reelrank.operators import ratings as rt
from reelrank.operators.sizing import broadcast_if_small, materialize
from reelrank.plans.feature_jobs import STATS_SQL, FeatureSet, training_folds
from reelrank.plans.sql import MATRIX_SQL, TARGETS_SQL, split_sql
from reelrank.sources import tables

USER_K = 120
ITEM_K = 7
USER_KS = [80, 90, 100, 110, 120, 130, 140]
ITEM_KS = list(range(2, 11))
USER_FOLDS = 5
ITEM_FOLDS = 10


def user_points(matrix: DataFrame) -> DataFrame:
    """Rating vectors in long form: position ``movie_id - 1`` holds the rating."""
    return matrix.select(F.col("user_id").alias("id"),
                         (F.col("movie_id") - 1).cast("int").alias("idx"),
                         F.col("rating").alias("val"))


def _user_inputs(spark: SparkSession, data_dir: str):
    matrix = rt.latest_ratings(tables.ratings(spark, data_dir))
    points = materialize(user_points(matrix))
    ids = points.select("id").distinct()
    return points, ids


def _item_inputs(spark: SparkSession, data_dir: str):
    fs = FeatureSet(spark, data_dir)
    points = materialize(fs.scaled().select(F.col("movie_id").alias("id"), "idx", "val"))
    ids = fs.ids().select(F.col("movie_id").alias("id"))
    return fs, points, ids


def _mod(k: int):
    return F.pmod(F.col("id"), F.lit(k))


def _split(ids: DataFrame) -> DataFrame:
    return ids.withColumn("split", split_label("id"))


# ---- SQL restatements of the stand-in user model -------------------------------------

def _user_model_sql(k: int, members: str = "SELECT DISTINCT user_id FROM R") -> str:
    return f"""R AS ({MATRIX_SQL}),
G AS (SELECT user_id, CAST(user_id % {k} AS INTEGER) AS cluster FROM ({members})),
SZ AS (SELECT cluster, count(*) AS n_members FROM G GROUP BY 1),
CE AS (SELECT G.cluster, R.movie_id, sum(R.rating) / max(SZ.n_members) AS val, max(SZ.n_members) AS n_members
       FROM R JOIN G USING (user_id) JOIN SZ USING (cluster) GROUP BY 1, 2),
CN AS (SELECT cluster, sum(val * val) AS cn FROM CE GROUP BY 1),
PN AS (SELECT user_id, sum(rating * rating) AS pn FROM R GROUP BY 1),
DOT AS (SELECT R.user_id, CE.cluster, sum(R.rating * CE.val) AS dot FROM R JOIN CE USING (movie_id) GROUP BY 1, 2)"""


def _nearest_sql(points: str) -> str:
    return f"""DD AS (SELECT P.user_id, CN.cluster, coalesce(PN.pn, 0) + CN.cn - 2 * coalesce(DOT.dot, 0) AS sq_dist
       FROM ({points}) P CROSS JOIN CN LEFT JOIN PN ON PN.user_id = P.user_id
       LEFT JOIN DOT ON DOT.user_id = P.user_id AND DOT.cluster = CN.cluster),
NEAR AS (SELECT user_id, cluster, sq_dist FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY sq_dist, cluster) AS rn FROM DD) WHERE rn = 1)"""


CLUSTER_CENTERS_SQL = f"""WITH {_user_model_sql(USER_K)}
SELECT cluster, movie_id, val, n_members FROM CE"""


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating vector of each user group (id mod 120), unrated movies as zero."""
    points, ids = _user_inputs(spark, data_dir)
    centers = cl.group_centers(points, ids, _mod(USER_K))
    return centers.where(F.col("idx") != cl.ANCHOR).select(
        "cluster", (F.col("idx") + 1).cast("long").alias("movie_id"), "val", "n_members")


ASSIGN_CLUSTERS_SQL = f"""WITH {_user_model_sql(USER_K)},
{_nearest_sql("SELECT DISTINCT user_id FROM R")}
SELECT user_id, cluster, sq_dist FROM NEAR"""


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's nearest group centre by squared Euclidean distance."""
    points, ids = _user_inputs(spark, data_dir)
    centers = cl.group_centers(points, ids, _mod(USER_K))
    return cl.assign(points, ids, centers).withColumnRenamed("id", "user_id")


def _user_cost_sql(k: int) -> str:
    train = f"SELECT DISTINCT user_id FROM R WHERE {split_sql('user_id')} = 'train'"
    test = f"SELECT DISTINCT user_id FROM R WHERE {split_sql('user_id')} = 'test'"
    return f"""{_user_model_sql(k, train)},
{_nearest_sql(test)}"""


KMEANS_COST_SQL = f"""WITH {_user_cost_sql(USER_K)}
SELECT {USER_K} AS k, count(*) AS n_test, coalesce(sum(sq_dist), 0.0) AS cost FROM NEAR"""


def held_out_cost(points: DataFrame, ids: DataFrame, centers: DataFrame, k: int) -> DataFrame:
    """(k, n_test, cost) of the test side of the hash split against ``centers``."""
    test = _split(ids).where("split = 'test'").select("id")
    out = cl.cost(cl.assign(points.join(test, "id", "left_semi"), test, centers))
    return out.select(F.lit(k).alias("k"), F.col("n").alias("n_test"), "cost")


def stand_in_train_centers(points: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    train = _split(ids).where("split = 'train'").select("id")
    return cl.group_centers(points.join(train, "id", "left_semi"), train, _mod(k))


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed squared distance of held-out users to centres of training-user groups."""
    points, ids = _user_inputs(spark, data_dir)
    return held_out_cost(points, ids, stand_in_train_centers(points, ids, USER_K), USER_K)


KMEANS_COST_BY_K_SQL = " UNION ALL ".join(
    f"(WITH {_user_cost_sql(k)} SELECT {k} AS k, count(*) AS n_test, coalesce(sum(sq_dist), 0.0) AS cost FROM NEAR)"
    for k in USER_KS)
KMEANS_COST_BY_K_SQL = f"""WITH CURVE AS ({KMEANS_COST_BY_K_SQL})
SELECT k, n_test, cost, row_number() OVER (ORDER BY cost, k) = 1 AS is_best FROM CURVE"""


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out cost of the stand-in user model for k = 80..140, lowest marked.

    All seven models are built and scored in one plan: centres carry their
    k as a model key, so the points are joined and aggregated once.
    """
    from reelrank.operators.evaluation import mark_best
    points, ids = _user_inputs(spark, data_dir)
    split = _split(ids)
    train = split.where("split = 'train'").select("id")
    test = split.where("split = 'test'").select("id")
    train_points = points.join(train, "id", "left_semi")
    centers = None
    for k in USER_KS:
        c = cl.group_centers(train_points, train, _mod(k)).withColumn("model", F.lit(k))
        centers = c if centers is None else centers.unionByName(c)
    centers = materialize(centers)
    near = cl.assign_per_model(points.join(test, "id", "left_semi"), test, centers)
    costs = near.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("cost"))
    every_k = spark.createDataFrame([(k,) for k in USER_KS], "model int")
    curve = every_k.join(costs, "model", "left").select(
        F.col("model").alias("k"), F.coalesce("n", F.lit(0)).alias("n_test"), F.coalesce("cost", F.lit(0.0)).alias("cost"))
    return mark_best(curve, "cost", "k").select("k", "n_test", "cost", "is_best")


CENTROID_RATING_SQL = f"""WITH {_user_model_sql(USER_K)},
Q AS (SELECT * FROM requests WHERE movie_id IS NOT NULL),
{_nearest_sql("SELECT DISTINCT user_id FROM Q")}
SELECT Q.request_id, Q.user_id, Q.movie_id, NEAR.cluster, coalesce(CE.val, 0.0) AS prediction
FROM Q JOIN NEAR USING (user_id) LEFT JOIN CE ON CE.cluster = NEAR.cluster AND CE.movie_id = Q.movie_id"""


def centroid_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """A requested movie's value in the centre of the user's cluster.

    The centre counts unrated movies as zero, so the prediction is the sum of
    the members' ratings over the group size, usually far below the raters'
    mean. A user without ratings is the zero vector.
    """
    points, ids = _user_inputs(spark, data_dir)
    centers = materialize(cl.group_centers(points, ids, _mod(USER_K)))
    asks = tables.requests(spark, data_dir).where(F.col("movie_id").isNotNull())
    askers = asks.select(F.col("user_id").alias("id")).distinct()
    near = cl.assign(points.join(askers, "id", "left_semi"), askers, centers)
    value = centers.select("cluster", (F.col("idx") + 1).cast("long").alias("movie_id"), "val")
    return (asks.join(near.withColumnRenamed("id", "user_id"), "user_id")
            .join(value, ["cluster", "movie_id"], "left")
            .select("request_id", "user_id", "movie_id", "cluster",
                    F.coalesce("val", F.lit(0.0)).alias("prediction")))


def lloyd_kmeans_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully determined Lloyd k-means of user rating vectors (k = min(120, users))."""
    points, ids = _user_inputs(spark, data_dir)
    k = min(USER_K, ids.count())
    centers = cl.lloyd(points, ids, k)
    return cl.assign(points, ids, centers).withColumnRenamed("id", "user_id")


USER_FOLDS_SQL = f"""WITH R AS ({MATRIX_SQL}),
TR AS (SELECT DISTINCT user_id FROM R WHERE {split_sql('user_id')} = 'train'),
PO AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS pos, count(*) OVER () AS n FROM TR)
SELECT user_id, CAST(CASE WHEN pos < {USER_FOLDS} * (n // {USER_FOLDS}) THEN pos // (n // {USER_FOLDS}) ELSE -1 END AS INTEGER) AS fold
FROM PO"""
CONTIGUOUS_FOLDS_SQL = USER_FOLDS_SQL


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds of the training users by ascending id; the remainder trains."""
    matrix = rt.latest_ratings(tables.ratings(spark, data_dir))
    return training_folds(matrix.select("user_id"), "user_id", USER_FOLDS)


TRAIN_TEST_SPLIT_SQL = f"""WITH R AS ({MATRIX_SQL})
SELECT DISTINCT user_id, {split_sql('user_id')} AS split FROM R"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """90/10 hash split of the users with ratings, by whole user."""
    from reelrank.operators.splits import train_test_split as split
    matrix = rt.latest_ratings(tables.ratings(spark, data_dir))
    return split(matrix.select("user_id"), "user_id")


# ---- movie clusters -------------------------------------------------------------------

def _item_model_sql(k: int, members: str = "SELECT movie_id FROM F") -> str:
    return f"""{STATS_SQL},
G AS (SELECT movie_id, CAST(movie_id % {k} AS INTEGER) AS cluster FROM ({members})),
SZ AS (SELECT cluster, count(*) AS n_members FROM G GROUP BY 1),
CS AS (SELECT G.cluster, S.idx, sum(S.val) / max(SZ.n_members) AS val
       FROM SCALED S JOIN G USING (movie_id) JOIN SZ USING (cluster) GROUP BY 1, 2),
CE AS (SELECT SZ.cluster, ST.idx, coalesce(CS.val, 0.0) AS val, SZ.n_members
       FROM SZ CROSS JOIN ST LEFT JOIN CS ON CS.cluster = SZ.cluster AND CS.idx = ST.idx),
CN AS (SELECT cluster, sum(val * val) AS cn FROM CE GROUP BY 1),
PN AS (SELECT movie_id, sum(val * val) AS pn FROM SCALED GROUP BY 1),
DOT AS (SELECT S.movie_id, CE.cluster, sum(S.val * CE.val) AS dot FROM SCALED S JOIN CE USING (idx) GROUP BY 1, 2)"""


def _item_nearest_sql(points: str) -> str:
    return f"""DD AS (SELECT P.movie_id, CN.cluster, coalesce(PN.pn, 0) + CN.cn - 2 * coalesce(DOT.dot, 0) AS sq_dist
       FROM ({points}) P CROSS JOIN CN LEFT JOIN PN ON PN.movie_id = P.movie_id
       LEFT JOIN DOT ON DOT.movie_id = P.movie_id AND DOT.cluster = CN.cluster),
NEAR AS (SELECT movie_id, cluster, sq_dist FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY sq_dist, cluster) AS rn FROM DD) WHERE rn = 1)"""


ITEM_CLUSTER_CENTERS_SQL = f"""WITH {_item_model_sql(ITEM_K)}
SELECT cluster, idx, val, n_members FROM CE"""


def item_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scaled feature vector of each movie group (id mod 7), every position."""
    fs, points, ids = _item_inputs(spark, data_dir)
    centers = cl.group_centers(points, ids, _mod(ITEM_K))
    return cl.densify_centers(centers, cl.cluster_sizes(ids, _mod(ITEM_K)), fs.dim).select(
        "cluster", "idx", "val", "n_members")


ASSIGN_ITEM_CLUSTERS_SQL = f"""WITH {_item_model_sql(ITEM_K)},
{_item_nearest_sql("SELECT movie_id FROM F")}
SELECT movie_id, cluster, sq_dist FROM NEAR"""


def _item_assignments(points: DataFrame, ids: DataFrame) -> DataFrame:
    centers = cl.group_centers(points, ids, _mod(ITEM_K))
    return cl.assign(points, ids, centers).withColumnRenamed("id", "movie_id")


def assign_item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie with a valid vector assigned to its nearest group centre."""
    _, points, ids = _item_inputs(spark, data_dir)
    return _item_assignments(points, ids)


ITEM_KMEANS_COST_SQL = f"""WITH {_item_model_sql(ITEM_K, f"SELECT movie_id FROM F WHERE {split_sql('movie_id')} = 'train'")},
{_item_nearest_sql(f"SELECT movie_id FROM F WHERE {split_sql('movie_id')} = 'test'")}
SELECT {ITEM_K} AS k, count(*) AS n_test, coalesce(sum(sq_dist), 0.0) AS cost FROM NEAR"""


def item_kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed squared distance of held-out movies to centres of training-movie groups."""
    _, points, ids = _item_inputs(spark, data_dir)
    return held_out_cost(points, ids, stand_in_train_centers(points, ids, ITEM_K), ITEM_K)


_SEED_SQL = f"""T AS ({TARGETS_SQL}),
RM AS ({MATRIX_SQL}),
SEED AS (SELECT user_id, min_by(movie_id, seq) AS seed_movie_id FROM RM
         WHERE rating = 5.0 AND user_id IN (SELECT user_id FROM T) AND movie_id IN (SELECT movie_id FROM F)
         GROUP BY user_id)"""

SEED_ITEM_CLUSTER_SQL = f"""WITH {_item_model_sql(ITEM_K)},
{_item_nearest_sql("SELECT movie_id FROM F")}, {_SEED_SQL}
SELECT SEED.user_id, SEED.seed_movie_id, NEAR.cluster FROM SEED JOIN NEAR ON NEAR.movie_id = SEED.seed_movie_id"""


def _seeds(spark: SparkSession, data_dir: str, ids: DataFrame) -> DataFrame:
    matrix = rt.latest_ratings(tables.ratings(spark, data_dir))
    targets = nb.targets_of(tables.requests(spark, data_dir))
    liked = (rt.liked_items(matrix, targets)
             .join(ids.select(F.col("id").alias("movie_id")), "movie_id", "left_semi"))
    return liked.groupBy("user_id").agg(F.min_by("movie_id", "seq").alias("seed_movie_id"))


def seed_item_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requesting user's first five-star movie (lowest winning seq) and its cluster."""
    _, points, ids = _item_inputs(spark, data_dir)
    near = _item_assignments(points, ids)
    return (_seeds(spark, data_dir, ids)
            .join(near.select(F.col("movie_id").alias("seed_movie_id"), "cluster"), "seed_movie_id")
            .select("user_id", "seed_movie_id", "cluster"))


RECOMMEND_BY_CONTENT_SQL = f"""WITH {_item_model_sql(ITEM_K)},
{_item_nearest_sql("SELECT movie_id FROM F")}, {_SEED_SQL}
SELECT SEED.user_id, SEED.seed_movie_id, M.movie_id
FROM SEED JOIN NEAR S ON S.movie_id = SEED.seed_movie_id JOIN NEAR M ON M.cluster = S.cluster"""


def recommend_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie in the cluster of each requesting user's seed movie, unranked.

    Clusters are few and large, so a join on the cluster id alone would put
    each cluster in one task; the seeds (one row per user) are broadcast
    after counting and the member list streams past them.
    """
    _, points, ids = _item_inputs(spark, data_dir)
    near = materialize(_item_assignments(points, ids))
    seeds = materialize(_seeds(spark, data_dir, ids)
                        .join(near.select(F.col("movie_id").alias("seed_movie_id"), "cluster"),
                              "seed_movie_id"))
    seeds = broadcast_if_small(seeds, seeds.count())
    return (seeds.join(near.select("cluster", "movie_id"), "cluster")
            .select("user_id", "seed_movie_id", "movie_id"))


def lloyd_kmeans_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully determined Lloyd k-means of scaled movie vectors (k = min(7, movies))."""
    _, points, ids = _item_inputs(spark, data_dir)
    k = min(ITEM_K, ids.count())
    centers = cl.lloyd(points, ids, k)
    return cl.assign(points, ids, centers).withColumnRenamed("id", "movie_id")


SIMILAR_MOVIES_SQL = f"""WITH {STATS_SQL},
DENSE AS (SELECT F.movie_id, ST.idx, coalesce(S.val, 0.0) AS val FROM F CROSS JOIN ST
      LEFT JOIN SCALED S ON S.movie_id = F.movie_id AND S.idx = ST.idx),
GAPS AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, sum((a.val - b.val) * (a.val - b.val) ORDER BY a.idx) AS sq_dist
      FROM DENSE a JOIN DENSE b ON a.idx = b.idx AND a.movie_id <> b.movie_id GROUP BY 1, 2)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_movie_id, sq_dist
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY sq_dist, similar_movie_id) AS rank FROM GAPS) WHERE rank <= 8"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8 movies most like each movie by scaled features, nearest first."""
    _, points, ids = _item_inputs(spark, data_dir)
    return ft.most_similar(cl.point_rows(points, ids))
