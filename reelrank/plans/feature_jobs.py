"""Movie feature jobs: statistics, scaling, standardisation, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import features as ft
from reelrank.operators import ratings as rt
from reelrank.operators import splits as sp
from reelrank.plans.ingest_jobs import LOAD_MOVIE_CATALOG_SQL, VALID_VECTORS_SQL
from reelrank.plans.sql import MATRIX_SQL, split_sql
from reelrank.session import new_run_dir
from reelrank.sources import catalog, tables
from reelrank.sources.libsvm import read_libsvm_features, write_libsvm_features


class FeatureSet:
    """Valid vectors (F), their long form, dimension and per-feature statistics."""

    def __init__(self, spark: SparkSession, data_dir: str):
        from reelrank.operators.sizing import materialize
        self.vectors = materialize(ft.valid_vectors(tables.movie_features(spark, data_dir)))
        self.entries = ft.to_long(self.vectors)
        self.dim = ft.dimension(self.vectors)
        self.stats = materialize(ft.feature_stats(self.vectors, self.entries, self.dim))

    def scaled(self) -> DataFrame:
        return ft.scale_entries(self.entries, self.stats)

    def ids(self) -> DataFrame:
        return self.vectors.select("movie_id")


# Per-position statistics over all of F, implicit zeros included (two passes).
STATS_SQL = f"""{VALID_VECTORS_SQL},
N AS (SELECT count(*) AS n FROM F),
DIM AS (SELECT max(idx) + 1 AS d FROM E),
POS AS (SELECT CAST(range AS INTEGER) AS idx FROM range((SELECT d FROM DIM))),
M AS (SELECT POS.idx, coalesce(sum(E.val), 0) / (SELECT n FROM N) AS mean, count(E.val) AS c
      FROM POS LEFT JOIN E ON E.idx = POS.idx GROUP BY POS.idx),
SS AS (SELECT M.idx, M.mean, coalesce(sum((E.val - M.mean) * (E.val - M.mean)), 0)
              + ((SELECT n FROM N) - M.c) * M.mean * M.mean AS ss
       FROM M LEFT JOIN E ON E.idx = M.idx GROUP BY M.idx, M.mean, M.c),
ST AS (SELECT idx, (SELECT n FROM N) AS n, mean,
              CASE WHEN (SELECT n FROM N) >= 2 THEN sqrt(ss / ((SELECT n FROM N) - 1)) END AS std FROM SS),
SCALED AS (SELECT E.movie_id, E.idx, CASE WHEN ST.std > 0 THEN E.val / ST.std ELSE 0.0 END AS val
           FROM E JOIN ST USING (idx))"""

FEATURE_STATS_SQL = f"WITH {STATS_SQL}\nSELECT idx, n, mean, std FROM ST"


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of every feature position, implicit zeros included."""
    return FeatureSet(spark, data_dir).stats


SCALE_FEATURES_SQL = f"WITH {STATS_SQL}\nSELECT movie_id, idx, val FROM SCALED"


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-variance features without centring: stored entries only."""
    return FeatureSet(spark, data_dir).scaled()


STANDARDIZE_FEATURES_SQL = f"""WITH {STATS_SQL}
SELECT F.movie_id, ST.idx,
  CASE WHEN ST.std > 0 THEN (coalesce(E.val, 0.0) - ST.mean) / ST.std ELSE 0.0 END AS val
FROM F JOIN ST ON TRUE LEFT JOIN E ON E.movie_id = F.movie_id AND E.idx = ST.idx"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense, centred, unit-variance features for every movie and position."""
    fs = FeatureSet(spark, data_dir)
    return ft.standardize(fs.vectors, fs.entries, fs.stats, fs.dim)


TRAIN_TEST_SPLIT_ITEMS_SQL = f"""WITH {VALID_VECTORS_SQL}
SELECT movie_id, {split_sql('movie_id')} AS split FROM F"""


def train_test_split_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """90/10 hash split of the movies with valid feature vectors."""
    fs = FeatureSet(spark, data_dir)
    return sp.train_test_split(fs.ids(), "movie_id")


def _folds_sql(ids_sql: str, key: str, n_folds: int) -> str:
    return f"""TR AS (SELECT {key} FROM ({ids_sql}) WHERE {split_sql(key)} = 'train'),
PO AS (SELECT {key}, row_number() OVER (ORDER BY {key}) - 1 AS pos, count(*) OVER () AS n FROM TR)
SELECT {key}, CAST(CASE WHEN pos < {n_folds} * (n // {n_folds}) THEN pos // (n // {n_folds}) ELSE -1 END AS INTEGER) AS fold
FROM PO"""


CONTIGUOUS_FOLDS_ITEMS_SQL = f"WITH {VALID_VECTORS_SQL},\n" + _folds_sql(
    "SELECT movie_id FROM F", "movie_id", 10)


def training_folds(ids: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Contiguous folds over the training side of the hash split."""
    train = sp.train_test_split(ids, key).where("split = 'train'").select(key)
    return sp.contiguous_folds(train, key, n_folds)


def contiguous_folds_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten contiguous folds of the training movies by ascending id; the remainder trains."""
    return training_folds(FeatureSet(spark, data_dir).ids(), "movie_id", 10)


BUILD_MOVIE_FEATURES_SQL = f"""WITH C AS ({LOAD_MOVIE_CATALOG_SQL}), R AS ({MATRIX_SQL}),
G AS (SELECT genre, row_number() OVER (ORDER BY genre) AS idx FROM (SELECT DISTINCT unnest(genres) AS genre FROM C)),
N AS (SELECT count(*) AS g FROM G),
S AS (SELECT movie_id, count(*) AS raters, avg(rating) AS mean FROM R GROUP BY 1),
E AS (SELECT DISTINCT movie_id, idx, 1.0::DOUBLE AS val FROM (SELECT movie_id, unnest(genres) AS genre FROM C) JOIN G USING (genre)
      UNION ALL SELECT movie_id, g + 1, year FROM C, N WHERE year <> 0
      UNION ALL SELECT movie_id, g + 2, raters FROM S, N UNION ALL SELECT movie_id, g + 3, mean FROM S, N)
SELECT movie_id, coalesce(list(CAST(idx AS INTEGER) ORDER BY idx) FILTER (WHERE idx IS NOT NULL), []) AS feature_idx,
       coalesce(list(val ORDER BY idx) FILTER (WHERE idx IS NOT NULL), []) AS feature_val
FROM C LEFT JOIN E USING (movie_id) GROUP BY 1"""


def build_movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie feature vectors from the catalogue and the ratings, written as LIBSVM text and read back."""
    catalogue = catalog.clean_catalog(tables.movies(spark, data_dir))
    found = ft.movie_features(catalogue, rt.latest_ratings(tables.ratings(spark, data_dir)))
    path = new_run_dir(spark, "build_movie_features") + "/features.txt"
    write_libsvm_features(found, path)
    return read_libsvm_features(spark, path)
