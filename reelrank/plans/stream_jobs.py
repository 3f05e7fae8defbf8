"""Streaming jobs over the tables in a data folder.

Each job streams the table's Parquet files from the folder (the file
source picks up files as they land), processes everything available with
checkpointed progress, and returns the resulting table read back as a
batch DataFrame. A job that is given the ``run_dir`` of an earlier run goes on
where that run stopped; without one it starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.ingest_jobs import INGEST_RATING_FILES_SQL, UPSERT_RATINGS_SQL
from reelrank.plans.rating_jobs import LATEST_RATINGS_SQL, RATING_MATRIX_STATS_SQL, USER_PROFILES_SQL
from reelrank.session import new_run_dir
from reelrank.sources import tables
from reelrank.streaming import jobs as sj


def _stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None):
    # A pattern finds the table whether it is one file or a folder of files.
    path = tables.table_path(data_dir, name).removesuffix("t") + "[t]"
    return sj.table_stream(spark, path, tables.SCHEMAS[name], files_per_batch=files_per_batch)


STREAM_RATINGS_INGEST_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts, seq, loaded_at FROM ratings"


def stream_ratings_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The rating log streamed into a table, each record (seq) exactly once."""
    out = run_dir or new_run_dir(spark, "stream_ratings_ingest")
    path = sj.ingest_ratings(_stream(spark, data_dir, "ratings"), out)
    return spark.read.parquet(path).select("user_id", "movie_id", "rating", "ts", "seq", "loaded_at")


STREAM_LATEST_RATINGS_SQL = LATEST_RATINGS_SQL


def stream_latest_ratings(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Latest positive rating per (user, movie), kept current as records stream in."""
    out = run_dir or new_run_dir(spark, "stream_latest_ratings")
    table = sj.upsert_latest(_stream(spark, data_dir, "ratings"), out)
    return table.current().select("user_id", "movie_id", "rating", "seq")


STREAM_USER_PROFILES_SQL = USER_PROFILES_SQL


def stream_user_profiles(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every user's profile map, rebuilt for the users each batch changes."""
    out = run_dir or new_run_dir(spark, "stream_user_profiles")
    table = sj.upsert_profiles(_stream(spark, data_dir, "ratings"), out)
    return table.current().select("user_id", "profile", "n_ratings")


STREAM_RATING_MATRIX_STATS_SQL = RATING_MATRIX_STATS_SQL


def stream_rating_matrix_stats(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Matrix size figures, published after every batch; the latest figures are returned."""
    out = run_dir or new_run_dir(spark, "stream_rating_matrix_stats")
    table = sj.publish_stats(_stream(spark, data_dir, "ratings"), out)
    return table.current().select("n_ratings", "n_users", "n_movies", "user_dim", "movie_dim")


STREAM_RATING_LINES_INGEST_SQL = INGEST_RATING_FILES_SQL


def stream_rating_lines_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Incoming rating lines parsed per batch; bad lines quarantined; repeats ignored."""
    out = run_dir or new_run_dir(spark, "stream_rating_lines_ingest")
    good, _ = sj.ingest_lines(_stream(spark, data_dir, "rating_lines"), out)
    return spark.read.parquet(good).select("file_name", "line_no", "user_id", "movie_id",
                                           "rating", "ts")


STREAM_UPSERT_RATINGS_SQL = UPSERT_RATINGS_SQL


def stream_upsert_ratings(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The rating log, then streamed rating files merged in: latest positive rating per pair."""
    out = run_dir or new_run_dir(spark, "stream_upsert_ratings")
    table = sj.upsert_files(tables.ratings(spark, data_dir),
                            _stream(spark, data_dir, "rating_lines"), out)
    return table.current().select("user_id", "movie_id", "rating", "ts", "source")
