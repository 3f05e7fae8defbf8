"""Declared schemas of the project's tables and a typed Parquet reader.

Reading with a declared schema means a file whose columns drift from the
expected types fails at scan time instead of silently producing nulls, and
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("ts", T.LongType(), True),
    T.StructField("seq", T.LongType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

RATING_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("genres", T.StringType(), True),
])

MOVIE_FEATURES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("feature_idx", T.ArrayType(T.IntegerType(), True), False),
    T.StructField("feature_val", T.ArrayType(T.DoubleType(), True), False),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), False),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "movie_features": MOVIE_FEATURES_SCHEMA,
    "requests": REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema; a missing column fails."""
    path = table_path(data_dir, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_features")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")
