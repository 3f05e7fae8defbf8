"""Sparse movie features stored as LIBSVM text: ``label index:value ...``.

The label is the movie id and indices are 1-based, as in the stored
``movie_features`` table, so the reader returns that table's layout and
every feature job accepts its output unchanged.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_libsvm_features(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """(movie_id, feature_idx 1-based, feature_val) from LIBSVM files.

    Spark's LIBSVM source parses the files; stored entries are recovered from
    the sparse vectors without densifying them.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    raw = reader.load(path)
    as_json = F.from_json(F.to_json(F.struct(F.col("features").alias("v"))),
                          "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>")
    parsed = raw.select(F.col("label").cast("long").alias("movie_id"), as_json["v"].alias("v"),
                        "features")
    dense = vector_to_array("features")
    return parsed.select(
        "movie_id",
        F.when(F.col("v.type") == 0, F.transform("v.indices", lambda i: i + 1))
        .otherwise(F.filter(F.transform(dense, lambda x, i: F.when(x != 0, i + 1)),
                            lambda i: i.isNotNull())).alias("feature_idx"),
        F.when(F.col("v.type") == 0, F.col("v.values"))
        .otherwise(F.filter(dense, lambda x: x != 0)).alias("feature_val"))


def write_libsvm_features(vectors: DataFrame, path: str) -> None:
    """Write (movie_id, feature_idx 1-based, feature_val) as one line per movie."""
    entries = F.zip_with("feature_idx", "feature_val", lambda i, v: F.concat_ws(":", i.cast("string"), v.cast("string")))
    vectors.select(F.concat_ws(" ", F.col("movie_id").cast("string"), entries).alias("value")).write.text(path)
