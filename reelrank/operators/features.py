"""Sparse movie feature vectors: validation, long form and per-feature scaling.

Vectors are stored as parallel arrays of 1-based indices and values. The
jobs work in long form (movie_id, idx, val) with 0-based ``idx``, which
keeps vectors sparse, lets joins and aggregates do the linear algebra, and
never needs a dense row per movie.

Feature scales differ by orders of magnitude (genre flags, years, minutes),
so clustering uses unit-variance features. The deviation of a feature counts
every movie, implicit zeros included: deviations of stored entries alone
would be wrong.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.blocks import BLOCK_ROWS, best_partners


def feature_row_reason():
    """Why a stored vector is unusable, or null when it is valid."""
    idx, val = F.col("feature_idx"), F.col("feature_val")
    finite = F.forall(val, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    positive = F.forall(idx, lambda i: i.isNotNull() & (i >= 1))
    ascending = F.array_sort(F.array_distinct(idx)) == idx
    return (F.when(F.size(idx) != F.size(val), "length_mismatch")
            .when(~positive, "bad_index")
            .when(~ascending, "not_ascending")
            .when(~finite, "not_finite"))


def check_feature_rows(features: DataFrame) -> DataFrame:
    """Every stored row with its ``reason`` (null when valid)."""
    return features.withColumn("reason", feature_row_reason())


def valid_vectors(features: DataFrame) -> DataFrame:
    """F: valid rows, identical copies once, movies with conflicting rows left out.

    Output (movie_id, feature_idx, feature_val), one row per movie.
    """
    valid = (check_feature_rows(features).where(F.col("reason").isNull())
             .select("movie_id", "feature_idx", "feature_val").distinct())
    return (valid.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.first("feature_idx").alias("feature_idx"),
                 F.first("feature_val").alias("feature_val"))
            .where(F.col("_n") == 1).drop("_n"))


def quarantined_vectors(features: DataFrame) -> DataFrame:
    """Rows set aside: invalid ones with their reason, and movies with two different valid rows."""
    checked = check_feature_rows(features)
    invalid = checked.where(F.col("reason").isNotNull())
    valid = checked.where(F.col("reason").isNull()).drop("reason").distinct()
    conflicting = (valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > 1).select("movie_id"))
    conflicts = (valid.join(conflicting, "movie_id", "left_semi")
                 .withColumn("reason", F.lit("conflicting_vectors")))
    return invalid.unionByName(conflicts)


def to_long(vectors: DataFrame) -> DataFrame:
    """One row per stored entry: (movie_id, idx 0-based, val)."""
    entries = F.arrays_zip(F.col("feature_idx").alias("i"), F.col("feature_val").alias("v"))
    return (vectors.select("movie_id", F.explode(entries).alias("e"))
            .select("movie_id", (F.col("e.i") - 1).cast("int").alias("idx"),
                    F.col("e.v").alias("val")))


def dimension(vectors: DataFrame) -> int:
    """D: the largest 1-based index stored in any valid vector."""
    return int(vectors.agg(F.max(F.array_max("feature_idx"))).first()[0] or 0)


def feature_stats(vectors: DataFrame, entries: DataFrame | None = None,
                  dim: int | None = None) -> DataFrame:
    """Per position 0..D-1: n, mean and sample deviation over all movies, zeros included.

    Two passes over the stored entries: the means first, then the squared
    deviations of stored values, to which each implicit zero adds mean**2.
    The per-position table has D rows and joins back by position.
    """
    if entries is None:
        entries = to_long(vectors)
    if dim is None:
        dim = dimension(vectors)
    n = vectors.count()
    spark = vectors.sparkSession
    positions = spark.range(dim).select(F.col("id").cast("int").alias("idx"))
    sums = entries.groupBy("idx").agg(F.sum("val").alias("s"), F.count(F.lit(1)).alias("c"),
                                        F.min("val").alias("low"), F.max("val").alias("high"))
    means = (positions.join(sums, "idx", "left")
             .select("idx", (F.coalesce("s", F.lit(0.0)) / F.lit(max(n, 1))).alias("mean"),
                     F.coalesce("c", F.lit(0)).alias("c"), "low", "high"))
    dev = (entries.join(means.select("idx", "mean"), "idx")
           .groupBy("idx").agg(F.sum((F.col("val") - F.col("mean")) ** 2).alias("ss")))
    ss = (F.coalesce("ss", F.lit(0.0)) + (F.lit(n) - F.col("c")) * F.col("mean") * F.col("mean"))
    # A rounded mean would leave a tiny deviation where every movie stores the same value.
    constant = (F.col("c") == n) & (F.col("low") == F.col("high"))
    std = F.when(constant, F.lit(0.0)).otherwise(F.sqrt(ss / F.lit(max(n - 1, 1))))
    return (means.join(dev, "idx", "left")
            .select("idx", F.lit(n).cast("long").alias("n"),
                    F.when(constant, F.col("low")).otherwise(F.col("mean")).alias("mean"),
                    F.when(F.lit(n) >= 2, std).alias("std")))


def _safe_scale(val, std):
    return F.when(std > 0, val / std).otherwise(F.lit(0.0))


def scale_entries(entries: DataFrame, stats: DataFrame) -> DataFrame:
    """Divide stored entries by their feature's deviation; 0 where it is 0. Stays sparse."""
    return (entries.join(stats.select("idx", "std"), "idx")
            .select("movie_id", "idx", _safe_scale(F.col("val"), F.col("std")).alias("val")))


def standardize(vectors: DataFrame, entries: DataFrame, stats: DataFrame, dim: int) -> DataFrame:
    """Dense (x - mean) / std for every movie and every position; 0 where std is 0."""
    positions = F.sequence(F.lit(0), F.lit(dim - 1)) if dim > 0 else F.array().cast("array<int>")
    grid = vectors.select("movie_id", F.explode(positions).alias("idx"))
    return (grid.join(entries, ["movie_id", "idx"], "left")
            .join(stats.select("idx", "mean", "std"), "idx")
            .select("movie_id", "idx",
                    _safe_scale(F.coalesce("val", F.lit(0.0)) - F.col("mean"), F.col("std"))
                    .alias("val")))


def most_similar(vectors: DataFrame, n: int = 8, block: int = BLOCK_ROWS) -> DataFrame:
    """The ``n`` nearest other movies of every movie by squared distance, ties by lower id.

    ``vectors`` holds one row per movie: (id, idx, val). Differences are squared position by
    position, so equal vectors are at 0 and a distance is the same from both sides.
    """
    width = int(vectors.agg(F.max(F.array_max("idx"))).first()[0] or 0) + 1

    def dense(block: pa.Table) -> np.ndarray:
        x = np.zeros((block.num_rows, width))
        for row, idx, val in zip(x, block["idx"].to_pylist(), block["val"].to_pylist()):
            row[idx] = val
        return x

    def far(mine: pa.Table, theirs: pa.Table) -> np.ndarray:
        a, b = dense(mine), dense(theirs)
        total = np.where(mine["id"].to_numpy()[:, None] == theirs["id"].to_numpy(), np.inf, 0.0)
        for position in range(width):
            total += (a[:, position, None] - b[:, position]) ** 2
        return total

    return best_partners(vectors, vectors, n, far, block).select(
        F.col("id").alias("movie_id"), "rank", F.col("partner_id").alias("similar_movie_id"), F.col("cost").alias("sq_dist"))


def movie_features(catalog: DataFrame, matrix: DataFrame) -> DataFrame:
    """Feature vectors of all movies: a flag for each genre, release year, number of raters and mean rating.

    ``catalog`` is the cleaned catalogue. Genres come first, in alphabetical order; the list of
    genres is as short as the catalogue's vocabulary. What is missing or zero has no entry.
    """
    genres = sorted(r[0] for r in catalog.select(F.explode("genres")).distinct().collect())
    rated = matrix.groupBy("movie_id").agg(F.count("*").cast("double").alias("raters"), F.avg("rating").alias("mean"))
    names = F.array(*map(F.lit, genres)).cast("array<string>")
    flags = F.transform(F.sort_array(F.array_distinct(F.coalesce("genres", F.array().cast("array<string>")))),
                        lambda g: F.struct(F.array_position(names, g).cast("int").alias("idx"), F.lit(1.0).alias("val")))
    rest = [F.struct(F.lit(len(genres) + i).alias("idx"), F.col(c).cast("double").alias("val")) for i, c in enumerate(("year", "raters", "mean"), 1)]
    entries = F.filter(F.concat(flags, F.array(*rest)), lambda e: e["val"] != 0)
    found = catalog.join(rated, "movie_id", "left").select("movie_id", F.array_sort(entries).alias("e"))
    return found.select("movie_id", F.col("e.idx").alias("feature_idx"), F.col("e.val").alias("feature_val"))
