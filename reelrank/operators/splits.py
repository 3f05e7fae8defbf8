"""Train/test splits, contiguous cross-validation folds and rating hold-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.hashing import DEFAULT_SEED, split_label
from reelrank.operators.sizing import distinct_ids, materialize

N_HIDDEN = 6


def train_test_split(ids: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whole-id 90/10 split by MD5 hash: (key, split) with split 'train' or 'test'."""
    return ids.select(key).distinct().select(key, split_label(key, seed).alias("split"))


def global_positions(ids: DataFrame, key: str) -> DataFrame:
    """0-based position of every distinct id in ascending order, without a global window.

    Ids are range-partitioned (each partition a contiguous, ordered id
    range), the assignment is checkpointed so it cannot change between
    jobs, per-partition counts give prefix offsets (one number per
    partition reaches the driver), and a row number within each partition
    adds the local position.
    """
    spark = ids.sparkSession
    ranged = materialize(ids.select(key).distinct().repartitionByRange(key)
                         .withColumn("_part", F.spark_partition_id()))
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    if not offsets:
        return ranged.select(key, F.lit(0).cast("long").alias("pos")).limit(0)
    offs = spark.createDataFrame(offsets, "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(key)
    return (ranged.withColumn("_rn", F.row_number().over(w))
            .join(F.broadcast(offs), "_part")
            .select(key, (F.col("_offset") + F.col("_rn") - 1).alias("pos")))


def contiguous_folds(ids: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Assign ids to ``n_folds`` contiguous folds by ascending id.

    With n ids and s = floor(n / n_folds), fold w holds positions
    [w*s, (w+1)*s); the last ``n mod n_folds`` ids get fold -1 and always
    train. Fewer ids than folds is an error.
    """
    pos = global_positions(ids, key)
    n = pos.count()
    if n < n_folds:
        raise ValueError(f"{n} rows cannot fill {n_folds} folds")
    s = n // n_folds
    fold = F.when(F.col("pos") < n_folds * s, F.floor(F.col("pos") / s)).otherwise(-1)
    return pos.select(key, fold.cast("int").alias("fold"))


def holdout_ratings(matrix: DataFrame, targets: DataFrame, n_hidden: int = N_HIDDEN) -> DataFrame:
    """Mark each target's ``n_hidden`` lowest movie ids as hidden ground truth.

    Only targets with at least ``n_hidden`` ratings take part. The hidden set
    is fixed once, so every k is scored against the same truth.
    """
    mine = matrix.join(distinct_ids(targets), "user_id", "left_semi")
    by_user = Window.partitionBy("user_id")
    w = by_user.orderBy("movie_id")
    return (mine.withColumn("_n", F.count(F.lit(1)).over(by_user))
            .where(F.col("_n") >= n_hidden)
            .withColumn("_rn", F.row_number().over(w))
            .select("user_id", "movie_id", "rating", (F.col("_rn") <= n_hidden).alias("hidden")))


def masked_profiles(holdout: DataFrame, mask: str = "zero") -> DataFrame:
    """Target profiles with hidden ratings set to 0 (``zero``) or removed (``drop``).

    A zeroed movie still counts as shared with neighbours; a dropped one does not.
    """
    if mask == "zero":
        rating = F.when(F.col("hidden"), F.lit(0.0)).otherwise(F.col("rating"))
        return holdout.select("user_id", "movie_id", rating.alias("rating"))
    if mask == "drop":
        return holdout.where(~F.col("hidden")).select("user_id", "movie_id", "rating")
    raise ValueError(f"unknown mask {mask!r}; use 'zero' or 'drop'")
