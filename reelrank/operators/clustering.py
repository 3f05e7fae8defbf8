"""Euclidean k-means on sparse vectors in long form (id, idx, val).

Points are users (a rating per movie position) or movies (scaled feature
values). For the work against centres each point is gathered into one row, and
one pass over these rows finds its nearest centre. Centres are bounded by k
times the catalogue's width; they go to the tasks in blocks of bounded size.

Centres are a DataFrame too (cluster, idx, val). Every centre has an entry of
value 0 at position ANCHOR, so that a centre that is the zero vector is kept.

The centres can come from any model:

* :func:`group_centers` -- mean vector of fixed groups of points (for
  example ``id mod k``), a fully reproducible stand-in model;
* :func:`lloyd` -- Lloyd's algorithm from the k lowest ids, fully determined;
* :mod:`reelrank.operators.kmeans` -- random starts, many models at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.sizing import materialize

MAX_ITER = 10
TOL = 1e-5
ANCHOR = -1
# Entries of centres that go to the tasks at once, and products held at once in a task.
BLOCK_ENTRIES = 2_000_000
CELLS = 8_000_000


def group_centers(points: DataFrame, ids: DataFrame, cluster_of: Column) -> DataFrame:
    """Centre of each non-empty group: the mean vector of its members.

    ``ids`` lists every point (points with no stored entry count as zero
    vectors); ``cluster_of`` maps the ``id`` column to a group. Output
    (cluster, idx, val, n_members) for positions some member stores, and the anchor.
    """
    members = ids.select("id", cluster_of.cast("int").alias("cluster"))
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_members"))
    sums = (points.join(members, "id")
            .groupBy("cluster", "idx").agg(F.sum("val").alias("total")))
    means = (sums.join(sizes, "cluster")
             .select("cluster", "idx", (F.col("total") / F.col("n_members")).alias("val"),
                     "n_members"))
    return means.unionByName(sizes.select("cluster", F.lit(ANCHOR).alias("idx"),
                                          F.lit(0.0).alias("val"), "n_members"))


def cluster_sizes(ids: DataFrame, cluster_of: Column) -> DataFrame:
    return (ids.select(cluster_of.cast("int").alias("cluster"))
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("n_members")))


def densify_centers(centers: DataFrame, sizes: DataFrame, dim: int) -> DataFrame:
    """Every position 0..dim-1 of every centre, zeros included."""
    grid = sizes.select("cluster", "n_members",
                        F.explode(F.sequence(F.lit(0), F.lit(dim - 1))).alias("idx"))
    return (grid.join(centers.select("cluster", "idx", "val"), ["cluster", "idx"], "left")
            .select("cluster", "idx", F.coalesce("val", F.lit(0.0)).alias("val"), "n_members"))


def point_rows(points: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per point of ``ids``: (id, idx, val) with its entries as arrays, by position."""
    entries = points.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("idx", "val"))).alias("e"))
    rows = ids.select("id").join(entries, "id", "left")
    return rows.select("id", F.coalesce("e.idx", F.array().cast("array<int>")).alias("idx"),
                       F.coalesce("e.val", F.array().cast("array<double>")).alias("val"))


def _blocks(centers: DataFrame):
    """Centres as (keys, positions, dense matrix), a bounded number of entries at a time."""
    sizes = centers.groupBy("model", "cluster").count().orderBy("model", "cluster").collect()
    start, held = 0, 0
    for i, row in enumerate([*sizes, None]):
        if start < i and (row is None or held + row["count"] > BLOCK_ENTRIES):
            first, last = sizes[start], sizes[i - 1]
            key = F.struct("model", "cluster")
            part = centers.where(key.between(F.struct(F.lit(first.model), F.lit(first.cluster)),
                                             F.struct(F.lit(last.model), F.lit(last.cluster)))).toArrow()
            model, cluster, idx, val = (part[c].to_numpy() for c in ("model", "cluster", "idx", "val"))
            keys = np.array([(r.model, r.cluster) for r in sizes[start:i]])
            columns, at = np.unique(idx, return_inverse=True)
            matrix = np.zeros((len(columns), len(keys)))
            # Model and cluster as one number, which rises with the keys.
            place = np.searchsorted(keys @ [1 << 32, 1], model.astype(np.int64) * (1 << 32) + cluster)
            matrix[at, place] = val
            yield keys, columns, matrix
            start, held = i, 0
        held += row["count"] if row else 0


def assign_per_model(points: DataFrame, ids: DataFrame, centers: DataFrame) -> DataFrame:
    """Nearest centre of every point under each of several models at once.

    ``centers`` is (model, cluster, idx, val) with integer keys. Each point is read once
    per block of centres and yields one row per model: (model, id, cluster, sq_dist),
    ties by lower cluster.
    """
    return assign_rows(point_rows(points, ids), centers)


def assign_rows(rows: DataFrame, centers: DataFrame) -> DataFrame:
    """:func:`assign_per_model` for points that are already gathered by :func:`point_rows`."""
    centers = materialize(centers.select("model", "cluster", "idx", "val"))
    schema = f"model int, id {dict(rows.dtypes)['id']}, cluster int, sq_dist double"

    def nearest(keys, columns, matrix):
        norms = (matrix * matrix).sum(axis=0)
        opens = np.flatnonzero(np.diff(keys[:, 0], prepend=keys[0, 0] - 1))

        def run(batches):
            for batch in batches:
                sizes = batch.column(1).value_lengths().to_numpy()
                step = max(1, int(CELLS / len(keys) / max(1, sizes.max(initial=1))))
                for at in range(0, batch.num_rows, step):
                    part = batch.slice(at, step)
                    size = part.column(1).value_lengths().to_numpy()
                    idx, val = part.column(1).flatten().to_numpy(), part.column(2).flatten().to_numpy()
                    column = np.minimum(np.searchsorted(columns, idx), len(columns) - 1)
                    shared = np.where(columns[column] == idx, val, 0.0)
                    dots, own, some = np.zeros((len(size), len(keys))), np.zeros(len(size)), size > 0
                    if len(idx):
                        starts = (np.cumsum(size) - size)[some]
                        # Summed entry by entry for every centre alike, so that equal centres tie.
                        dots[some] = np.add.reduceat(matrix[column] * shared[:, None], starts, axis=0)
                        own[some] = np.add.reduceat(val * val, starts)
                    far = own[:, None] + norms[None, :] - 2 * dots
                    for first, last in zip(opens, [*opens[1:], len(keys)]):
                        best = far[:, first:last].argmin(axis=1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(size), keys[first, 0], np.int32)), part.column(0),
                             pa.array(keys[first + best, 1].astype(np.int32)),
                             pa.array(far[np.arange(len(size)), first + best])],
                            names=["model", "id", "cluster", "sq_dist"])
        return run

    found = [rows.mapInArrow(nearest(*block), schema) for block in _blocks(centers)]
    if not found:
        return rows.sparkSession.createDataFrame([], schema)
    if len(found) == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return (every.groupBy("model", "id").agg(F.min(F.struct("sq_dist", "cluster")).alias("b"))
            .select("model", "id", "b.cluster", "b.sq_dist"))


def assign(points: DataFrame, ids: DataFrame, centers: DataFrame) -> DataFrame:
    """Nearest centre of every point: (id, cluster, sq_dist), ties by lower cluster."""
    return assign_per_model(points, ids, centers.withColumn("model", F.lit(0))).drop("model")


def cost(assigned: DataFrame) -> DataFrame:
    """(n, cost): the number of points and their summed squared distance."""
    return assigned.agg(F.count(F.lit(1)).alias("n"),
                        F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("cost"))


def initial_centers(points: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """Centre c starts as the vector of the (c+1)-th lowest id."""
    first = [r[0] for r in ids.select("id").orderBy("id").limit(k).collect()]
    spark = points.sparkSession
    order = spark.createDataFrame([(int(i), c) for c, i in enumerate(first)],
                                  "id long, cluster int")
    return with_anchors(points.join(F.broadcast(order), "id").select("cluster", "idx", "val"), order)


def with_anchors(centers: DataFrame, clusters: DataFrame) -> DataFrame:
    return centers.unionByName(clusters.select("cluster", F.lit(ANCHOR).alias("idx"), F.lit(0.0).alias("val")))


def _movement(old: DataFrame, new: DataFrame) -> float:
    diff = (old.withColumnRenamed("val", "a")
            .join(new.withColumnRenamed("val", "b"), ["cluster", "idx"], "full_outer")
            .select("cluster", (F.coalesce("a", F.lit(0.0)) - F.coalesce("b", F.lit(0.0))).alias("d")))
    per = diff.groupBy("cluster").agg(F.sum(F.col("d") * F.col("d")).alias("m2"))
    return float(per.agg(F.max("m2")).first()[0] or 0.0)


def lloyd(points: DataFrame, ids: DataFrame, k: int, max_iter: int = MAX_ITER,
          tol: float = TOL) -> DataFrame:
    """Fully determined Lloyd's k-means; returns the final centres (cluster, idx, val).

    Starts from the k lowest ids; each update assigns every point (ties by
    lower cluster) and moves each centre to its members' mean, a centre
    without members staying put. Points are gathered once. Stops after ``max_iter`` updates or when no
    centre moves more than ``tol``. Centres are checkpointed every update so
    the lineage stays one step long.
    """
    centers = materialize(initial_centers(points, ids, k))
    rows = materialize(point_rows(points, ids))
    for _ in range(max_iter):
        members = materialize(assign_rows(rows, centers.withColumn("model", F.lit(0))).select("id", "cluster"))
        sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
        moved = (rows.join(members, "id").select("cluster", F.inline(F.arrays_zip("idx", "val")))
                 .groupBy("cluster", "idx").agg(F.sum("val").alias("s"))
                 .join(sizes, "cluster")
                 .select("cluster", "idx", (F.col("s") / F.col("n")).alias("val")))
        kept = centers.join(sizes, "cluster", "left_anti")
        new = materialize(with_anchors(moved, sizes).unionByName(kept))
        shift = _movement(centers, new)
        centers = new
        if shift <= tol * tol:
            break
    return centers
