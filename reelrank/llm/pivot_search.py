"""Exact search for the k highest inner products with a pivot-distance index.

Inner products become distances: each vector gets one more component, so that all have
the length of the longest, and the highest inner product is then the nearest vector.
Every vector is keyed by its nearest pivot and its distance to it. For a query at
distance d from a pivot, a vector at distance r from the same pivot is at least |d - r|
away. So each query starts at the annulus of a pivot's vectors where r is closest to d,
goes outwards, and stops where this bound passes its k-th best distance so far.

Pivots come from a sample of at most SAMPLE vectors, which also gives each query a first
k-th best score; all vectors are indexed and none that could enter a result is left out.
The index is cut into partitions by pivot and distance. Queries pass over it in blocks of
QUERY_BLOCK, so what is sent to the tasks has a fixed bound.

Vectors that are null, empty or hold null or non-finite components take no part. Components
that a vector lacks beside a longer one count as 0. Equal scores rank by the smaller id.
Repeated ids are separate candidates. Inner products are exact up to 2**53.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from reelrank.llm.stored import stored

PIVOTS = 32
SAMPLE = 4000
QUERY_BLOCK = 8192
ANNULUS = 1024
SCHEMA = "query_id long, vec_id long, score long"


def scaled(vectors: DataFrame, id_col: str, vector_col: str, factor: float = 256.0) -> DataFrame:
    """Vectors that take part, with components floor(factor * x)."""
    x = F.col(vector_col)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(factor)).cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(x.isNotNull() & (F.size(x) > 0) & sound).select(F.col(id_col).alias("id"), whole.alias("v"))
    longest = vectors.agg(F.max(F.when(sound, F.size(x)))).first()[0] or 0
    return rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("v"))))


def matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64) if len(column) else np.zeros((0, 0))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from one another: each next pivot is the one farthest from those before."""
    chosen, far = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def lifted(v: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, so that all have the squared length ``longest``."""
    rest = np.maximum(longest - (v ** 2).sum(axis=1), 0)
    return np.concatenate([v, np.sqrt(rest)[:, None]], axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)[None, :] - 2 * a @ b.T, 0))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def top_k(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          factor: float = 256.0) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best partners of each query.

    ``is_query`` is a condition on column ``id``. A query is no partner of its own id.
    """
    spark = vectors.sparkSession
    rows = stored(scaled(vectors, id_col, vector_col, factor), "vectors")
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample_ids, sample = np.array([r.id for r in drawn], np.int64), np.array([r.v for r in drawn])
    longest = rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, v: s + v * v))).first()[0]
    pivots = choose_pivots(lifted(sample, longest), PIVOTS)

    def key(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                far = distances(lifted(matrix(part.column(1)), longest), pivots)
                near = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(near.astype(np.int32)), pa.array(far[np.arange(len(far)), near])],
                    names=["id", "v", "pivot", "far"])

    index = rows.mapInArrow(key, "id long, v array<double>, pivot int, far double")
    index = stored(index.repartitionByRange("pivot", "far", "id").sortWithinPartitions("pivot", "far"), "index")

    def search(queries: list) -> DataFrame:
        query_ids = np.array([r.id for r in queries], np.int64)
        q = np.array([r.v for r in queries])
        flat = np.concatenate([q, np.zeros((len(q), 1))], axis=1)
        to_pivot, own = distances(flat, pivots), (q ** 2).sum(axis=1)
        first = np.where(query_ids[:, None] == sample_ids[None, :], -np.inf, q @ sample.T)
        floor_ = np.sort(first, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(q), -np.inf)

        def run(batches):
            lowest = floor_.copy()
            held = [(np.zeros(0, np.int64), np.zeros(0)) for _ in queries]
            for batch in batches:
                ids, v = batch.column(0).to_numpy(), matrix(batch.column(1))
                pivot, far = batch.column(2).to_numpy(), batch.column(3).to_numpy()
                edges = np.flatnonzero(np.diff(pivot, prepend=-1))
                rings = [(s, min(s + ANNULUS, e)) for a, e in zip(edges, [*edges[1:], len(ids)]) for s in range(a, e, ANNULUS)]
                # The least distance of each query to each annulus.
                bound = np.stack([np.maximum(0, np.maximum(far[s:e].min() - to_pivot[:, pivot[s]],
                                                           to_pivot[:, pivot[s]] - far[s:e].max()))
                                  for s, e in rings], axis=1)
                order = np.argsort(bound, axis=1)
                for step in range(len(rings)):
                    ring = order[:, step]
                    # A distance as a score; one part in a billion is left for rounding.
                    most = (own + longest - bound[np.arange(len(q)), ring] ** 2) / 2
                    going = np.flatnonzero(most + 1e-9 * (own + longest) + 1e-6 >= lowest)
                    if not len(going):
                        break
                    for r in np.unique(ring[going]):
                        asked = going[ring[going] == r]
                        start, stop = rings[r]
                        scores = q[asked] @ v[start:stop].T
                        scores[query_ids[asked][:, None] == ids[None, start:stop]] = -np.inf
                        better = scores >= lowest[asked][:, None]
                        for i in np.flatnonzero(better.any(axis=1) & np.isfinite(scores).any(axis=1)):
                            some, a = np.flatnonzero(better[i] & np.isfinite(scores[i])), asked[i]
                            all_ids = np.concatenate([held[a][0], ids[start:stop][some]])
                            all_scores = np.concatenate([held[a][1], scores[i][some]])
                            keep = best(all_ids, all_scores, k)
                            held[a] = all_ids[keep], all_scores[keep]
                            if len(keep) == k:
                                lowest[a] = max(lowest[a], all_scores[keep[-1]])
            found = [(i, *held[i]) for i in range(len(held)) if len(held[i][0])]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids[[f[0] for f in found]], [len(f[1]) for f in found])),
                     pa.array(np.concatenate([f[1] for f in found])),
                     pa.array(np.concatenate([f[2] for f in found]).astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

        return index.mapInArrow(run, SCHEMA)

    asked = rows.where(is_query).select("id", "v")
    passes = max(1, -(-asked.count() // QUERY_BLOCK))
    found = []
    for i in range(passes):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(2 * passes)).isin(2 * i, 2 * i + 1)).collect()
        if block:
            found.append(search(block))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
