"""Work on all pairs of a target with another user or a movie, without a table of these pairs.

There are far more pairs than ratings, so they are neither shuffled nor sorted. The rating
matrix is cut into blocks of about BLOCK_RATINGS ratings, by user or by movie. Every block
meets all targets in one group, which works out the pairs of a few targets at a time and
passes on only those that are asked for. Ratings travel to their block as sorted and compressed
Arrow tables, which take a few bytes for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_RATINGS = 4_000_000
# Smaller tables are cut into up to this many blocks, to be worked on side by side.
SMALL_BLOCKS, SMALL_RATINGS = 16, 50_000
# Pairs, or ratings that lead to them, held at once in a task.
CELLS = 200_000
# Ratings that a task sorts and compresses at once.
PACKED_RATINGS = 500_000
PACKED = pa.schema([("asks", pa.bool_()), ("id", pa.int64()), ("key", pa.int64()), ("number", pa.float64())])


class Cells(NamedTuple):
    """Some targets against all columns of a block: how many ratings lead to each pair, and their sum."""

    targets: np.ndarray
    columns: np.ndarray
    count: np.ndarray
    total: np.ndarray
    marked: np.ndarray
    number: np.ndarray


def lowest(order: np.ndarray, k: int) -> np.ndarray:
    """Marks the k lowest numbers of every row, the first ones where they tie."""
    if order.shape[1] <= k:
        return np.ones(order.shape, bool)
    limit = np.partition(order, k - 1, axis=1)[:, k - 1:k]
    below, equal = order < limit, order == limit
    return below | equal & (equal.cumsum(axis=1) <= k - below.sum(axis=1, keepdims=True))


def _cells(batches: Iterator[pa.RecordBatch], value: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[Cells]:
    """Adds up ``value`` of a target's number and a rating, wherever both have the same key."""
    table = pa.concat_tables(pa.ipc.open_stream(packed.as_buffer()).read_all()
                             for batch in batches for packed in batch.column("packed"))
    asks = table["asks"].to_numpy()
    ident, number = table["id"].to_numpy(), table["number"].to_numpy()
    valid, key = table["key"].is_valid().to_numpy(), table["key"].fill_null(0).to_numpy()
    del table
    columns, column = np.unique(ident[~asks], return_inverse=True)
    targets, target = np.unique(ident[asks], return_inverse=True)
    if not len(columns) or not len(targets):
        return
    # The block's ratings by key, and for each row of a target where those of its key lie.
    by_key, by_target = np.argsort(key[~asks], kind="stable"), np.argsort(target, kind="stable")
    column, stars = column[by_key], number[~asks][by_key]
    keys, first, sizes = np.unique(key[~asks][by_key], return_index=True, return_counts=True)
    target, own, wanted = target[by_target], number[asks][by_target], key[asks][by_target]
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    first, sizes = first[place], np.where((keys[place] == wanted) & valid[asks][by_target], sizes[place], 0)
    starts = np.searchsorted(target, np.arange(len(targets) + 1))
    work = np.concatenate([[0], sizes.cumsum()])[starts]
    at = 0
    while at < len(targets):
        end = min(at + max(1, CELLS // len(columns)), int(np.searchsorted(work, work[at] + CELLS, "right")) - 1)
        end = min(max(end, at + 1), len(targets))
        span = slice(starts[at], starts[end])
        size, shape = sizes[span], (end - at, len(columns))
        rating = np.repeat(first[span] - size.cumsum() + size, size) + np.arange(size.sum())
        cell = np.repeat((target[span] - at) * len(columns), size) + column[rating]
        mine = np.repeat(own[span], size)
        marked = np.zeros(shape, bool)
        marked.flat[cell[mine < 0]] = True
        yield Cells(targets[at:end], columns, np.bincount(cell, minlength=marked.size).reshape(shape),
                    np.bincount(cell, value(mine, stars[rating]), minlength=marked.size).reshape(shape), marked,
                    np.maximum.reduceat(own[span], starts[at:end] - starts[at])[:, None])
        at = end


def _packed(table: DataFrame) -> DataFrame:
    """Rows of a block (block, asks, id, key, number) as Arrow tables, a few for each task: (block, packed)."""
    def shipped(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([(name, "ascending") for name in ("block", "id", "key")])
        blocks, starts = np.unique(rows["block"].to_numpy(), return_index=True)
        rows, tables = rows.select(PACKED.names).cast(PACKED).combine_chunks(), []
        for start, end in zip(starts, [*starts[1:], rows.num_rows]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, PACKED, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(rows.slice(start, end - start))
            tables.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(tables, pa.binary())], names=["block", "packed"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= PACKED_RATINGS:
                yield shipped(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            yield shipped(pa.Table.from_batches(held))

    return table.mapInArrow(pack, "block int, packed binary")


def _in_blocks(asks: DataFrame, ratings: DataFrame, part: Column, search, schema: str) -> DataFrame:
    """Both tables hold (id, key, number); ``part`` is the column of ``ratings`` that blocks are cut by."""
    n = ratings.count()
    blocks = max(1, -(-n // BLOCK_RATINGS), min(SMALL_BLOCKS, n // SMALL_RATINGS))
    ratings = _packed(ratings.select(F.pmod(F.xxhash64(part), F.lit(blocks)).cast("int").alias("block"),
                                     F.lit(False).alias("asks"), "id", "key", "number"))
    asks = _packed(asks.select(F.lit(0).alias("block"), F.lit(True).alias("asks"), "id", "key", "number"))
    copies = asks.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "packed")
    return ratings.unionByName(copies).repartitionById(blocks, "block").groupBy("block").applyInArrow(search, schema)


def pair_distances(profiles: DataFrame, matrix: DataFrame, penalty: float, k: int | None = None,
                   everyone: bool = False) -> DataFrame:
    """(user_id, neighbor_id, n_common, mse, distance) for each target and other user.

    ``profiles`` (user_id, movie_id, rating) holds the targets; one without ratings has a row
    without a movie. Pairs share a movie, or with ``everyone`` need not: these have
    n_common 0, mse 0 and an infinite distance. With ``k``, a target has at least the k
    nearest of its pairs, ties by lower id, and at most k for each block of users.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for c in _cells(batches, lambda own, stars: (own - stars) ** 2):
            n = np.maximum(c.count, 1)
            distance = np.where(c.count > 0, (c.total + penalty) / n, np.inf)
            taken = (c.columns[None, :] != c.targets[:, None]) & (everyone | (c.count > 0))
            if k is not None:
                # Distances that are not numbers come last.
                order = np.where(np.isnan(distance), np.finfo(float).max, distance)
                taken &= lowest(np.where(taken, order, np.inf), k)
            i, j = taken.nonzero()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.targets[i]), pa.array(c.columns[j]), pa.array(c.count[i, j]),
                 pa.array((c.total / n)[i, j]), pa.array(distance[i, j])],
                names=["user_id", "neighbor_id", "n_common", "mse", "distance"])

    asks, ratings = (table.select(F.col("user_id").alias("id"), F.col("movie_id").alias("key"),
                                  F.coalesce("rating", F.lit(0.0)).alias("number")) for table in (profiles, matrix))
    return _in_blocks(asks, ratings, F.col("id"), search,
                      "user_id long, neighbor_id long, n_common long, mse double, distance double")


def pair_scores(neighbors: DataFrame, matrix: DataFrame, n: int | None = None, unseen: bool = False) -> DataFrame:
    """(user_id, movie_id, support, mean_rating, score) for each target and movie that a neighbour rated.

    With ``n``, a target has at least its n best movies, ties by lower id, and at most n for
    each block of movies. With ``unseen``, movies that the target rated are left out.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for c in _cells(batches, lambda own, stars: np.where(own < 0, 0.0, stars)):
            support = np.maximum(c.count, 1)
            score = (c.total * c.number + support * support) / (support * c.number)
            taken = (c.count > 0) & ~c.marked
            if n is not None:
                order = np.where(np.isnan(score), -np.finfo(float).max, -score)
                taken &= lowest(np.where(taken, order, np.inf), n)
            i, j = taken.nonzero()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.targets[i]), pa.array(c.columns[j]), pa.array(c.count[i, j].astype(np.int32)),
                 pa.array((c.total / support)[i, j]), pa.array(score[i, j])],
                names=["user_id", "movie_id", "support", "mean_rating", "score"])

    asks = neighbors.select(F.col("user_id").alias("id"), F.col("neighbor_id").alias("key"),
                            F.col("n_neighbors").cast("double").alias("number"))
    if unseen:
        # A target's own ratings carry a negative number, which marks their movies.
        asks = asks.unionByName(asks.select("id", F.col("id").alias("key"), F.lit(-1.0).alias("number")).distinct())
    ratings = matrix.select(F.col("movie_id").alias("id"), F.col("user_id").alias("key"), F.col("rating").alias("number"))
    return _in_blocks(asks, ratings, F.col("id"), search,
                      "user_id long, movie_id long, support int, mean_rating double, score double")
