"""A hash tree over a dataset, with a proof for every row.

Every row is a leaf. The leaves of a group (such as a source) are ordered by key, and every
three neighbours are hashed into a parent, level by level, up to the group's root. The
groups' roots, ordered by group, are joined in the same way. The rest of a parent's children
on each level are a row's proof: with it, the root follows from the row alone, so a changed
row shows without reading any other.

All leaf rows stay in place while the tree grows. On each level the first leaf of a node
holds its hash, so a node's siblings are found at fixed offsets before and after it (lag and
lead); its place among its siblings says which of them count. Rows are cut into blocks of
BLOCK leaves, which are whole subtrees: a group of any size is spread over many tasks, and
one sort serves all levels of a block. The blocks' roots are the leaves of the next round.

Keys may repeat or be null; such rows are ordered by their leaves. A null group is a group of
its own and comes first. An empty table has no rows and no root.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.stored import stored
from reelrank.operators.sizing import broadcast_if_small

LEVELS = 7
BLOCK = 3 ** LEVELS


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(columns: list[Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def proof(path: Column) -> Column:
    """All siblings of a path, from the leaf to the root and from left to right, as one string."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def root_from(path: Column, leaf_hash: Column) -> Column:
    """The root that a leaf leads to with the siblings of a path."""
    return F.aggregate(path, leaf_hash, lambda node, level: digest(level["before"], node, level["after"]))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``group_no``, ``at`` (place in the group, from 0) and ``n`` (rows of the group).

    ``order`` starts with the group. Rows are put in order by ranges, and only the number of
    rows of each group in each range is added up, so a large group is no bottleneck.
    """
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "ordered")
    part, group = F.shiftright("row", 33), order[0]
    runs = rows.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("row").alias("low"), F.count("*").alias("size"))
    whole = Window.partitionBy("_group")
    before = F.sum("size").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = stored(runs.select("_group", "_part", (F.coalesce(before, F.lit(0)) - F.col("low")).alias("shift"),
                              F.min("low").over(whole).alias("group_no"), F.sum("size").over(whole).alias("n")), "runs")
    same = (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group"))
    return (rows.join(broadcast_if_small(runs, runs.count()), same)
            .withColumn("at", F.col("row") + F.col("shift")).drop("_group", "_part", "shift", "row"))


def grown(nodes: DataFrame, most: int) -> DataFrame:
    """Add each node's ``path`` to the root of its group, and the root as ``top``.

    ``nodes`` holds ``group_no``, ``at``, ``n`` and ``node``; no group has more than ``most`` rows.
    """
    at, n = F.col("at"), F.col("n")
    block = Window.partitionBy("group_no", "block").orderBy("at")
    rows = nodes.withColumn("block", F.floor(at / BLOCK)).withColumn("up", F.col("node"))
    levels = min(LEVELS, math.ceil(math.log(max(most, 1), 3)) + 1)
    for level in range(levels):
        step = 3 ** level
        place, count = F.floor(at / step), F.ceil(n / step)
        slot = place % 3
        # Children of the parent: three, or what is left at the end of the level.
        run = F.least(F.lit(3), count - place + slot)
        near = [F.lag("up", 2 * step).over(block), F.lag("up", step).over(block),
                F.lead("up", step).over(block), F.lead("up", 2 * step).over(block)]
        rows = rows.select("*", *(c.alias(f"near_{i}") for i, c in enumerate(near)))
        counts = [slot == 2, slot >= 1, slot + 1 < run, slot + 2 < run]
        kept = [F.when(c, F.col(f"near_{i}")).otherwise("") for i, c in enumerate(counts)]
        grows = count > 1
        beside = F.struct(F.concat(*kept[:2]).alias("before"), F.concat(*kept[2:]).alias("after"))
        parent = F.when(~grows, F.col("up")).when(at % (3 * step) == 0, digest(F.col("up"), *kept[2:]))
        rows = rows.select(*(c for c in rows.columns if c != "up" and not c.startswith("near_")),
                           F.when(grows & (at % step == 0), beside).alias(f"level_{level}"), parent.alias("up"))
    # The first leaf of a node tells the node's other leaves what it knows.
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    names = [f"level_{level}" for level in range(levels)]
    known = rows.select(*nodes.columns, "block", *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in names),
                        F.first("up").over(so_far).alias("top"))
    path = F.filter(F.array(*names), lambda level: level.isNotNull())
    known = known.select(*nodes.columns, "block", path.alias("path"), "top")
    if most <= BLOCK:
        return known.drop("block")
    tops = rows.where(at % BLOCK == 0).select("group_no", F.col("block").alias("at"), F.ceil(n / BLOCK).alias("n"), F.col("up").alias("node"))
    above = grown(stored(tops, "blocks"), -(-most // BLOCK)).select("group_no", F.col("at").alias("block"), F.col("path").alias("rest"), F.col("top").alias("end"))
    return known.join(above, ["group_no", "block"]).select(*nodes.columns, F.concat("path", "rest").alias("path"), F.col("end").alias("top"))


def build(leaves: DataFrame, group_col: str, key_col: str, leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot`` (the root of the row's group), ``root`` and ``path`` to every row.

    Other columns are kept, but for any with these names. Leaves are hexadecimal strings.
    """
    given = F.struct(*(c for c in leaves.columns if c not in ("subroot", "root", "path")))
    rows = leaves.select(F.col(group_col).alias("group"), F.col(key_col).alias("key"), F.col(leaf_col).alias("node"), given.alias("given"))
    rows = numbered(rows, ["group", "key", "node"])
    groups = rows.where("at = 0").select("group_no", "group", "n")
    most = groups.agg(F.max("n")).first()[0] or 0
    rows = stored(grown(rows, most), "grown")
    tops = rows.where("at = 0").select(F.lit(0).alias("all"), "group", F.col("group_no").alias("of"), F.col("top").alias("node"))
    tops = numbered(tops, ["all", "group"])
    n = tops.count()
    tops = stored(grown(tops, n), "subroots").select("of", F.col("path").alias("rest"), F.col("top").alias("root"))
    return (rows.join(broadcast_if_small(tops, n, 100_000), F.col("group_no") == F.col("of"))
            .select("given.*", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path")))
