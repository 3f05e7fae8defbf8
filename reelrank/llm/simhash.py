"""Near-copy detection by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the text's word shingles. Texts are linked when their fingerprints
differ in at most ``max_bits`` bits, and documents joined by links form a group.

Search for linked fingerprints:

1. Equal fingerprints are merged first, so exact copies cost nothing further.
2. A vantage-point tree cuts the fingerprints into shards: each node holds a
   fingerprint and a radius, and splits by the Hamming distance to it. A sample of
   at most SAMPLE_MAX fingerprints shapes the tree; every fingerprint is indexed.
3. By the triangle inequality a partner can lie across a boundary only if both are
   within ``max_bits`` of it. Such fingerprints also visit the other side, so no
   pair is lost.
4. Each shard goes on splitting in the same way and compares the small sets that
   are left. It returns only enough links to connect what it found, never all
   pairs of a group.

Null texts count as empty; a text without words has fingerprint 0 and is linked
like any other. Repeated rows share a group. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.batches import map_texts
from reelrank.llm.components import components
from reelrank.llm.stored import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SHARD_ROWS = 20_000
SAMPLE_PER_SHARD = 200
SAMPLE_MAX = 200_000
BLOCK = 256


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of a text, A-Z lower-cased, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 60_000):
        bits = np.unpackbits(hashes[at:at + 60_000].view(np.uint8), bitorder="little")
        total += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and the 64-bit ``fingerprint`` (as a signed long) of every row."""
    out = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                        T.StructField("fingerprint", T.LongType())])

    def start():
        def run(slices):
            for keys, texts in slices:
                found = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64)
                yield {id_col: keys, "fingerprint": found.view(np.int64)}
        return run

    return map_texts(docs, id_col, text_col, out, start)


def _distance(values: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ point)


def choose_split(values: np.ndarray, rng) -> tuple[np.uint64, int] | None:
    """A vantage point among ``values`` and the radius that halves them best."""
    best = None
    for point in rng.choice(values, 4):
        counts = np.bincount(_distance(values, point), minlength=65)
        inside = np.cumsum(counts)
        radius = int(np.argmin(np.abs(2 * inside - len(values))))
        # Cost: the larger side, and what has to visit both sides.
        cost = max(inside[radius], len(values) - inside[radius]) + counts[max(0, radius - 1):radius + 3].sum() / 2
        if inside[radius] < len(values) and (best is None or cost < best[0]):
            best = cost, point, radius
    return best and (best[1], best[2])


def sides(values: np.ndarray, home: np.ndarray, point: np.uint64, radius: int,
          reach: int) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Rows of each side of a split, and which of them live there rather than visit.

    Two residents on different sides meet once: the inner one visits the outer side.
    """
    far = _distance(values, point).astype(np.int16)
    inner = np.flatnonzero(np.where(home, far, far - reach) <= radius)
    outer = np.flatnonzero(far + reach > radius)
    return (inner, home[inner]), (outer, home[outer] & (far[outer] > radius))


def fit_tree(sample: np.ndarray, leaf: int) -> list[tuple]:
    """Nodes (vantage point, radius, inner, outer); a negative child -1-i is shard i."""
    rng, nodes, shards = np.random.default_rng(SEED), [], 0
    waiting = [(sample, None, 0)]
    while waiting:
        values, parent, side = waiting.pop()
        found = choose_split(values, rng) if len(values) > leaf else None
        if found is None:
            child, shards = -1 - shards, shards + 1
        else:
            child, inside = len(nodes), _distance(values, found[0]) <= found[1]
            nodes.append([*found, None, None])
            waiting += [(values[inside], child, 2), (values[~inside], child, 3)]
        if parent is not None:
            nodes[parent][side] = child
    return nodes


def route(values: np.ndarray, nodes: list, reach: int):
    """Yield (shard, rows, residents) for every shard that any of ``values`` lives in or visits."""
    waiting = [(0 if nodes else -1, np.arange(len(values)), np.ones(len(values), bool))]
    while waiting:
        node, rows, home = waiting.pop()
        if not len(rows):
            continue
        if node < 0:
            yield -1 - node, rows, home
            continue
        point, radius, inner, outer = nodes[node]
        for child, (part, lives) in zip((inner, outer), sides(values[rows], home, point, radius, reach)):
            waiting.append((child, rows[part], lives))


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes over the links a-b."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def links_in(values: np.ndarray, home: np.ndarray, reach: int):
    """Yield arrays (a, b) of links that connect every resident with all it is linked to."""
    rng = np.random.default_rng(SEED)
    waiting = [(values, home)]
    while waiting:
        values, home = waiting.pop()
        own = values[home]
        if not len(own):
            continue
        split = choose_split(own, rng) if len(own) > BLOCK else None
        if split:
            parts = sides(values, home, *split, reach)
            if max(lives.sum() for _, lives in parts) < 0.95 * len(own):
                waiting += [(values[rows], lives) for rows, lives in parts]
                continue
        order = np.argsort(~home, kind="stable")
        values = values[order]
        for at in range(0, len(own), BLOCK):
            block, rest = own[at:at + BLOCK], values[at:]
            for first in range(0, len(rest), 65_536):
                other = rest[first:first + 65_536]
                a, b = np.nonzero(np.bitwise_count(block[:, None] ^ other[None, :]) <= reach)
                if len(a) > len(block) or first:
                    both = np.concatenate([block, other])
                    low = _forest(len(both), a, b + len(block))
                    moved = np.flatnonzero(both != both[low])
                    if len(moved):
                        yield both[moved], both[low[moved]]


def linked_pairs(prints: DataFrame, reach: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct fingerprints within ``reach`` bits of each other.

    ``prints`` holds one row per distinct value of the long column ``fingerprint``.
    """
    n = prints.count()
    shards = max(1, -(-n // shard_rows))
    size = min(SAMPLE_MAX, SAMPLE_PER_SHARD * shards)
    nodes = []
    if shards > 1:
        share = min(1.0, 1.2 * size / n)
        picked = prints.where(F.abs(F.xxhash64("fingerprint") % 1_000_000) < int(share * 1_000_000) + 1)
        sample = np.array([r[0] for r in picked.limit(size).collect()], np.int64).view(np.uint64)
        nodes = fit_tree(sample, max(2, len(sample) // shards))

    def deal(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for shard, rows, home in route(values.view(np.uint64), nodes, reach):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard, np.int32)), pa.array(values[rows]), pa.array(home)],
                    names=["shard", "fingerprint", "home"])

    def search(table: pa.Table) -> pa.Table:
        values = table["fingerprint"].to_numpy().view(np.uint64)
        found = list(links_in(values, table["home"].to_numpy(), reach))
        a, b = (np.concatenate([x[i] for x in found]).view(np.int64) if found else np.zeros(0, np.int64)
                for i in (0, 1))
        return pa.table({"a": a, "b": b})

    dealt = prints.select("fingerprint").mapInArrow(deal, "shard int, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` (the group's smallest id) of every row."""
    prints = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct")
    reached = components(linked_pairs(distinct, max_bits))
    tops = distinct.join(reached.select(F.col("a").alias("fingerprint"), F.col("b").alias("top")),
                         "fingerprint", "left")
    tops = stored(tops.select("fingerprint", "first", F.coalesce("top", "fingerprint").alias("top")), "tops")
    lowest = stored(tops.groupBy("top").agg(F.min("first").alias("component_id")), "lowest")
    groups = stored(tops.join(lowest, "top").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")
