"""Near copies against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from reelrank.llm import simhash


def brute_components(prints: dict[int, int], reach: int) -> dict[int, int]:
    top = {i: i for i in prints}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= reach:
                a, b = sorted((find(i), find(j)))
                top[b] = a
    return {i: find(i) for i in ids}


def test_fingerprint_bits_follow_the_majority_of_shingle_hashes():
    import xxhash

    words = "A b\tc\x0bD e b c d".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint("A b\tc\x0bD e b c d") == expected
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One") == xxhash.xxh64_intdigest("one", seed=42)


def test_links_over_shards_equal_brute_force(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(900)]
    for centre in values[:60]:
        for _ in range(rng.randint(1, 30)):
            near = centre
            for _ in range(rng.randint(1, 3)):
                near ^= 1 << rng.randrange(64)
            values.append(near)
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = simhash.components(simhash.linked_pairs(prints, 2, shard_rows=150)).collect()
    expected = brute_components(dict(enumerate(values)), 2)
    top = {r.a: r.b for r in got}
    groups, wanted = {}, {}
    for i, v in enumerate(signed):
        groups.setdefault(top.get(v, v), set()).add(i)
        wanted.setdefault(expected[i], set()).add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_documents_share_the_lowest_id_of_their_group(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long), (3, long + " tail"), (9, None), (4, ""), (8, "other words here now"), (8, "other words here now"),
            (7, "OTHER  words\nhere NOW")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_copies(docs).collect())
    assert got == [(3, 3), (4, 4), (5, 3), (7, 7), (8, 7), (8, 7), (9, 4)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_copies(docs).collect() == []
