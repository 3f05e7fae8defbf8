"""The hash tree against a plain one built from lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from reelrank.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of leaves, and each leaf's siblings (before, after) on every level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, joined = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for i in range(len(run)):
                for leaf in under[at + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            parents.append(sha("".join(run)))
            joined.append([leaf for part in under[at:at + 3] for leaf in part])
        nodes, under = parents, joined
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 7])
def test_tree_equals_a_plain_one(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    sizes = {None: 4, "": 1, "a": 100, "b": 9, "c": 10, "ß": 27, "z": 28, "Z": 2, "y": 3}
    leaves = {g: [(7 * i, sha(f"{g} {i}")) for i in range(n)] for g, n in sizes.items()}
    hashes = [h for _, h in leaves["b"]]
    leaves["b"] = [*((None, h) for h in sorted(hashes[:2])), *((5, h) for h in sorted(hashes[2:]))]
    rows = [(key, g, h, "clash") for g, part in leaves.items() for key, h in part]
    table = spark.createDataFrame(rows, "id long, source string, leaf string, path string").repartition(5)
    found = manifest.build(table, "source", "id")
    found = {r.leaf: r for r in found.select("*", manifest.proof(F.col("path")).alias("proof"),
                                             manifest.root_from(F.col("path"), F.col("leaf")).alias("again"),
                                             manifest.root_from(F.col("path"), F.sha2("leaf", 256)).alias("other")).collect()}
    assert len(found) == len(rows)
    order = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([h for _, h in leaves[g]]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    for g, rest in zip(order, above):
        for (_, leaf), path in zip(leaves[g], trees[g][1]):
            r = found[leaf]
            assert (r.subroot, r.root, r.again) == (trees[g][0], root, root)
            assert [tuple(level) for level in r.path] == path + rest
            assert r.proof == "".join(a + b for a, b in path + rest)
            assert r.other != root


def test_single_row_is_the_root_and_no_rows_have_none(spark):
    one = spark.createDataFrame([(1, None, "ab")], "id long, source string, leaf string")
    assert [(r.subroot, r.root, r.path) for r in manifest.build(one, "source", "id").collect()] == [("ab", "ab", [])]
    assert manifest.build(one.limit(0), "source", "id").collect() == []


def test_leaf_tells_null_from_text_and_counts_bytes(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string")
    assert row.select(manifest.leaf([F.col(c) for c in "abc"])).first()[0] == sha("2:12-2:é")
