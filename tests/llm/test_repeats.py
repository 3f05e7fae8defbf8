"""Removal of repeated passages against counting every passage. Texts are random or made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelrank.llm import jobs, repeats


def plain(texts: dict, passage: int) -> dict:
    """Removed stretches and kept bytes of each text."""
    bodies = {key: (text or "").encode() for key, text in texts.items()}
    seen = Counter(hash(b[i:i + passage]) for b in bodies.values() for i in range(len(b) - passage + 1))
    found = {}
    for key, body in bodies.items():
        gone = bytearray(len(body))
        for i in range(len(body) - passage + 1):
            if seen[hash(body[i:i + passage])] > 1:
                gone[i:i + passage] = b"\1" * passage
        edges = [i for i in range(len(body) + 1) if (i and gone[i - 1]) != (i < len(body) and gone[i])]
        found[key] = list(zip(edges[::2], edges[1::2])), bytes(b for b, out in zip(body, gone) if not out)
    return found


def check(spark, texts: dict, passage: int):
    docs = spark.createDataFrame([(k, t, b"clash") for k, t in texts.items()], "doc_id long, text string, body binary")
    rows = repeats.without_repeats(docs.repartition(5), passage=passage).collect()
    expected = plain(texts, passage)
    assert len(rows) == len(texts)
    for r in rows:
        assert ([tuple(s) for s in r.removed], bytes(r.kept)) == expected[r.doc_id]
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())


@pytest.mark.parametrize("hot_bytes", [repeats.HOT_BYTES, 60])
def test_removed_bytes_equal_plain_counting(spark, monkeypatch, hot_bytes):
    monkeypatch.setattr(repeats, "HOT_BYTES", hot_bytes)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    monkeypatch.setattr(repeats, "BLOCK", 700)
    rng = random.Random(7)
    phrases = ["".join(rng.choice("abÄ\0") for _ in range(rng.randint(5, 60))) for _ in range(12)]
    texts = {i: "".join(rng.choice([*phrases, str(rng.random())]) for _ in range(rng.randint(0, 12))) for i in range(150)}
    texts |= {200: None, 201: "", 202: "a" * 3000, 203: "b" * 21, 204: "xyz" * 9, 205: texts[3], 206: texts[3], 207: "k" * 19}
    check(spark, texts, 20)


def test_documents_equal_plain_counting(spark, sf0001):
    rows = pq.read_table(os.path.join(sf0001, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    check(spark, {r["doc_id"]: r["text"] for r in rows}, repeats.PASSAGE)
    assert jobs.remove_repeats(spark, sf0001).count() == len(rows)


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "ab" * 200), (1, "ab" * 40)], "doc_id long, text string")
    assert {r.doc_id: (r.removed, len(r.kept)) for r in repeats.without_repeats(docs).collect()} == {None: ([], 400), 1: ([], 80)}
    assert repeats.without_repeats(docs.limit(0)).collect() == []
