"""Order MinHash fingerprints on texts made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelrank.llm import order_minhash


def test_near_copies_without_spaces_are_alike(spark):
    rng = random.Random(3)
    text, other = ("".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(300)) for _ in range(2))
    rows = spark.createDataFrame([(text, text[:150] + "X" + text[151:], other)], "a string, b string, c string")
    a, b, c = (order_minhash.fingerprint(F.col(x)) for x in "abc")
    near, far, same = rows.select(order_minhash.likeness(a, b), order_minhash.likeness(a, c), order_minhash.likeness(a, a)).first()
    assert near > 0.8 and far < 0.1 and same == 1


def test_next_text_and_even_ranges_with_a_far_off_id(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "ROWS_IN_RANGE", 5)
    monkeypatch.setattr(order_minhash, "QUANTILES", 40)
    ids = [*range(-3, 997), 2 ** 62]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    part, piece = order_minhash.id_range(docs, "doc_id")
    assert docs.groupBy(part, piece).count().agg(F.max("count")).first()[0] <= 30
    got = {r.doc_id: r.next_text for r in order_minhash.with_next(docs, "doc_id", "text").collect()}
    assert got == {i: f"text {ids[at - 1]}" for at, i in enumerate(ids)}
    assert order_minhash.with_next(docs.limit(0), "doc_id", "text").count() == 0
    alone = order_minhash.with_next(docs.where("doc_id = 5"), "doc_id", "text").collect()
    assert [(r.doc_id, r.next_text) for r in alone] == [(5, "text 5")]
