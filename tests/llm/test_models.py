"""Language model, vector search and fingerprints against plain versions of what they compute."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import kneser_ney as kn
from reelrank.llm import order_minhash, pivot_search


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    words = ["alpha", "beta", "gamma", "delta"]
    texts = [" ".join(words[(i + j) % 4] for j in range(rng.randint(1, 30))) for i in range(200)] + [None, "", "Alpha\x00 É"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    return docs, kn.fit(docs), kn.write_words(kn.count_words(docs))


def test_probabilities_of_all_next_words_sum_to_one(model):
    words = kn.word_keys([b"alpha", b"beta", b"gamma", b"delta", b"alpha\0", "é".encode(), kn.END, b"never seen"])
    words[5] = kn.word_keys(kn.words_of("É"))[0]
    for context in ([kn.START, kn.START], [b"alpha", b"beta"], [b"beta", b"alpha"], [b"zzz", b"alpha"], [b"zzz", b"zzz"]):
        before = [np.full(len(words), key) for key in kn.word_keys(context)]
        assert math.isclose(kn.probabilities([*before, words], model[1]).sum(), 1, abs_tol=1e-5)


def test_context_reaches_across_long_words(spark):
    texts = ["strawberries considered delicious", "thunderstorms considered dangerous"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(0, texts[0]), (1, "strawberries considered dangerous")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in kn.score(asked, kn.fit(docs), kn.write_words(kn.count_words(docs))).collect()}
    assert scores[0] > scores[1] + 1


def test_model_of_no_text(spark):
    docs = spark.createDataFrame([(0, "any words")], "doc_id long, text string")
    none = docs.limit(0)
    row = kn.score(docs, kn.fit(none), kn.write_words(kn.count_words(none))).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)


def test_scores_counts_and_order(model):
    docs, files, words = model
    more = docs.sparkSession.createDataFrame([(900, "alpha beta gamma delta"), (901, "ahpla ateb ammag atled")], "doc_id long, text string")
    rows = {r.doc_id: r for r in kn.score(docs.select("doc_id", "text").unionByName(more), files, words).collect()}
    assert rows[900].score > rows[901].score + 5
    assert (rows[900].n_tokens, rows[900].n_known, rows[901].n_known) == (5, 5, 1)
    assert (rows[200].n_tokens, rows[201].n_tokens) == (1, 1)
    ends = docs.count()
    assert math.isclose(rows[200].known_logs, math.log10(ends + 0.1))


def test_best_partners_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 8)) * rng.uniform(0.2, 2, (3000, 1))
    vectors[10:40] = vectors[10]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [1.0, None] + [0.0] * 6), (5002, [float("nan")] * 8), (5003, [])]
    got = pivot_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0, k=5)
    whole = np.floor(vectors * 256).astype(np.int64)
    expected = []
    for q in range(0, 3000, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(3000) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == expected


def test_one_vector_of_another_length_costs_no_other(spark):
    vectors = [(i, [float(i % 7), 1.0]) for i in range(100)] + [(100, [1.0, 1.0, 1.0]), (101, [9.0])]
    got = pivot_search.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0, k=5)
    whole = np.array([[256 * x for x in (v + [0, 0])[:3]] for _, v in vectors]).astype(np.int64)
    expected = [(q, rank, i, -s) for q in (0, 50, 100) for rank, (s, i) in enumerate(
        sorted((-int(whole[q] @ whole[i]), i) for i in range(102) if i != q)[:5], 1)]
    assert sorted(map(tuple, got.collect())) == expected


def test_search_in_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in pivot_search.top_k(vectors, F.col("id") == 0).collect()] == [(0, 1, 1, 131072)]
    assert pivot_search.top_k(vectors.limit(0), F.col("id") == 0).collect() == []


def alike(a: str, b: str) -> float:
    size = order_minhash.DIGITS
    return np.mean([a[i:i + size] == b[i:i + size] for i in range(0, len(a), size)])


def test_fingerprints_follow_edits_and_order(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [words, words[:390], words[200:] + words[:200], words[::-1], ["a"] * 50, ["a"] * 40, [], ["one"]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(8, None)], "doc_id long, text string")
    found = {r.doc_id: r.f for r in docs.select("doc_id", order_minhash.fingerprint(F.col("text")).alias("f")).collect()}
    assert {len(f) for f in found.values()} == {order_minhash.SKETCHES * order_minhash.DIGITS}
    assert alike(found[0], found[1]) > 0.85 > alike(found[0], found[2]) > 0.2 > alike(found[0], found[3])
    assert found[4] != found[5] and found[6] == found[8] != found[7]


def test_next_text_is_that_of_the_next_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "ROWS_IN_RANGE", 7)
    ids = sorted(random.Random(6).sample(range(10_000), 120)) + [50_000, 50_001]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in order_minhash.with_next(docs, "doc_id", "text").collect()}
    assert got == {i: f"text {ids[at - 1]}" for at, i in enumerate(ids)}
