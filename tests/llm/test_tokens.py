"""Packing and byte-level BPE: exact round trips, and equality with the public tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import bpe, packing

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
ODD = ["", "a", "  two  spaces\n\n\ttab ", "don't É́ 漢字 ９½ ... it 's", "\x1c\x85\xa0 x​", "Ⅷ İstanbul ΣΑΣ ς", "<|endoftext|> x"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["the", "Und", "zwölf,", "x1", "naïve."]) for _ in range(rng.choice([3, 80, 900]))))
            for i in range(150)]
    rows += [(1000 + i, text) for i, text in enumerate(ODD)] + [(2000, None), (2001, "word " * 30_000), (3, "again")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))


def test_windows_hold_every_token_once_without_gaps(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    rows = packing.pack(docs.where("doc_id <> 3"), WORDS, window=512, group_windows=32).toPandas()
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id <> 3").collect()}
    for doc_id, parts in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(parts.ids), "<u4").tolist()
        assert ids == tokenizer.encode(texts.pop(doc_id), add_special_tokens=False).ids + [2]
        assert parts.start.tolist() == [0, *parts.length.cumsum().tolist()[:-1]]
        assert (parts.doc_tokens == len(ids)).all()
    assert not texts
    for _, parts in rows.sort_values("position").groupby("sequence_id"):
        assert parts.position.tolist() == [0, *parts.length.cumsum().tolist()[:-1]]
        assert parts.length.sum() <= 512


def test_windows_are_nearly_full():
    rng = np.random.default_rng(1)
    sizes = np.concatenate([rng.integers(50, 3000, 200), np.full(500, 32)])
    window = packing.fill_windows(sizes, 4096)
    totals = np.bincount(window, weights=sizes)
    assert totals.max() <= 4096
    assert len(totals) == -(-sizes.sum() // 4096)
    assert totals.max() - totals.min() <= 64


@pytest.mark.parametrize("low,high", [(50, 3000), (1500, 1501), (2100, 2101), (5, 400), (1, 9000)])
def test_groups_fill_their_windows_with_few_short_pieces(low, high):
    sizes = np.minimum(np.random.default_rng(2).integers(low, high, 400), 4096)
    parts = packing.cut_to_fit(sizes, 4096)
    totals = np.bincount([p[3] for p in parts], weights=[p[2] for p in parts])
    assert len(totals) == -(-sizes.sum() // 4096) and totals.max() <= 4096
    assert sum(p[2] for p in parts if p[2] <= 32 < sizes[p[0]]) < 0.01 * sizes.sum()
    at = np.zeros(len(sizes), int)
    for item, start, size, _ in sorted(parts):
        assert start == at[item]
        at[item] += size
    assert (at == sizes).all()


def test_window_count_rises_when_items_do_not_fit():
    window = packing.fill_windows(np.array([6, 6, 6, 2]), 10)
    assert np.bincount(window, weights=[6, 6, 6, 2]).max() <= 10


def test_ids_equal_those_of_the_library_and_decode_to_the_text(docs):
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("x", pat_str=pattern, mergeable_ranks=bpe.Vocabulary(RANKS).ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(r.text or "")
    assert len(rows) == docs.count()
    for r in rows:
        assert r.decoded.decode() in texts[r.doc_id]
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.decoded.decode())


def test_remembered_words_and_pairs_are_bounded(monkeypatch):
    monkeypatch.setattr(bpe, "WORD_MEMORY", 50)
    monkeypatch.setattr(bpe, "PAIR_MEMORY", 50)
    words, packed = bpe.WordIds(bpe.Vocabulary(RANKS), bpe.SPLIT), packing.WordIds(WORDS)
    plain = [words.encode("and " + "long" * 40), words.encode("word 7 9")]
    for i in range(300):
        words.encode(f"word {i} {'long' * 40}{i}")
        packed.encode(f"{'long' * 40}{i}")
    assert len(words) < 60 and len(words.vocabulary.apart) < 1000 and not packed
    assert [words.encode("and " + "long" * 40), words.encode("word 7 9")] == plain


def test_decoding_replaces_an_old_column(spark):
    docs = spark.createDataFrame([(1, "so it is")], "doc_id long, text string")
    coded = bpe.encode(docs, RANKS).withColumn("decoded", F.lit("clash"))
    assert bytes(bpe.decode(coded, RANKS).first().decoded) == b"so it is"


def test_edits_and_appends_give_the_prefixes_of_the_new_text():
    vocabulary, rng = bpe.Vocabulary(RANKS), random.Random(2)
    for _ in range(200):
        text = "".join(rng.choice(["the", "tion", "Ä", "  ", "12", "er"]) for _ in range(rng.randint(0, 80))).encode()
        start = rng.randint(0, len(text))
        stop, new = min(len(text), start + rng.randint(0, 4)), rng.choice([b"", b"q", b"the"])
        edited = bpe.Prefixes(vocabulary, text)
        edited.replace(start, stop, new)
        edited.append(b"ing")
        whole = bpe.Prefixes(vocabulary, text[:start] + new + text[stop:] + b"ing")
        assert (edited.text, edited.last, edited.size) == (whole.text, whole.last, whole.size)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, WORDS).collect() == []
    assert bpe.encode(none, RANKS).collect() == []
