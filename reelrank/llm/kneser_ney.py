"""Interpolated modified Kneser-Ney language model over words.

A text is read as its white-space separated words (A-Z lower-cased) and one end mark.
The model predicts each of these tokens from the ORDER - 1 tokens before it.

Spark counts the runs of ORDER tokens. Lower orders count in how many different contexts
a run was seen (Kneser-Ney), and three discounts per order come from the counts of counts
(modified). Runs and contexts are only grouped and summed, never joined: the orders are
interpolated when a text is scored, from the runs' discounted counts and the contexts' sums.

The finished model is a set of files in the shared folder, each a sorted array of keys
and an array of values for a range of keys. A key is a 64-bit hash of a run. Workers map
these files into memory and look runs up by binary search, so a worker holds only the
pages it touches. The same kind of file holds the word counts.

Words never seen in training share one place in the vocabulary. Null texts count as empty:
they hold the end mark alone. Repeated rows count as often as they occur. A model fitted on
no text knows only that one place, and gives it probability 1.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.batches import map_texts
from reelrank.llm.stored import stored
from reelrank.session import new_run_dir

ORDER = 3
# Tokens before a text's first word and after its last; no word holds white space.
START, END = b" ", b"\n"
# Distinct items a task counts before it hands its sums on.
HELD = 1_500_000
# How far a run's key is turned for each further word; odd, so that no two places are alike.
TURN = 21


def words_of(text: str) -> list[bytes]:
    """White-space separated words with A-Z in lower case."""
    return text.encode().lower().split()


def word_keys(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(w) for w in words], np.uint64).view(np.int64)


def runs(texts: list[list[bytes]], order: int = ORDER) -> list[np.ndarray]:
    """Keys of the ``order`` words that end at each token of the texts, one array for each place."""
    pad = [START] * (order - 1)
    codes, distinct = pd.factorize(np.array([token for words in texts for token in (*pad, *words, END)], object))
    keys = word_keys(distinct.tolist())[codes]
    ends = np.flatnonzero(keys != word_keys([START])[0])
    return [keys[ends - back] for back in range(order - 1, -1, -1)]


def run_key(words: list[np.ndarray]) -> np.ndarray:
    """One key for each run, given the keys of its words."""
    key = words[0].view(np.uint64)
    for word in words[1:]:
        key = (key << np.uint64(TURN) | key >> np.uint64(64 - TURN)) ^ word.view(np.uint64)
    return key.view(np.int64)


def run_key_column(words: list[str]) -> Column:
    """``run_key`` as a column expression."""
    key = F.col(words[0])
    for word in words[1:]:
        key = F.shiftleft(key, TURN).bitwiseOR(F.shiftrightunsigned(key, 64 - TURN)).bitwiseXOR(F.col(word))
    return key


# --- Files of sorted keys ----------------------------------------------------------------

def write_sorted(table: DataFrame, key: str, values: list[str], name: str) -> list[tuple[str, int, int]]:
    """Write ``key`` and float32 ``values`` as sorted arrays; return (file, smallest key, rows).

    A task that is run again writes a new file, and only the files of finished tasks are
    returned. What reaches the driver is one row per file.
    """
    folder = new_run_dir(table.sparkSession, name)

    def write(batches):
        parts = [(b.column(0).to_numpy(), *(c.to_numpy(zero_copy_only=False) for c in b.columns[1:])) for b in batches]
        if sum(len(p[0]) for p in parts):
            keys, *rest = (np.concatenate(column) for column in zip(*parts))
            store, path = open_store(folder)
            file = f"{path}/{uuid.uuid4().hex}.bin"
            store.create_dir(path, recursive=True)
            with store.open_output_stream(file) as out:
                out.write(keys.astype("<i8").tobytes())
                for column in rest:
                    out.write(column.astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([file.rsplit("/", 1)[1]]), pa.array([int(keys[0])]),
                                              pa.array([len(keys)])], names=["file", "low", "n"])

    ranged = table.select(F.col(key).cast("long"), *(F.col(v).cast("float") for v in values))
    ranged = ranged.repartitionByRange(key).sortWithinPartitions(key)
    done = stored(ranged.mapInArrow(write, "file string, low long, n long"), f"{name}_files")
    return [(f"{folder}/{r.file}", r.low, r.n) for r in done.orderBy("low").collect()]


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@functools.cache
def mapped(file: str, n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of one file, mapped into memory.

    A file in a remote store is copied to the worker's disk first; the copy has no name
    any more once it is mapped, so it goes away with the worker.
    """
    store, path = open_store(file)
    if not isinstance(store, fs.LocalFileSystem):
        handle, copy = tempfile.mkstemp()
        with store.open_input_stream(path) as source, os.fdopen(handle, "wb") as out:
            while part := source.read(1 << 24):
                out.write(part)
        found = np.memmap(copy, np.uint8, "r")
        os.unlink(copy)
    else:
        found = np.memmap(path, np.uint8, "r")
    return found[:8 * n].view("<i8"), found[8 * n:].view("<f4").reshape(width, n)


class SortedFiles:
    """Looks up many keys at once in files of sorted keys."""

    def __init__(self, files: list[tuple[str, int, int]], width: int):
        self.files, self.width = files, width
        self.lows = np.array([low for _, low, _ in files], np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each of the ascending ``keys`` is there, and its values."""
        there, values = np.zeros(len(keys), bool), np.zeros((self.width, len(keys)), np.float32)
        cuts = np.append(np.searchsorted(keys, self.lows), len(keys))
        for i, (file, _, n) in enumerate(self.files):
            part = slice(cuts[i], cuts[i + 1])
            if part.start < part.stop:
                known, held = mapped(file, n, self.width)
                at = np.minimum(np.searchsorted(known, keys[part]), n - 1)
                there[part] = known[at] == keys[part]
                values[:, part] = np.where(there[part], held[:, at], 0)
        return there, values


# --- Counting ------------------------------------------------------------------------------

def _counted(docs: DataFrame, text_col: str, items) -> DataFrame:
    """Sum of counts per key, over what ``items(texts)`` yields as (keys, counts)."""
    out = T.StructType([T.StructField("key", T.LongType()), T.StructField("n", T.LongType())])

    def start():
        def run(slices):
            held, waiting = [], 0
            for _, texts in slices:
                held.append(items(texts))
                waiting += len(held[-1][0])
                if waiting > HELD:
                    held = [merged(held)]
                    waiting = len(held[0][0])
                    if waiting > HELD // 2:
                        yield dict(zip(("key", "n"), held.pop()))
                        waiting = 0
            if held:
                yield dict(zip(("key", "n"), merged(held)))
        return run

    parts = map_texts(docs.select(F.lit(0).alias("_"), text_col), "_", text_col, out, start)
    return parts.groupBy("key").agg(F.sum("n").alias("n"))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs, keyed by a 64-bit hash; the end of a text is a word, too."""
    def items(texts):
        found = Counter()
        for text in texts:
            found.update(words_of(text))
        found[END] += len(texts)
        return word_keys(list(found)), np.fromiter(found.values(), np.int64, len(found))

    return _counted(docs, text_col, items)


def places(order: int) -> list[str]:
    """Columns with the words of a run."""
    return [f"word_{i}" for i in range(order)]


def count_runs(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> DataFrame:
    """How often each run of ``order`` tokens occurs: the keys of its words, and ``n``."""
    names = places(order)
    out = T.StructType([T.StructField(name, T.LongType()) for name in (*names, "n")])

    def start():
        def run(slices):
            for _, texts in slices:
                words = runs([words_of(text) for text in texts], order)
                codes, distinct = pd.factorize(run_key(words))
                first = np.empty(len(distinct), np.int64)
                first[codes[::-1]] = np.arange(len(codes))[::-1]
                yield dict(zip(names, (word[first] for word in words))) | {"n": np.bincount(codes)}
        return run

    parts = map_texts(docs.select(F.lit(0).alias("_"), text_col), "_", text_col, out, start)
    return parts.groupBy(*names).agg(F.sum("n").alias("n"))


def write_words(counts: DataFrame) -> list[tuple[str, int, int]]:
    """Word counts as files, in millions and a rest, both of which a float32 holds exactly."""
    halves = counts.select("key", F.floor(F.col("n") / 1_000_000).alias("millions"), (F.col("n") % 1_000_000).alias("rest"))
    return write_sorted(halves, "key", ["millions", "rest"], "words")


# --- Probabilities ---------------------------------------------------------------------------

def _discount(n: Column, by: list[float]) -> Column:
    return F.when(n == 1, by[0]).when(n == 2, by[1]).otherwise(by[2])


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts for counts 1, 2 and above, from how many runs have the counts 1 to 4."""
    row = counts.agg(*(F.count(F.when(F.col("n") == i, 1)) for i in range(1, 5))).first()
    if not all(row):
        return [0.5, 0.75, 0.9]
    y = row[0] / (row[0] + 2 * row[1])
    return [min(max(i - (i + 1) * y * row[i] / row[i - 1], 0.05), i - 0.05) for i in range(1, 4)]


class Model(NamedTuple):
    """Files with the discounted count of each run, and with the sum of counts and of discounts
    of each context; then these sums for the empty context, and the number of distinct words."""

    runs: list[tuple[str, int, int]]
    contexts: list[tuple[str, int, int]]
    total: float
    freed: float
    distinct: int


def fit(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> Model:
    """Model of the texts; runs of all orders are kept, however rare."""
    rows, words = stored(count_runs(docs, text_col, order), "runs"), places(order)
    kept, contexts = [], []
    while True:
        discount = _discount(F.col("n"), _discounts(rows))
        kept.append(rows.select(run_key_column(words).alias("key"), (F.col("n") - discount).alias("n")))
        sums = F.sum("n").alias("total"), F.sum(discount).alias("freed")
        if len(words) == 1:
            total, freed, distinct = rows.agg(*sums, F.count("*")).first()
            break
        contexts.append(rows.groupBy(run_key_column(words[:-1]).alias("key")).agg(*sums))
        words = words[1:]
        rows = stored(rows.groupBy(*words).agg(F.count("*").alias("n")), "runs")
    return Model(write_sorted(functools.reduce(DataFrame.unionByName, kept), "key", ["n"], "run_counts"),
                 write_sorted(functools.reduce(DataFrame.unionByName, contexts), "key", ["total", "freed"], "contexts")
                 if contexts else [], total or 0, freed or 0, distinct)


# --- Scoring -----------------------------------------------------------------------------------

def sorted_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and where each key is among them; by hashing, since repeats are many."""
    codes, distinct = pd.factorize(keys)
    order = np.argsort(distinct)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return distinct[order], rank[codes]


def _looked_up(keys: np.ndarray, files: SortedFiles) -> np.ndarray:
    """Values of keys in any order, 0 where a key is missing."""
    distinct, back = sorted_distinct(keys)
    return files.find(distinct)[1].astype(np.float64)[:, back]


def probabilities(words: list[np.ndarray], model: Model) -> np.ndarray:
    """Probability of the last word of each run after the words before it."""
    counts, contexts = SortedFiles(model.runs, 1), SortedFiles(model.contexts, 2)
    found = np.full(len(words[0]), 1 / (model.distinct + 1))
    for k in range(1, len(words) + 1):
        own = _looked_up(run_key(words[-k:]), counts)[0]
        total, freed = _looked_up(run_key(words[-k:-1]), contexts) if k > 1 else np.full((2, len(own)), [[model.total], [model.freed]])
        # After a context that was never seen, the shorter one decides alone.
        found = np.where(total > 0, (own + freed * found) / np.maximum(total, 1), found)
    return found


def score(docs: DataFrame, model: Model, words: list, id_col: str = "doc_id", text_col: str = "text",
          order: int = ORDER) -> DataFrame:
    """Per row: ``n_tokens`` (words and the end), ``n_known`` of them seen in training,
    ``known_logs``, the sum of log10(count + 0.1) over all tokens, and ``score``, the
    log10 probability of the text.
    """
    out = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
                        T.StructField("n_known", T.LongType()), T.StructField("known_logs", T.DoubleType()),
                        T.StructField("score", T.DoubleType())])

    def start():
        vocabulary = SortedFiles(words, 2)

        def run(slices):
            for keys, texts in slices:
                split = [words_of(text) for text in texts]
                found = runs(split, order)
                millions, rest = _looked_up(found[-1], vocabulary)
                counts = millions * 1e6 + rest
                n_tokens = np.array([len(w) + 1 for w in split])
                first = np.cumsum(n_tokens) - n_tokens
                yield {id_col: keys, "n_tokens": n_tokens,
                       "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
                       "known_logs": np.add.reduceat(np.log10(counts + 0.1), first),
                       "score": np.add.reduceat(np.log10(probabilities(found, model)), first)}
        return run

    return map_texts(docs, id_col, text_col, out, start)
