"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is
bound into one vector: the first letter's vector rotated by two places, times the
second's rotated by one, times the third's. A text's profile is the sum of the
vectors of its runs, a language's prototype the sum over all its training texts.
A text gets the language whose prototype has the highest cosine with its profile.

Prototypes are sums, so each task adds up its own texts and only one short vector
per task and language is shuffled, however many texts a language has. The number
of languages bounds what reaches the driver.

Anything but letters counts as one word boundary. A text that is null or has no
letter gets ``und`` and score 0. Ties go to the language that sorts first. Repeated
rows are judged alike. An empty training table teaches nothing: all texts get
``und``.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.batches import map_texts

WIDTH = 1024
UNKNOWN = "und"
SEED = 11
# Unrelated profiles have cosines around 0 with a deviation of 1 / sqrt(WIDTH); four of them are hardly ever passed.
CHANCE = 4 / WIDTH ** 0.5
# Texts of so many characters are judged by what is usual for their language.
LONG = 100
# Distinct letters whose vectors a worker keeps.
LETTERS_KEPT = 20_000


@functools.cache
def is_letter() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


class Letters:
    """Random vectors of letters, in the rotations that the places of a run ask for."""

    def __init__(self):
        self.row: dict[int, int] = {}
        self.vectors = np.zeros((3, 64, WIDTH), np.int8)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        found = []
        for code in codes.tolist():
            row = self.row.get(code)
            if row is None:
                row = self.row[code] = len(self.row)
                if row == self.vectors.shape[1]:
                    self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)], axis=1)
                signs = np.random.default_rng([SEED, code]).integers(0, 2, WIDTH, np.int8) * 2 - 1
                for place in range(3):
                    self.vectors[place, row] = np.roll(signs, 2 - place)
            found.append(row)
        return np.array(found, np.int64)


@functools.cache
def letters() -> Letters:
    return Letters()


def profile(text: str) -> np.ndarray | None:
    """Sum of the vectors of the text's letter runs; None if it has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes = np.where(is_letter()[codes], codes, 0)
    if not codes.any():
        return None
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    runs, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
    known = letters()
    if len(known.row) > LETTERS_KEPT:
        known.__init__()
    total = np.zeros(WIDTH, np.float32)
    for at in range(0, len(runs), 4096):
        part = runs[at:at + 4096]
        seen = np.unique(np.concatenate([part >> 42, part >> 21 & 0x1FFFFF, part & 0x1FFFFF]))
        rows = known.rows(seen)
        bound = known.vectors[0, rows[np.searchsorted(seen, part >> 42)]]
        bound = bound * known.vectors[1, rows[np.searchsorted(seen, part >> 21 & 0x1FFFFF)]]
        bound *= known.vectors[2, rows[np.searchsorted(seen, part & 0x1FFFFF)]]
        total += counts[at:at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def prototypes(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """Unit prototype of every language in ``lang_col``; rows without a language are left out."""
    out = T.StructType([T.StructField("lang", T.StringType()), T.StructField("sums", T.ArrayType(T.DoubleType()))])

    def start():
        def run(slices):
            sums: dict[str, np.ndarray] = {}
            for langs, texts in slices:
                for lang, text in zip(langs, texts):
                    found = profile(text)
                    if found is not None:
                        sums[lang] = sums.get(lang, 0) + found.astype(np.float64)
            yield {"lang": list(sums), "sums": [v.tolist() for v in sums.values()]}
        return run

    parts = map_texts(docs.where(F.col(lang_col).isNotNull()), lang_col, text_col, out, start)
    sums = (parts.select("lang", F.posexplode("sums").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("sums")))
    found = {}
    for row in sums.orderBy("lang").collect():
        vector = np.array([x.value for x in row.sums])
        found[row.lang] = vector / (np.linalg.norm(vector) or 1.0)
    return found


def predict(docs: DataFrame, known: dict[str, np.ndarray], id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score``, the cosine with that language, 0 at least, and the text's ``length``."""
    out = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()),
                        T.StructField("score", T.DoubleType()), T.StructField("length", T.LongType())])
    langs = sorted(known)
    matrix = np.stack([known[x] for x in langs]) if langs else np.zeros((0, WIDTH))

    def judge(text: str) -> tuple[str, float]:
        found = profile(text) if langs else None
        length = 0 if found is None else np.linalg.norm(found)
        if not length:
            return UNKNOWN, 0.0
        cosine = matrix @ found / length
        best = int(np.argmax(cosine))
        return langs[best], float(min(1.0, max(0.0, cosine[best])))

    def start():
        def run(slices):
            for keys, texts in slices:
                found = [judge(text) for text in texts]
                yield {id_col: keys, "lang_pred": [x[0] for x in found], "score": [x[1] for x in found],
                       "length": [len(text) for text in texts]}
        return run

    return map_texts(docs, id_col, text_col, out, start)


def unlike_all(found: DataFrame) -> DataFrame:
    """Rows of ``predict`` whose text is in none of the known languages.

    A text must score above CHANCE. A long one must also reach a quarter of the median
    score of the long texts in its language; short texts score low even if they are clean.
    """
    usual = found.where(F.col("length") >= LONG).groupBy("lang_pred").agg(F.percentile_approx("score", 0.5).alias("usual"))
    least = F.when(F.col("length") >= LONG, F.greatest(F.col("usual") / 4, F.lit(CHANCE))).otherwise(CHANCE)
    return found.join(F.broadcast(usual), "lang_pred", "left").where(F.col("score") < least).select(found.columns)
