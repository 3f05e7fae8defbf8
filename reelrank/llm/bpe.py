"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a byte string there is exactly one token that its encoding
ends with. It is the token whose predecessor, the last token of the shorter
prefix, stays unmerged next to it. Storing that token for each prefix gives the
encoding of any prefix by walking back, lets bytes be appended without encoding
anew, and confines an edit's work to the bytes behind it up to where the stored
tokens agree again.

Texts are first cut by a split pattern, and each part is encoded by itself. Parts
recur, so a worker remembers the ids of space-separated words. Null texts count as
empty and have no ids. Each row is encoded by itself, repeated or not; memory
follows the longest text. Empty tables give empty results.
"""

from __future__ import annotations

import base64
import functools
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelrank.llm.batches import map_texts

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Contractions, words, numbers and other signs with one leading space, then white space.
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# What a text with a run of white space holds at least one of.
RUNS = ("  ", " \n", "\n ", "\n\n", *"\t\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
        "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
# Distinct words, and pairs of tokens, that a worker remembers before it starts over; the longest such word.
WORD_MEMORY = PAIR_MEMORY = 1_000_000
WORD_CHARS = 64


class Vocabulary:
    """Token ranks and the test whether two tokens stay apart."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = dict(zip(self.ranks.values(), self.ranks))
        self.longest = max(map(len, self.ranks))
        self.apart: dict[tuple[int, int], bool] = {}
        matcher = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        matcher.make_automaton()
        # All tokens that end at each byte of a string given as one character per byte.
        self.endings = matcher.iter

    def merge(self, text: bytes) -> list[bytes]:
        """Plain BPE: merge the neighbours of lowest rank until none can be merged."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' bytes is just these two; ``left`` -1 is the start."""
        known = self.apart.get((left, right))
        if known is None:
            pair = [self.tokens[right]] if left < 0 else [self.tokens[left], self.tokens[right]]
            known = self.apart[left, right] = self.merge(b"".join(pair)) == pair
        return known


class Prefixes:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary, self.text, self.last, self.size = vocabulary, b"", [-1], [0]
        self.append(text)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the tokens stored for earlier prefixes stay."""
        start, self.text = len(self.text), self.text + more
        self._store(start + 1, len(self.text))

    def _store(self, first: int, stop: int) -> None:
        """Find the last token of the prefixes of length ``first`` to ``stop``."""
        vocabulary, last, size = self.vocabulary, self.last, self.size
        known, begin = vocabulary.apart.get, max(0, first - vocabulary.longest)
        last += [None] * (stop + 1 - first)
        size += [0] * (stop + 1 - first)
        for end, (token, length) in vocabulary.endings(self.text[begin:stop].decode("latin-1")):
            end += begin + 1
            if end >= first and last[end] is None:
                pair = last[end - length], token
                fits = known(pair)
                if vocabulary.stay_apart(*pair) if fits is None else fits:
                    last[end], size[end] = token, length

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes start..stop; return how many prefixes were worked out anew.

        Behind the edit the old tokens hold again as soon as they have agreed over
        the length of the longest token.
        """
        tail, old_last, old_size = self.text[stop:], self.last[stop + 1:], self.size[stop + 1:]
        self.text = self.text[:start]
        del self.last[start + 1:], self.size[start + 1:]
        self.append(new)
        edge, agreed = len(self.text), 0
        self.text += tail
        for i in range(len(tail)):
            if agreed >= self.vocabulary.longest:
                self.last += old_last[i:]
                self.size += old_size[i:]
                return len(new) + i
            self._store(edge + i + 1, edge + i + 1)
            same = self.last[-1] == old_last[i] and self.size[-1] <= i + 1
            agreed = agreed + 1 if same else 0
        return len(new) + len(tail)

    def ids(self) -> list[int]:
        found, end = [], len(self.text)
        while end:
            found.append(self.last[end])
            end -= self.size[end]
        return found[::-1]


class WordIds(dict):
    """Ids of words behind a space, as little-endian 32-bit integers, worked out on first use."""

    def __init__(self, vocabulary: Vocabulary, split: str):
        super().__init__()
        self.vocabulary, self.find = vocabulary, regex.compile(split).findall

    def part(self, part: str) -> bytes:
        """Ids of what one match of the split pattern holds."""
        if part[0] == " " and len(part) > 1 and part[1:] in self:
            return self[part[1:]]
        ids = Prefixes(self.vocabulary, part.encode()).ids()
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        first, *rest = self.find(" " + word)
        if rest and first != " ":
            ids = self[first[1:]] + b"".join(map(self.part, rest))
        else:
            ids = self.part(first) + b"".join(map(self.part, rest))
        if len(word) <= WORD_CHARS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text.

        Every single space opens a new part, so words can be looked up whole.
        Only runs of white space need the pattern to see what surrounds them.
        """
        if len(self) > WORD_MEMORY:
            self.clear()
        if len(self.vocabulary.apart) > PAIR_MEMORY:
            self.vocabulary.apart.clear()
        if any(run in text for run in RUNS):
            return b"".join(map(self.part, self.find(text)))
        first, *words = text.split(" ")
        return b"".join(map(self.part, self.find(first))) + b"".join(map(self.__getitem__, words))


@functools.cache
def word_ids(path: str, split: str) -> WordIds:
    """The worker's own memory of words, kept from task to task."""
    return WordIds(Vocabulary(path), split)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           split: str = SPLIT) -> DataFrame:
    """``id_col`` and ``ids``: the text's token ids as little-endian unsigned 32-bit integers."""
    out = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                        T.StructField("ids", T.BinaryType())])

    def start():
        words = word_ids(ranks_path, split)

        def run(slices):
            for keys, texts in slices:
                yield {id_col: keys, "ids": [words.encode(text) for text in texts]}
        return run

    return map_texts(docs, id_col, text_col, out, start)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``ids_col`` stand for, in place of any such column. Null ids give null."""
    encoded = encoded.drop("decoded")
    out = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches):
        token = word_ids(ranks_path, SPLIT).vocabulary.tokens.__getitem__
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            for row in range(0, batch.num_rows, 512):
                part = batch.slice(row, 512)
                decoded = [None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))
                           for ids in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, out)
