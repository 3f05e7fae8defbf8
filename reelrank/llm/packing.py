"""Pack tokenised documents into fixed-length training windows.

Method: Karmarkar-Karp differencing over many windows at once. Every piece of a
document starts as a partial partition with one filled window. The two partial
partitions with the largest imbalance are merged again and again, the fullest
window of one onto the emptiest of the other, until one near-equal partition is
left. If its fullest window exceeds the capacity, the window count rises by one
and the group is partitioned anew.

Swaps between the fullest or emptiest window and the others even them out further.

Each task streams its documents into groups worth ``group_windows`` windows and packs each
group by itself, so nothing is shuffled and memory is bounded by one group. Documents are
first spread whole over a few windows more than their tokens need. Then the emptiest of these
are given up, and their documents are cut to fill the room in the others, so that every
window of a full group is full. A document longer than a window fills windows of its own. A
group's last document is cut where the group is full; its rest opens the next group.

A null or empty text yields one piece that holds only the end id. Repeated rows
are packed as often as they occur. An empty table yields an empty result. Columns
other than the id and the text are ignored.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
import struct

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelrank.llm.batches import map_texts

WINDOW = 4096
END_ID = 2
GROUP_WINDOWS = 128
# One window more for each SPARE, so that whole documents fit and the cut ones come in useful lengths.
SPARE = 25
# Pieces of a window that are looked at for a swap.
SWAPPED = 12
# Distinct words whose ids a task remembers before it starts over, and the longest of them.
WORD_MEMORY = 1_000_000
WORD_CHARS = 64
# Letters below this one have a single composed form and a lower case of their own.
LATIN_END = "\u0250"


def partition_kk(sizes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Split ``sizes`` over ``k`` windows; return each item's window and the window totals."""
    n = len(sizes)
    if k == 1 or n == 0:
        return np.zeros(n, np.int64), np.array([sizes.sum()] + [0] * (k - 1), np.int64)
    # A node is a set of items bound for one window. Node 0 is empty, 1..n are items.
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, nodes = np.zeros(k, np.int64), np.zeros(k, np.int64)
        sums[-1], nodes[-1] = size, i + 1
        heap.append((-size, i, sums, nodes))
    heapq.heapify(heap)
    joined, top, order = [], n + 1, n
    while len(heap) > 1:
        _, _, a, a_nodes = heapq.heappop(heap)
        _, _, b, b_nodes = heap[0]
        sums, left, right = a + b[::-1], a_nodes, b_nodes[::-1]
        both = np.flatnonzero((left > 0) & (right > 0))
        nodes = left + right
        if len(both):
            nodes[both] = np.arange(top, top + len(both))
            joined.append((top, left[both], right[both]))
            top += len(both)
        rank = np.argsort(sums, kind="stable")
        sums, nodes = sums[rank], nodes[rank]
        sums = sums - sums[0]
        heapq.heapreplace(heap, (-int(sums[-1]), order, sums, nodes))
        order += 1
    window = np.zeros(top, np.int64)
    window[heap[0][3]] = np.arange(k)
    for first, left, right in reversed(joined):
        own = window[first:first + len(left)]
        window[left], window[right] = own, own
    of_item = window[1:n + 1]
    return of_item, np.bincount(of_item, weights=sizes, minlength=k).astype(np.int64)


def evened(sizes: np.ndarray, window: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Swap up to two pieces for up to one, as long as that brings the fullest or emptiest window closer to the rest."""
    window, totals, sign, stuck = window.copy(), totals.copy(), 1, 0
    none = np.zeros(len(totals), np.int64)
    while stuck < 2:
        end = int((sign * totals).argmax())
        mine, others = np.flatnonzero(window == end)[:SWAPPED].tolist(), np.flatnonzero(window != end)
        sets = [(), *((item,) for item in mine), *itertools.combinations(mine, 2)]
        home = np.append(window[others], np.arange(len(totals)))
        given = np.array([sizes[list(items)].sum() for items in sets], np.int64)[:, None] - np.append(sizes[others], none)
        worst = np.maximum(sign * (totals[end] - given), sign * (totals[home] + given))
        worst[:, home == end] = sign * totals[end]
        i, j = divmod(int(worst.argmin()), len(home))
        if worst[i, j] >= sign * totals[end]:
            sign, stuck = -sign, stuck + 1
            continue
        window[list(sets[i])] = home[j]
        if j < len(others):
            window[others[j]] = end
        totals[end] -= given[i, j]
        totals[home[j]] += given[i, j]
        stuck = 0
    return window, totals


def fill_windows(sizes: np.ndarray, capacity: int, windows: int = 1) -> np.ndarray:
    """Window of each item, with as few near-equal windows (``windows`` at least) as hold them all."""
    k = max(windows, -(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum()))
    while True:
        of_item, totals = evened(sizes, *partition_kk(sizes, k))
        if totals.max() <= capacity:
            return of_item
        k = max(k + 1, k * int(totals.max()) // capacity)


def cut_to_fit(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Parts (item, start, size, window) of all items, in no more windows than their sum needs."""
    needed = -(-int(sizes.sum()) // capacity)
    of_item = fill_windows(sizes, capacity, needed + needed // SPARE)
    totals = np.bincount(of_item, weights=sizes).astype(np.int64)
    fullest = np.argsort(-totals, kind="stable")
    number = np.empty(len(totals), np.int64)
    number[fullest] = np.arange(len(totals))
    of_item, room = number[of_item], capacity - totals[fullest[:needed]]
    parts = [(i, 0, int(sizes[i]), int(of_item[i])) for i in np.flatnonzero(of_item < needed)]
    window = len(room) - 1
    for i in np.flatnonzero(of_item >= needed).tolist():
        at = 0
        while at < sizes[i]:
            if not room[window]:
                window -= 1
                continue
            size = int(min(sizes[i] - at, room[window]))
            parts.append((i, at, size, window))
            room[window] -= size
            at += size
    return parts


class WordIds(dict):
    """Token ids of words, worked out when a word is first looked up and then remembered.

    Valid for tokenizers that lower-case, drop white space, split letters from
    other characters and never let a token span two such parts, so that a text's
    ids are the ids of its parts in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a space-separated word, by the shortest way that gives the same ids."""
        letters, tail = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
        low = letters.lower()
        if not (low.isalpha() and max(low) < LATIN_END):
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif tail or low != word:
            return self[low] + (self[tail] if tail else b"")
        else:
            part = low if low.isascii() else self.as_bytes.pre_tokenize_str(low)[0][0]
            found = [token.id for token in self.tokenizer.model.tokenize(part)]
        return struct.pack(f"<{len(found)}I", *found)

    def __missing__(self, word: str) -> bytes:
        ids = self._encode_word(word)
        if len(word) <= WORD_CHARS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if len(self) > WORD_MEMORY:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def word_ids(path: str) -> WordIds:
    """The worker's own memory of words, kept from task to task."""
    return WordIds(path)


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW, end_id: int = END_ID, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """One row per piece of a document, placed in a window.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers, ``start`` its place in the document, ``doc_tokens`` the document's
    length with the end id, ``sequence_id`` the window and ``position`` the
    piece's place there. Sequence ids are unique but not consecutive.
    """
    out = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("position", T.LongType()),
        T.StructField("ids", T.BinaryType())])
    full = group_windows * window
    end = np.array([end_id], "<u4").tobytes()

    def start():
        words, task = word_ids(tokenizer_path), TaskContext.get()
        next_id = (task.partitionId() if task else 0) << 40

        def place(pieces: list[tuple]) -> dict:
            nonlocal next_id
            parts = cut_to_fit(np.array([len(p[3]) // 4 for p in pieces], np.int64), window)
            parts.sort(key=lambda part: part[3])
            sizes, of_item = (np.array([part[i] for part in parts], np.int64) for i in (2, 3))
            ends = np.cumsum(sizes)
            opens = np.concatenate(([True], np.diff(of_item) > 0))
            before = np.maximum.accumulate(np.where(opens, ends - sizes, 0))
            kept = [(*pieces[i][:3], pieces[i][3][4 * at:4 * (at + size)], at) for i, at, size, _ in parts]
            found = {id_col: [p[0] for p in kept], "start": [p[1] + p[4] for p in kept],
                     "length": sizes, "doc_tokens": [p[2] for p in kept],
                     "sequence_id": of_item + next_id,
                     "position": ends - sizes - before, "ids": [p[3] for p in kept]}
            next_id += int(of_item.max()) + 1
            return found

        def run(slices):
            pieces, held = [], 0
            for keys, texts in slices:
                for key, text in zip(keys, texts):
                    ids = words.encode(text) + end
                    total, at = len(ids) // 4, 0
                    while at < total:
                        size = min(window, total - at, full - held)
                        pieces.append((key, at, total, ids[4 * at:4 * (at + size)]))
                        at, held = at + size, held + size
                        if held == full:
                            yield place(pieces)
                            pieces, held = [], 0
            if pieces:
                yield place(pieces)

        return run

    return map_texts(docs, id_col, text_col, out, start)
