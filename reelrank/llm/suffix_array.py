"""Suffix arrays by induced sorting, and common prefixes of neighbours in them."""

from __future__ import annotations

import numpy as np

# Up to this many letters, whole buckets are moved at once; beyond, one suffix after another.
FEW_LETTERS = 300


def _move(order: np.ndarray, found: np.ndarray, letters: np.ndarray, edge: np.ndarray, step: int) -> None:
    """Put suffixes, as they come, at the growing edges of their letters' buckets."""
    rank = np.argsort(letters, kind="stable")
    letters = letters[rank]
    first = np.flatnonzero(np.diff(letters, prepend=-1))
    many, buckets = np.diff(first, append=len(letters)), letters[first]
    at = np.repeat(edge[buckets], many) + step * (np.arange(len(letters)) - np.repeat(first, many))
    order[at if step > 0 else at - 1] = found[rank]
    edge[buckets] += step * many


def _induce_buckets(text: np.ndarray, smaller: np.ndarray, order: np.ndarray, heads: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bucket by bucket: suffixes larger than their next one from the left, smaller ones from the right."""
    letters, starts = text.astype(np.int16), heads.copy()
    for step, edge, buckets in ((1, heads, range(len(ends))), (-1, ends.copy(), range(len(ends) - 1, -1, -1))):
        for letter in buckets:
            at, far = (starts[letter], ends[letter]) if step > 0 else (ends[letter], starts[letter])
            while at != far:
                # Moves into the bucket itself extend its edge; then comes the part that was there before.
                to = edge[letter] if at != edge[letter] else far
                before = (order[at:to] if step > 0 else order[to:at][::-1]) - 1
                before = before[before >= 0]
                before = before[smaller[before] == (step < 0)]
                if len(before):
                    _move(order, before, letters[before], edge, step)
                at = to
    return order


def _induce_each(text: np.ndarray, smaller: np.ndarray, order: np.ndarray, heads: np.ndarray, ends: np.ndarray) -> np.ndarray:
    letters, small, order = text.tolist(), smaller.tolist(), order.tolist()
    for step, edge, places in ((1, heads.tolist(), range(len(order))), (-1, (ends - 1).tolist(), range(len(order) - 1, -1, -1))):
        for at in places:
            before = order[at] - 1
            if before >= 0 and small[before] == (step < 0):
                letter = letters[before]
                order[edge[letter]] = before
                edge[letter] += step
    return np.array(order, np.int64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. ``text`` holds whole numbers and ends with its only 0.

    A suffix is smaller or larger than the next one. The substrings between the leftmost smaller
    ones are sorted and named, their string of names is sorted in the same way, and the order of
    all other suffixes follows from theirs in time linear in the text.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64)
    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    rising = np.append(text[run_ends[:-1]] < text[run_ends[1:]], True)
    smaller = np.repeat(rising, np.diff(run_ends, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # As big-endian bytes, the substrings sort like their numbers.
        codes = (2 * text + smaller).astype(">u2" if text.max() < 2 ** 15 else ">u4")
        raw, width, stops = codes.tobytes(), codes.itemsize, np.append(leftmost[1:] + 1, len(text))
        parts = [raw[a:b] for a, b in zip((width * leftmost).tolist(), (width * stops).tolist())]
        names = {part: name for name, part in enumerate(sorted(set(parts)))}
        named = np.array([names[part] for part in parts], np.int64)
        leftmost = leftmost[suffix_array(named) if len(names) < len(parts) else np.argsort(named)]
    ends = np.cumsum(np.bincount(text))
    heads = np.append(0, ends[:-1])
    order, letters = np.full(len(text), -1, np.int64), text[leftmost]
    order[ends[letters] - np.searchsorted(letters, letters, side="right") + np.arange(len(letters))] = leftmost
    induce = _induce_buckets if len(ends) <= FEW_LETTERS else _induce_each
    return induce(text, smaller, order, heads, ends)


def common_prefixes(text: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Letters that each suffix shares with the one ``before`` it in order (-1: none), by place in the text.

    Where the letters in front of both are equal, the number is one less than that of the
    suffix one place further left; only the others are compared, four letters at a time.
    """
    at = np.arange(len(text))
    compared = (before > 0) & (at > 0)
    compared[compared] = text[at[compared] - 1] != text[before[compared] - 1]
    compared |= (before == 0) | (at == 0) & (before >= 0)
    raw = np.append(text, [0] * 4).astype("<u2").tobytes()
    fours = np.ndarray(len(text) + 1, "<u8", raw, strides=(2,))
    shared, open_, depth = np.zeros(len(text), np.int64), np.flatnonzero(compared), 0
    while len(open_):
        differ = fours[open_ + depth] ^ fours[before[open_] + depth]
        equal = sum((differ & np.uint64(2 ** (16 * n) - 1) == 0).astype(np.int64) for n in (1, 2, 3, 4))
        shared[open_] += equal
        open_, depth = open_[equal == 4], depth + 4
    return np.where(before >= 0, np.maximum.accumulate(np.where(compared, shared + at, 0)) - at, 0)
