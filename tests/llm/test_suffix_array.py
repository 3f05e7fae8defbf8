"""Suffix arrays and common prefixes against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelrank.llm import suffix_array


@pytest.mark.parametrize("few", [0, 300])
def test_order_and_prefixes_equal_plain_ones(monkeypatch, few):
    monkeypatch.setattr(suffix_array, "FEW_LETTERS", few)
    rng = random.Random(1)
    for _ in range(1500):
        letters = rng.choice([1, 2, 3, 200])
        text = [rng.randint(1, letters) for _ in range(rng.randint(0, 40))] * rng.choice([1, 1, 3]) + [0]
        order = suffix_array.suffix_array(np.array(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before = np.full(len(text), -1)
        before[order[1:]] = order[:-1]
        shared = suffix_array.common_prefixes(np.array(text), before)
        for i, j in enumerate(before.tolist()):
            plain = next(n for n, (a, b) in enumerate(zip(text[i:], text[j:])) if a != b) if j >= 0 else 0
            assert shared[i] == plain
