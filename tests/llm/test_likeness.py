"""The bounded search for close passages finds what comparing all of them finds."""

from __future__ import annotations

import numpy as np

from quotewin.llm.contamination import CLOSE, TERMS, LatentSpace, Likeness, repeated_share


def test_close_passages_equal_a_full_comparison():
    rng = np.random.default_rng(5)
    weight = rng.uniform(0.1, 6, (TERMS, 1)).astype(np.float32)
    axes = np.linalg.qr(rng.standard_normal((TERMS, 40)))[0].astype(np.float32) * 20
    space = LatentSpace(np.hstack([axes * weight, weight**2]))
    items = rng.integers(0, 3000, 1200, dtype=np.uint64)
    placed = space.place(items, np.arange(0, 1201, 30))[0]
    light = space.lightened(items, np.arange(0, 1201, 30))
    # Texts without words, shorter than a block, and with a copied passage.
    words = rng.integers(0, 9000, 2000, dtype=np.uint64)
    words[700:760] = items[300:360]
    before = np.array([0, 0, 5, 5, 400, 1000, 2000, 2000])
    passage, item, starts, first = Likeness(light, light.terms[:, :-1] @ placed.T).close(words, before)
    cosines = light.place(words, before)[0] @ placed.T
    sure = set(zip(*np.nonzero(cosines >= CLOSE + 1e-4)))
    assert sure and sure <= set(zip(passage, item)) <= set(zip(*np.nonzero(cosines >= CLOSE - 1e-4)))
    assert len(starts) == first[-1] == len(cosines)
    assert not len(Likeness(light, light.terms[:, :-1] @ placed.T).close(words[:0], np.array([0, 0]))[0])


def test_repeated_share_of_short_and_long_items():
    region = np.arange(1000, dtype=np.uint64)
    assert repeated_share(np.array([1, 1, 5000, 7], np.uint64), region) == 0.75
    assert repeated_share(np.arange(500, 1500, dtype=np.uint64), region) == 0.5
