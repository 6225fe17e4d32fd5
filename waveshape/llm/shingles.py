"""Sets of word shingles, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from waveshape.llm.words import SPACED, hash_words, mix


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(3) + right)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring words."""
    runs = hashes
    for step in range(1, width):
        runs = _join(runs[:-1], hashes[step:])
    return runs


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text of fewer than ``width`` words has its whole sequence as the only
    shingle; one without words, or null, has none.
    """
    words = hash_words(texts, SPACED)
    runs = rolling(words.hashes, width) if len(words.hashes) >= width else words.hashes[:0]
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        own = runs[start : end - width + 1] if end - start >= width else rolling(words.hashes[start:end], end - start)
        own = np.sort(own)
        if len(own) > 1:
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        sets.append(own)
    return sets
