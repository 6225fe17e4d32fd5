"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Texts arrive as Arrow string columns, whose UTF-8 bytes lie in one buffer.
A word is a maximal run of bytes outside a separator set, with A-Z folded to
a-z.  All its work is vectorised over the buffer: a running polynomial sum
gives every word's hash as a difference of two entries, so no Python object
is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPAN = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _letters() -> np.ndarray:
    """A 64-bit value for each byte; A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_LETTERS = _letters()
_POWERS = [_powers(_BASE, _SPAN), _powers(_INVERSE, _SPAN)]


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 bytes belong to words, given inclusive separator ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters and digits and of every character beyond ASCII.
ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
# A-Z count as letters, for they are folded to a-z.
ALPHANUMERIC[65:91] = True


@dataclass
class Words:
    """Word hashes of a column of texts; text i has those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def hash_words(texts: pa.Array, in_word: np.ndarray) -> Words:
    """Hashes of every word of every text, in reading order."""
    data, starts = text_buffer(texts)
    found, at = [], []
    begin, size = 0, len(data)
    edges = np.unique(starts)
    while begin < size:
        end = _cut(data, edges, in_word, begin, size)
        part = data[begin:end]
        inside = in_word[part]
        fresh = np.empty(len(part) + 1, bool)
        fresh[0] = True
        fresh[1:-1] = ~inside[:-1]
        fresh[-1] = True
        here = edges[np.searchsorted(edges, begin) : np.searchsorted(edges, end)] - begin
        fresh[here] = True
        first = np.flatnonzero(inside & fresh[:-1])
        closing = ~inside
        last = fresh.copy()
        last[:-1] |= closing
        last = np.flatnonzero(inside & last[1:]) + 1
        powers, inverse = _POWERS if len(part) <= _SPAN else (_powers(_BASE, len(part)), _powers(_INVERSE, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part] * powers[: len(part)], out=sums[1:])
        found.append(mix((sums[last] - sums[first]) * inverse[first]))
        at.append(first + begin)
        begin = end
    hashes = np.concatenate(found) if found else np.empty(0, np.uint64)
    at = np.concatenate(at) if at else np.empty(0, np.int64)
    return Words(hashes, np.searchsorted(at, starts))


def _cut(data: np.ndarray, edges: np.ndarray, in_word: np.ndarray, begin: int, size: int) -> int:
    """End of a span of about _SPAN bytes that splits no word."""
    end = begin + _SPAN
    if end >= size:
        return size
    back = np.flatnonzero(~in_word[data[end - 4096 : end]])
    if len(back):
        return end - 4096 + int(back[-1]) + 1
    k = np.searchsorted(edges, end, "right") - 1
    if edges[k] > begin:
        return int(edges[k])
    step = end  # one word fills the span: go on to its end
    while step < size:
        ahead = np.flatnonzero(~in_word[data[step : step + _SPAN]])
        if len(ahead):
            return min(step + int(ahead[0]), int(edges[k + 1]))
        step += _SPAN
    return int(edges[k + 1])


def text_slices(batch: pa.RecordBatch, column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``most`` bytes of text, or of one longer text."""
    sizes = np.diff(text_buffer(batch.column(column))[1])
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # worker processes live on after their task
