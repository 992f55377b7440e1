"""Hashed words and word shingles of whole Arrow columns of text, computed with numpy.

Texts are read in place from the Arrow buffers: a word is hashed by a
polynomial over its bytes, so the cost is a few array passes per byte and no
Python object is made per word. Working memory is bounded by ``BLOCK`` bytes
(or one word, if longer) whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Byte classes: white space ends a word; a letter is A-Z, a-z or part of a character beyond ASCII.
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
NOT_LETTER = np.array([not (chr(b).isalpha() if b < 128 else True) for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Runs of rows holding about ``size`` bytes, one row at least."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_MULTIPLIER, BLOCK), _powers(_INVERSE, BLOCK)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of consecutive rows, A-Z read as a-z, and where each row's words begin.

    Row ``i`` has the hashes ``bounds[i]`` to ``bounds[i + 1]``.
    """
    first, last = int(offsets[0]), int(offsets[-1])
    inside = ~separators[data[first:last]]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]] - first
    before = np.empty(len(inside), bool)
    before[1:] = inside[:-1]
    before[rows] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(inside), bool)
    after[:-1] = inside[1:]
    after[rows[1:] - 1] = False
    after[-1:] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        low = starts[word]
        stop = max(word + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        high = ends[stop - 1]
        n = int(high - low)
        up, down = (_UP, _DOWN) if n <= BLOCK else (_powers(_MULTIPLIER, n), _powers(_INVERSE, n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_LOWER_VALUES[data[first + low:first + high]] * up[:n], out=sums[1:])
        a, b = starts[word:stop] - low, ends[word:stop] - low
        hashes[word:stop] = (sums[b] - sums[a]) * down[a]
        word = stop
    return mix(hashes), np.searchsorted(starts, offsets - first)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashed ``size``-word shingles of each row, in row order.

    A text of fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    data, offsets = text_bytes(column)
    for low, high in slices(offsets):
        words, bounds = word_hashes(data, offsets[low:high + 1])
        full = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            full += words[k:k + len(full)] * _PLACES[k]
        full = mix(full)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(full[a:b - size + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * _PLACES[:b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield full[:0]
