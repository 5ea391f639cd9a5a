"""Word hashes of whole texts, computed with numpy on Arrow's own buffers.

A word is a run of bytes other than ASCII white space.  A-Z count as a-z.  The
same word has the same 64-bit hash in every text, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (splitmix64's finaliser)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.arange(256)
_LETTER[65:91] += 32
_BYTE_VALUE = mix(_LETTER.astype(np.uint64) + np.uint64(1))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as were needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            with np.errstate(over="ignore"):
                steps = [np.full(n, base, np.uint64) for base in (_ODD, _INVERSE)]
                for s in steps:
                    s[0] = 1
                self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _hash_words(data: np.ndarray, starts_of_texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``data``, and how many words lie before each text."""
    word = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[starts_of_texts] = True
    before = np.concatenate(([False], word[:-1])) & ~first[:-1]
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate((word[1:], [False])) & ~first[1:]
    ends = np.flatnonzero(word & ~after)
    up, down = _powers.of(len(data))
    with np.errstate(over="ignore"):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * up)))
        hashes = mix((total[ends + 1] - total[starts]) * down[starts])
    return hashes, np.searchsorted(starts, starts_of_texts)


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, bounds) for runs of rows of about a megabyte.

    Row ``first + i`` of the run has the words ``hashes[bounds[i]:bounds[i + 1]]``.
    Null texts have no words.  A text is never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES)) - 1)
        end = min(end, len(texts))
        lo, hi = offsets[row], offsets[end]
        if hi > lo:
            hashes, bounds = _hash_words(data[lo:hi], offsets[row:end] - lo)
        else:
            hashes, bounds = np.zeros(0, np.uint64), np.zeros(end - row, np.int64)
        yield row, hashes, np.append(bounds, len(hashes))
        row = end


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole sequence as its only
    one; a text without words has none.
    """
    factors = mix(np.arange(1, words + 1, dtype=np.uint64))
    found = []
    with np.errstate(over="ignore"):
        full = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            full += hashes[k:k + len(full)] * factors[k]
        full = mix(full)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                sorted_hashes = np.sort(full[a:b - words + 1])
                keep = np.ones(len(sorted_hashes), bool)
                np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=keep[1:])
                found.append(sorted_hashes[keep])
            elif b > a:
                found.append(mix((hashes[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
            else:
                found.append(hashes[:0])
    return found
