"""Word shingles of many texts at once, as 64-bit hashes in flat NumPy arrays.

Words are maximal runs without ASCII white space (space and ``\\t`` to ``\\r``);
only ``A-Z`` are lower-cased. All texts of an Arrow column are hashed together
straight from its UTF-8 buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
CHUNK_BYTES = 1 << 20

_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACE = _RNG.integers(0, 2**64, WIDTH, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base)]))


class WordHasher:
    """Hashes the words of a run of texts; keeps its power tables between calls."""

    def __init__(self) -> None:
        self._up, self._down = _powers(_BASE, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)

    def __call__(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words and the number of words per text.

        ``data`` holds the UTF-8 bytes of the texts one after another, ``ends``
        the end of each text in it.
        """
        n = len(data)
        if n >= len(self._up):
            self._up, self._down = _powers(_BASE, n), _powers(_INVERSE, n)
        inside = ~_SPACE[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = ends[(ends > 0) & (ends < n)]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * self._up[:n], out=total[1:])
        words = mix((total[stop] - total[start]) * self._down[start])
        upto = np.searchsorted(start, ends)
        return words, np.diff(upto, prepend=0)


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``size`` bytes (one long text can be more).

    Yields first and last row, the UTF-8 bytes and the end of each text. Null
    texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, places, data = texts.buffers()
    places = np.frombuffer(places, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(places, places[at] + size, side="right")) - 1)
        yield at, to, data[places[at]:places[to]], places[at + 1:to + 1] - places[at]
        at = to


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, for runs of texts.

    Yields first and last row, the sorted distinct shingle hashes of all texts
    one after another, and the number of them per text. A text with fewer than
    ``width`` words has its whole word sequence as its only shingle; a text
    without words has none.
    """
    hasher = WordHasher()
    for at, to, data, ends in text_chunks(texts):
        words, counts = hasher(data, ends)
        places = np.concatenate([[0], np.cumsum(counts)])
        whole = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            whole += words[k:k + len(whole)] * _PLACE[k]
        whole = mix(whole)
        sets = []
        for a, n in zip(places[:-1].tolist(), counts.tolist()):
            if n >= width:
                s = np.sort(whole[a:a + n - width + 1])
                keep = np.empty(len(s), dtype=bool)
                keep[0] = True
                np.not_equal(s[1:], s[:-1], out=keep[1:])
                sets.append(s[keep])
            elif n:
                sets.append(mix(np.array([(words[a:a + n] * _PLACE[:n]).sum() + np.uint64(n)], dtype=np.uint64)))
            else:
                sets.append(np.zeros(0, dtype=np.uint64))
        yield at, to, np.concatenate(sets), np.array([len(s) for s in sets])
