"""64-bit keys of words and word runs, computed for whole Arrow columns at once.

Texts are handled in pieces of about ``PIECE_BYTES``, so the temporary arrays
stay small whatever a batch holds.  A longer text is cut at single spaces
between two other ASCII characters, where no word and no token spans the cut.

The key of a byte string s is the mixed value of sum(value[s_j] * R**j) mod
2**64, so equal strings have equal keys everywhere, and unequal ones differ
but for a chance of about 2**-56.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_RATIO = 0x9E3779B97F4A7C15
_INVERSE = pow(_RATIO, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One value for each byte.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RATIO))
#: White space as in ``[\x20\x09-\x0D]``.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: All ASCII characters that are no letters.
NO_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def folded(separators: np.ndarray) -> np.ndarray:
    """Byte values with A-Z equal to a-z and separators without weight."""
    values = EXACT.copy()
    values[65:91] = values[97:123]
    values[separators] = 0
    return values


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        for k, ratio in enumerate((_RATIO, _INVERSE)):
            steps = np.full(size, ratio, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS


@dataclass
class Piece:
    """Bytes of the texts ``first`` to ``first + len(bounds) - 1``, or a part of one long text."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    opens: bool = True
    closes: bool = True


def pieces(texts: pa.Array) -> Iterator[Piece]:
    """Cut a column of texts (null counts as empty) into pieces that each task can hold."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, where, data = texts.buffers()
    ends = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + PIECE_BYTES, "right")) - 1)
        own = data[ends[i]:ends[j]]
        if j > i + 1 or len(own) <= PIECE_BYTES:
            yield Piece(i, own, ends[i:j + 1] - ends[i])
        else:
            at = 0
            while at < len(own):
                cut = _cut(own, at + PIECE_BYTES)
                yield Piece(i, own[at:cut], np.array([0, cut - at]), at == 0, cut == len(own))
                at = cut
        i = j


def _cut(data: np.ndarray, at: int) -> int:
    """The next place from ``at`` on with one space between two other ASCII characters, or the end."""
    while at < len(data) - 1:
        part = data[at - 1:at + 65537]
        plain = (part < 128) & ~SPACES[part]
        found = np.flatnonzero((part[1:-1] == 32) & plain[:-2] & plain[2:])
        if len(found):
            return at + int(found[0])
        at += 65536
    return len(data)


def spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and the number of the first word of each text (and of the end)."""
    apart = separators[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = apart[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(fresh & ~apart)
    return starts, np.searchsorted(starts, bounds)


def sums(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unmixed keys of the stretches from each start to the next one."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(data))
    return np.add.reduceat(values[data] * up[:len(data)], starts) * down[starts]


def shifted(value: int, keys: np.ndarray) -> np.ndarray:
    """Unmixed keys of the same strings with one more byte in front."""
    return EXACT[value] + np.uint64(_RATIO) * keys


_WORDS = folded(SPACES)


def words(texts: pa.Array, values: np.ndarray = _WORDS,
          separators: np.ndarray = SPACES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, word keys, number of the first word of each text and of the end), whole texts at a time."""
    parts: list[np.ndarray] = []
    for p in pieces(texts):
        starts, bounds = spans(p.data, p.bounds, separators)
        keys = mix(sums(p.data, starts, values))
        if p.opens and p.closes:
            yield p.first, keys, bounds
            continue
        parts.append(keys)
        if p.closes:
            keys, parts = np.concatenate(parts), []
            yield p.first, keys, np.array([0, len(keys)])


def shingles(keys: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``width`` words in each text, in order; a shorter text is one run, an empty one none."""
    n, counts = len(keys), np.diff(bounds)
    ratios = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(n, np.uint64)
    for j in range(width):
        runs[:max(0, n - j)] += keys[j:] * ratios[j]
    kept = np.ones(n, bool)
    for j in range(1, width):
        last = bounds[1:] - j
        kept[last[counts >= j]] = False
    short = (counts > 0) & (counts < width)
    at, size = bounds[:-1][short], counts[short]
    runs[at] = size.astype(np.uint64)
    for j in range(width - 1):
        some = size > j
        runs[at[some]] += keys[at[some] + j] * ratios[j]
    kept[at] = True
    return mix(runs[kept]), np.concatenate([[0], np.cumsum(np.where(short, 1, np.maximum(0, counts - width + 1)))])
