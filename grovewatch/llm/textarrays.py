"""Words and lines of a whole Arrow batch as flat numpy arrays.

The texts of a batch lie end to end in one byte buffer. Hashing works on that
buffer directly, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = int(_random.integers(1, 2**62)) * 2 + 1
BASE_INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, size: int = SLICE_BYTES, most: int = 1 << 15) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``most`` whole texts of about ``size`` bytes; a longer text is a range of its own."""
    first = 0
    while first < len(starts) - 1:
        last = int(np.searchsorted(starts, starts[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + most, len(starts) - 1)
        yield first, last
        first = last


def word_hashes(texts: pa.Array, lower: bool = False, between: bytes = WORD_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of each text in order, and the number of words of each text.

    Words are runs of bytes other than those ``between`` them, by default white
    space (space, tab, line breaks). ``lower`` makes A-Z equal a-z.
    """
    data, starts = text_buffer(texts)
    codes = BYTE_CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    blank = np.zeros(256, bool)
    blank[list(between)] = True
    hashes, counts = [], np.zeros(len(starts) - 1, np.int64)
    for a, b in slices(starts):
        part, own = data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]
        if not len(part):
            continue
        gap = np.ones(len(part) + 1, bool)
        np.take(blank, part, out=gap[:-1])
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        before = np.empty(len(part), bool)
        before[0] = True
        before[1:] = gap[:-2]
        first = np.flatnonzero(~gap[:-1] & (before | edge[:-1]))
        last = np.flatnonzero(~gap[:-1] & (gap[1:] | edge[1:]))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * powers(BASE, len(part)), out=sums[1:])
        h = (sums[last + 1] - sums[first]) * powers(BASE_INVERSE, len(part))[first]
        hashes.append(mix(h))
        counts[a:b] = np.diff(np.searchsorted(first, own))
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), counts
