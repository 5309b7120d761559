"""Vectorised word hashing of whole texts, used inside Arrow tasks.

A word is a maximal run of bytes other than space and the ASCII controls 9 to 13. All functions
work on a column of texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = (9, 10, 11, 12, 13, 32)
#: Text bytes hashed at once. The temporaries take about 60 times as much memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (one to one)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the (odd) base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES * 2)
        _powers[:] = [
            np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, base, np.uint64), dtype=np.uint64)])
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _powers[0], _powers[1]


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about `max_bytes` bytes.

    Yields first row, end row, the run's UTF-8 bytes and the rows' offsets in them. A null text
    counts as empty. A longer text makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row (rows + 1 values)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(change & inside[1:]), np.flatnonzero(change & inside[:-1])
    # A word that runs on over the end of a row is two words.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets, "left")


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; `fold_case` reads A-Z as a-z."""
    power, inverse = _base_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of `width` words; empty if there are fewer."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + len(total)]
    return mix(total)
