"""Range asymmetric numeral system over blocks of token ids, vectorised with numpy.

A static frequency table is shared by all blocks of a segment. Each block is coded on its own by
interleaved lanes: token i of a block goes to lane i mod LANES. The lanes' final coder states are
kept as the block's checkpoint, from which it decodes without any other block.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK_TOKENS = 1 << 16
LANES = 128
SCALE_BITS = 20
_LOW = 1 << 31
_U = np.uint64


@dataclass
class Segment:
    """Coded tokens: a frequency for each id up to the largest, and per block the checkpoint, words and checksum."""

    n_tokens: int
    frequencies: bytes
    checkpoints: list[bytes]
    payloads: list[bytes]
    checksums: list[int]


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2**SCALE_BITS, with at least 1 for every id that occurs."""
    seen = counts > 0
    spare = (1 << SCALE_BITS) - int(seen.sum())
    if spare < 0:
        raise ValueError(f"more than {1 << SCALE_BITS} different token ids in a segment")
    scaled = np.where(seen, 1 + np.floor(counts * (spare / max(1, counts.sum()))), 0).astype(np.uint64)
    scaled[np.argmax(counts)] += _U((1 << SCALE_BITS) - int(scaled.sum()))
    return scaled


def _lane_counts(n_tokens: int) -> np.ndarray:
    """Tokens of every lane, block after block."""
    blocks = max(1, -(-n_tokens // BLOCK_TOKENS))
    sizes = np.minimum(BLOCK_TOKENS, n_tokens - BLOCK_TOKENS * np.arange(blocks))
    return ((sizes[:, None] - np.arange(LANES) + LANES - 1) // LANES).clip(0).ravel()


def encode(tokens: np.ndarray) -> Segment:
    """Code one segment; all its blocks advance together."""
    frequency = scaled_frequencies(np.bincount(tokens, minlength=1))
    start = np.cumsum(frequency, dtype=np.uint64) - frequency
    lengths = _lane_counts(len(tokens))
    lanes, blocks, steps = len(lengths), len(lengths) // LANES, int(lengths.max())
    padded = np.zeros(blocks * BLOCK_TOKENS, np.int64)
    padded[: len(tokens)] = tokens
    by_step = padded.reshape(blocks, -1, LANES).transpose(1, 0, 2).reshape(-1, lanes)
    state = np.full(lanes, _LOW, np.uint64)
    words, written = np.zeros((steps, lanes), np.uint32), np.zeros((steps, lanes), bool)
    limit_shift = _U(63 - SCALE_BITS)
    for step in range(steps - 1, -1, -1):
        active = lengths > step
        f = np.where(active, frequency[by_step[step]], _U(1))
        full = active & (state >= (f << limit_shift))
        words[step], written[step] = state & _U(0xFFFFFFFF), full
        state = np.where(full, state >> _U(32), state)
        high = state // f
        coded = (high << _U(SCALE_BITS)) + (state - high * f) + start[by_step[step]]
        state = np.where(active, coded, state)
    payloads = []
    for b in range(blocks):
        own = slice(b * LANES, (b + 1) * LANES)
        payloads.append(words[:, own][written[:, own]].astype("<u4").tobytes())
    states = state.astype("<u8").reshape(blocks, LANES)
    checkpoints = [s.tobytes() for s in states]
    return Segment(
        len(tokens),
        zlib.compress(frequency.astype("<u4").tobytes(), 1),
        checkpoints,
        payloads,
        [zlib.crc32(p, zlib.crc32(c)) for c, p in zip(checkpoints, payloads)],
    )


def decode(segment: Segment) -> np.ndarray:
    """Token ids of a segment. Raises ValueError if a block does not match its checksum."""
    for b, (c, p, checksum) in enumerate(zip(segment.checkpoints, segment.payloads, segment.checksums)):
        if zlib.crc32(p, zlib.crc32(c)) != checksum:
            raise ValueError(f"block {b} is damaged")
    frequency = np.frombuffer(zlib.decompress(segment.frequencies), "<u4").astype(np.uint64)
    start = np.cumsum(frequency, dtype=np.uint64) - frequency
    token_at = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64))
    lengths = _lane_counts(segment.n_tokens)
    lanes, blocks, steps = len(lengths), len(lengths) // LANES, int(lengths.max())
    state = np.frombuffer(b"".join(segment.checkpoints), "<u8").astype(np.uint64)
    words = np.frombuffer(b"".join(segment.payloads) + bytes(4), "<u4").astype(np.uint64)
    sizes = np.array([len(p) // 4 for p in segment.payloads])
    at = np.cumsum(sizes) - sizes
    by_step = np.zeros((BLOCK_TOKENS // LANES, lanes), np.uint32)
    for step in range(steps):
        active = lengths > step
        slot = state & _U((1 << SCALE_BITS) - 1)
        token = token_at[slot]
        by_step[step] = token
        state = np.where(active, frequency[token] * (state >> _U(SCALE_BITS)) + slot - start[token], state)
        short = (active & (state < _U(_LOW))).reshape(blocks, LANES)
        order = np.cumsum(short, axis=1)
        index = np.where(short, at[:, None] + order - 1, len(words) - 1).ravel()
        state = np.where(short.ravel(), (state << _U(32)) | words[index], state)
        at += order[:, -1]
    return by_step.reshape(-1, blocks, LANES).transpose(1, 0, 2).ravel()[: segment.n_tokens]
