"""Hashes of byte strings for whole texts at once, with numpy.

A text's prefix sums of ``code(byte) * BASE ** position`` (modulo 2 ** 64)
give the hash of any substring in constant time, so all its words, shingles
or windows are hashed in a few vector operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 16
CODES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: int) -> tuple[np.ndarray, int]:
    steps = np.full(BLOCK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps), pow(base, BLOCK, 1 << 64)


_UP, _UP_BLOCK = _powers(BASE)
_DOWN, _DOWN_BLOCK = _powers(pow(BASE, -1, 1 << 64))


def _power(positions: np.ndarray, near: np.ndarray, block: int) -> np.ndarray:
    if not len(positions) or positions[-1] < BLOCK and positions.max() < BLOCK:
        return near[positions]
    far = np.full(int(positions.max()) // BLOCK + 1, block, np.uint64)
    far[0] = 1
    return near[positions % BLOCK] * np.cumprod(far)[positions // BLOCK]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums before each position of ``data`` (bytes), for :func:`span_hashes`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * _power(np.arange(len(data)), _UP, _UP_BLOCK), out=sums[1:])
    return sums


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]`` for arrays of starts and ends."""
    return mix((sums[end] - sums[start]) * _power(start, _DOWN, _DOWN_BLOCK))


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all substrings of ``size`` bytes, in order; the same values as :func:`span_hashes`."""
    return mix((sums[size:] - sums[:-size]) * _power(np.arange(len(sums) - size), _DOWN, _DOWN_BLOCK))


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def texts(column: pa.Array):
    """Each text's UTF-8 bytes as a numpy array; a missing text is empty. ``column`` is binary."""
    for value in column:
        yield np.frombuffer(value.as_buffer(), np.uint8) if value.is_valid else np.empty(0, np.uint8)
