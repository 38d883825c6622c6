"""Hashed words of many texts at once, with numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
A word's 64-bit hash stands for it; two different words share one with a
chance of about 1 in 10^19.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2^64, and of its inverse."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The hash of one hashed thing followed by another."""
    return mixed(a * np.uint64(0xD6E8FEB86659FD93) + b)


def prefix_hashes(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Sums from which the hash of any stretch of ``data`` follows; see ``stretch_hashes``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[0], out=out[1:])
    return out


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``starts`` to ``ends``; equal stretches hash alike wherever they lie."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and where each text's words begin among them (one entry more than texts)."""
    inside = ~_IS_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True  # words do not cross texts
    after = np.zeros(len(data) + 1, bool)
    after[1:] = inside
    starts = np.flatnonzero(inside & (~after[:-1] | breaks[:-1]))
    before = np.zeros(len(data) + 1, bool)
    before[:-1] = inside
    ends = np.flatnonzero(inside & (~before[1:] | breaks[1:])) + 1
    return stretch_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, offsets)
