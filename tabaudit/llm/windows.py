"""Hashes of all fixed-length windows of a byte string, and anchors that equal windows have in common."""

from __future__ import annotations

import numpy as np

BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the polynomial hashes' high bits, which are the good ones, over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WindowHashes:
    """Polynomial hashes modulo 2 ** 64; powers are remembered up to the longest string so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def prefixes(self, data: bytes) -> np.ndarray:
        size = len(data) + 1
        if len(self.up) < size:
            self.up, self.down = powers(BASE, 2 * size), powers(INVERSE, 2 * size)
        values = SCRAMBLED[np.frombuffer(data, np.uint8)] * self.down[:len(data)]
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))

    def between(self, prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the strings from each start to its end."""
        return mixed((prefixes[end] - prefixes[start]) * self.up[start])

    def windows(self, prefixes: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the strings of ``length`` bytes at every position."""
        n = len(prefixes) - length
        return mixed((prefixes[length:] - prefixes[:n]) * self.up[:n])


SCRAMBLED = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` hashes the place of the least one, the leftmost if several are equal."""
    n = len(hashes) - width + 1
    keyed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(hashes) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[:len(hashes)] = keyed
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(after[:n], before[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
