"""64-bit hashes of any substring of a byte string, from running sums."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit numbers evenly (the finish of splitmix64)."""
    values = values + np.uint64((salt * _BASE + 0x632BE59BD9B4E019) % (1 << 64))
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Substrings:
    """Hashes of substrings of ``data``: equal bytes give equal hashes, wherever they stand."""

    def __init__(self, data: bytes | np.ndarray):
        values = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        size = 1 << max(16, (len(values) + 1).bit_length())
        self._shift = _powers(_INVERSE, size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        scattered = mix(np.arange(1, 257, dtype=np.uint64))[values]
        np.cumsum(scattered * _powers(_BASE, size)[:len(values)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """A hash for each pair of a start and an end."""
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[:len(self._sums)][starts])
