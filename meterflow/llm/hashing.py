"""64-bit hashes of many parts of one byte string at once."""

from __future__ import annotations

import numpy as np

#: Longest byte string that can be hashed in one call.
LONGEST = 1 << 20

_RANDOM = np.random.default_rng(64)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(1, 1 << 62)) * 4 + 3
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over all others; different values stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def string_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each part from ``starts`` to before ``ends``; equal parts have equal hashes.

    The hash is a polynomial modulo 2^64 over random byte values. Running sums
    give that of any part, and a power of the base's inverse moves it to zero.
    """
    if not _POWERS:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(LONGEST + 1, base, dtype=np.uint64)
            factors[0] = 1
            _POWERS.append(np.cumprod(factors, dtype=np.uint64))
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[letters] * _POWERS[0][: len(letters)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS[1][starts])
