"""Sets of word n-grams as sorted 64-bit hashes, computed over a text's bytes at once."""

from __future__ import annotations

import hashlib

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Fixed random values: one a byte, and odd factors for places in a run.
_random = np.random.default_rng(20_240_229)
BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
FACTORS = _random.integers(0, 2**64, 16, np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C13)


class Powers:
    """Powers of the base and of its inverse modulo 2^64, as many as texts need."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, length: int) -> None:
        if length > len(self.up):
            size = 2 * length
            inverse = np.uint64(pow(int(BASE), -1, 2**64))
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, factor, np.uint64)]))
                for factor in (BASE, inverse)
            )


_powers = Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of each value over all 64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word between ASCII white space, A to Z read as lower case."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    _powers.grow(len(data) + 1)
    edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * _powers.up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers.down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbours."""
    count = len(values) - width + 1
    return mixed(sum(values[i : i + count] * FACTORS[i] for i in range(width)))


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """The distinct shingles in ascending order; a shorter text is one shingle as a whole."""
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(run_hashes(words, min(width, len(words))))


def digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8
