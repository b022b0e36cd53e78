"""Hashes of words and of runs of consecutive words, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of `length` consecutive items; empty if there are fewer.

    Runs of doubling length are joined to the wanted one, so the cost grows with its logarithm.
    """
    total = len(items) - length + 1
    if total <= 0:
        return np.empty(0, np.uint64)
    result, covered, block, size = None, 0, items, 1
    while True:
        if length & size:
            if result is None:
                result = block
            else:
                factor = np.uint64(pow(int(MULTIPLIER), size, 1 << 64))
                result = result[: len(block) - covered] * factor + block[covered : covered + len(result)]
            covered += size
        if covered == length:
            return mixed(result[:total])
        factor = np.uint64(pow(int(MULTIPLIER), size, 1 << 64))
        block = block[:-size] * factor + block[size:]
        size *= 2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every `width` consecutive ones; of all of them if there are fewer."""
    width, size = min(width, len(values)), 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values
