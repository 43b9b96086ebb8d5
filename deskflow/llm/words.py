"""Word hashes shared by the operations that compare word sequences."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_CACHED_WORDS = 500_000
# Odd 64-bit multiplier (the golden ratio) that combines word hashes.
_MIX = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hash of each word, remembered while the memory stays small."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < _CACHED_WORDS:
            self[word] = value
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, given the words' hashes.

    Equal runs have equal hashes; different runs share one with a chance of
    about one in 2**64. The result is empty when there are fewer words.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_MIX) + words[i:i + n]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))
