"""Hashes of words and word shingles, many at a time."""

from __future__ import annotations

import numpy as np
import xxhash

# Words whose hashes a task remembers; beyond this it starts afresh.
REMEMBERED = 1_000_000


class WordHashes(dict):
    """The XXH64 of each word (bytes), computed once per word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly, each to one of its own."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` neighbouring words, given the words' hashes in order."""
    runs = len(hashes) - width + 1
    total = hashes[:runs]
    for i in range(1, width):
        total = mix(total + np.uint64(i)) + hashes[i : i + runs]
    return mix(total)
