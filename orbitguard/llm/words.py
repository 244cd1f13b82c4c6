"""Words and word shingles of UTF-8 text, as 64-bit hashes in numpy arrays.

Texts stay bytes: ASCII case and separators are bytes of their own in UTF-8,
so one ``translate`` and one ``split`` find the words of a whole text.
"""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# ASCII letters and digits and every non-ASCII byte belong to words; the rest separates them.
ALPHANUMERIC = bytes(LOWER[c] if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; none for a null text."""
    return text.translate(LOWER).split() if text else []


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(ALPHANUMERIC).split() if text else []


class WordHashes(dict):
    """Stable 64-bit hashes of words; remembers at most ``limit`` of them."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` successive words, in text order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[k : k + n]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle of all its words."""
    return np.unique(shingles(hashes, min(size, max(1, len(hashes)))))
