"""Word shingles of a text as 64-bit hashes, computed with numpy.

A word is a run of characters other than ASCII white space, with A-Z
lower-cased. Two different shingles share a hash with probability 2**-64.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
CACHED_WORDS = 300_000

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class WordHashes(dict):
    """Hashes of the words seen by a task; emptied when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8 bytes with A-Z lower-cased."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits, so that the smallest hashes are a random sample."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, known: WordHashes | None = None) -> np.ndarray:
    """Sorted distinct hashes (uint64) of the text's five-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none. ``known`` remembers the hashes of words between texts.
    """
    words = ascii_words(text)
    if not words:
        return np.empty(0, dtype=np.uint64)
    known = WordHashes() if known is None else known
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(len(words), SHINGLE_WORDS)
    count = len(words) - width + 1
    total = np.full(count, SHINGLE_WORDS - width, dtype=np.uint64)
    for i in range(width):
        total += hashes[i:i + count] * _MULTIPLIERS[i]
    return np.unique(_mix(total))
