"""Hashes of words and of word runs (shingles), the same on every worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

# Words a worker remembers at most; the memory is emptied beyond that.
REMEMBERED_WORDS = 250_000


def as_written(word: bytes) -> bytes:
    return word


def letters_and_digits(word: bytes) -> bytes:
    """The word in lower case without punctuation or symbols; empty if it has nothing else."""
    form = word.decode("utf-8", "replace").lower()
    return (form if form.isalnum() else "".join(filter(str.isalnum, form))).encode()


class WordHashes(dict):
    """64-bit hashes of a text's words, each distinct word hashed once.

    Words are what stands between ASCII white space.  ``normal`` maps a word to
    the form that is hashed; words whose form is empty are left out.
    """

    def __init__(self, normal: Callable[[bytes], bytes] = as_written):
        super().__init__()
        self.normal = normal

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        form = self.normal(word)
        value = self[word] = (xxhash.xxh64_intdigest(form) | 1) if form else 0
        return value

    def of(self, text: bytes) -> np.ndarray:
        words = text.split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        return hashes if self.normal is as_written else hashes[hashes != 0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, in text order; none if there are fewer words."""
    count = len(words) - width + 1
    if count < 1:
        return words[:0]
    total = words[:count].copy()
    for k in range(1, width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    return mixed(total)


def universal_hashes(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of ``count`` hash functions x -> a * x + b over 32 bits."""
    random = np.random.default_rng(seed)
    factors = random.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors[:, None], random.integers(0, 2**32, count, dtype=np.uint32)[:, None]
