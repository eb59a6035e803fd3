"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

CHUNK = 1 << 20   # bytes hashed in one go; texts are cut between words
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Bytes that belong to words, when only white space parts them, and when all ASCII punctuation does.
BETWEEN_SPACES = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
LETTERS_AND_DIGITS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over the result."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))[_LOWER]  # A-Z count as a-z


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
    up, down = np.cumprod(np.repeat(both, size, axis=1), axis=1)
    return up, down


def word_hashes(text: str, in_word: np.ndarray = BETWEEN_SPACES) -> np.ndarray:
    """A 64-bit hash of every word in order; ASCII letters count alike in either case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    found, at = [], 0
    while at < len(data):
        end = min(at + CHUNK, len(data))
        while end < len(data) and in_word[data[end]]:
            rest = in_word[data[end:end + CHUNK]]
            end += len(rest) if rest.all() else int(rest.argmin())
        part = data[at:end]
        up, down = _powers(1 << max(10, (len(part) - 1).bit_length()))
        edges = np.flatnonzero(np.diff(in_word[part], prepend=False, append=False))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * up[:len(part)], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        found.append(mixed((sums[ends] - sums[starts]) * down[starts]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; a shorter text is one run, and one without words has none."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + words[i:i + len(runs)]
    return mixed(runs)
