"""MD5 of many short messages at once, for tables that take several digests per row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SINES = np.floor(np.abs(np.sin(np.arange(1, 65))) * 2**32).astype(np.uint32)
_SHIFTS = np.array([7, 12, 17, 22] * 4 + [5, 9, 14, 20] * 4 + [4, 11, 16, 23] * 4 + [6, 10, 15, 21] * 4, np.uint32)
_BACK = np.uint32(32) - _SHIFTS
_START = np.array([0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476], np.uint32)

# Bytes of a text whose message fits one block of 64, beside a mark of its end and its length.
LONGEST_IN_ONE_BLOCK = 55


def _mixed(state: list[np.ndarray], words: dict[int, np.ndarray]) -> list[np.ndarray]:
    """The state of RFC 1321 after one more block, given by those of its 16 ``words`` that are not 0 in all messages."""
    a, b, c, d = (one.copy() for one in state)
    f, turned = np.empty_like(a), np.empty_like(a)
    for i in range(64):
        if i < 16:
            g = i
            np.bitwise_xor(c, d, out=f)
            f &= b
            f ^= d
        elif i < 32:
            g = (5 * i + 1) % 16
            np.bitwise_xor(b, c, out=f)
            f &= d
            f ^= c
        elif i < 48:
            g = (3 * i + 5) % 16
            np.bitwise_xor(b, c, out=f)
            f ^= d
        else:
            g = 7 * i % 16
            np.invert(d, out=f)
            f |= b
            f ^= c
        f += a
        f += _SINES[i]
        if g in words:
            f += words[g]
        np.left_shift(f, _SHIFTS[i], out=turned)
        f >>= _BACK[i]
        f |= turned
        f += b
        a, d, c, b, f = d, c, b, f, a
    return [one + other for one, other in zip(state, (a, b, c, d))]


def _padded(texts: pa.Array, width: int) -> np.ndarray:
    """The bytes of each text, a row of ``width`` filled up with zeros."""
    padded = pc.ascii_rpad(texts, width=width, padding="\0")
    return np.frombuffer(padded.buffers()[2], np.uint8, len(texts) * width).reshape(len(texts), width)


def _words(texts: pa.Array, blocks: int = 1) -> np.ndarray:
    """The messages that MD5 makes of texts: a row for each word, a column for each text."""
    sizes = np.asarray(pc.binary_length(texts), np.int64)
    messages = _padded(texts, 64 * blocks).copy()
    messages[np.arange(len(texts)), sizes] = 0x80
    words = np.ascontiguousarray(messages.view("<u4").T)
    words[-2] = 8 * sizes
    return words


@dataclass
class OneBlock:
    """Messages of one block each, by the words that are not 0 in all of them."""

    words: dict[int, np.ndarray]
    count: int

    def __len__(self) -> int:
        return self.count


def with_endings(texts: pa.Array, endings: list[str]) -> Iterator[pa.Array | OneBlock]:
    """All texts with the first of some ASCII endings, then all with the second and so on, for ``first_64_bits``.

    What follows a text in its message depends on its size alone, so the texts themselves are laid out only once.
    """
    sizes = np.asarray(pc.binary_length(texts), np.int64)
    if not len(texts) or sizes.max() + max(map(len, endings)) > LONGEST_IN_ONE_BLOCK:
        yield from (pc.binary_join_element_wise(texts, ending, "") for ending in endings)
        return
    starts = np.ascontiguousarray(_padded(texts, 64).view("<u4").T)
    lengths = range(sizes.min(), sizes.max() + 1)
    rests = _words(pa.array(["\0" * length + ending for ending in endings for length in lengths]))
    used = [g for g in range(16) if starts[g].any() or rests[g].any()]
    for at in range(0, len(endings) * len(lengths), len(lengths)):
        yield OneBlock({g: starts[g] | rests[g, at + sizes - lengths.start] for g in used}, len(texts))


def _digested(blocks: Iterable[dict[int, np.ndarray]], count: int) -> np.ndarray:
    state = [np.full(count, word) for word in _START]
    for words in blocks:
        state = _mixed(state, words)
    high, low = (word.byteswap().astype(np.uint64) for word in state[:2])
    return (high << np.uint64(32)) | low


def first_64_bits(texts: pa.Array | OneBlock) -> np.ndarray:
    """The MD5 of each text: its first 16 hex digits as a number."""
    if isinstance(texts, OneBlock):
        return _digested([texts.words], len(texts))
    found = np.empty(len(texts), np.uint64)
    blocks = (np.asarray(pc.binary_length(texts), np.int64) + 8) // 64 + 1
    for count in np.unique(blocks):
        rows = np.flatnonzero(blocks == count)
        words = _words(texts.take(pa.array(rows)), int(count))
        found[rows] = _digested(({g: word for g, word in enumerate(words[at:at + 16]) if word.any()}
                                 for at in range(0, len(words), 16)), len(rows))
    return found
