"""Document fingerprints that subtract: invertible Bloom lookup tables of paragraph digests.

A table has three rows of cells.  Every paragraph adds 1 and its digest to one cell of each row.  Subtracting
the tables of two versions cancels the paragraphs they share; cells left with one paragraph give up its
digest, which frees further cells, until all differing digests are known.  Cells also add up checksums of
their digests, which tell a single one from a mixture.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from sightrank.llm.arrow import map_rows
from sightrank.llm.shingles import mixed

PART_CHARS = 150     # longer paragraphs are cut into parts of so many characters
SMALLEST = 4         # cells in a row of the smallest table
CELLS_PER_DIGEST = 1.8   # below 1.22 peeling fails, and close above it takes many rounds
MOST_FILLED = 0.8        # share of cells in use beyond which a subtracted table isn't worth peeling
ROWS = np.array([[1], [2], [3]], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
CELL = np.dtype([("count", "<i4"), ("key", "<u8"), ("check", "<u4")])


def paragraphs(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Lines of a text that hold more than white space, long ones in parts of ``part_chars`` from their start."""
    for line in text.split("\n"):
        if line and not line.isspace():
            yield from (line[at:at + part_chars] for at in range(0, len(line), part_chars))


def digests(text: str) -> np.ndarray:
    """A 64-bit digest of each paragraph; the second and later copies of one have digests of their own."""
    raw = b"".join(hashlib.blake2b(part.encode("utf-8", "surrogatepass"), digest_size=8).digest() for part in paragraphs(text))
    values = np.frombuffer(raw, "<u8")
    while (copy := _copy_numbers(values)).any():
        values = np.where(copy, mixed(values + copy), values)
    return values


def _copy_numbers(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand before it."""
    order = np.argsort(values, kind="stable")
    place, ordered = np.arange(len(values)), values[order]
    first = np.maximum.accumulate(np.where(np.diff(ordered, prepend=ordered[:1] + np.uint64(1)) != 0, place, 0))
    numbers = np.empty(len(values), np.uint64)
    numbers[order] = place - first
    return numbers


def _checksum(values: np.ndarray) -> np.ndarray:
    return (mixed(values) >> np.uint64(32)).astype(np.uint32)


class Table:
    """Three rows of ``size`` cells: how many paragraphs each holds, and their digests and checksums XORed."""

    def __init__(self, counts: np.ndarray, keys: np.ndarray, checks: np.ndarray):
        self.counts, self.keys, self.checks, self.size = counts, keys, checks, len(counts) // 3

    @staticmethod
    def of(keys: np.ndarray, size: int) -> Table:
        table = Table(np.zeros(3 * size, np.int64), np.zeros(3 * size, np.uint64), np.zeros(3 * size, np.uint32))
        table.change(keys, np.ones(len(keys), np.int64))
        return table

    def change(self, keys: np.ndarray, signs: np.ndarray) -> None:
        """Add digests, or with sign -1 take them out; each row spreads them in its own way."""
        cells = (mixed(keys + ROWS) & np.uint64(self.size - 1)).astype(np.int64)
        cells += np.array([[0], [self.size], [2 * self.size]])
        cells = cells.ravel()
        np.add.at(self.counts, cells, np.concatenate((signs, signs, signs)))
        np.bitwise_xor.at(self.keys, cells, np.concatenate((keys, keys, keys)))
        np.bitwise_xor.at(self.checks, cells, np.tile(_checksum(keys), 3))

    def minus(self, other: Table) -> Table:
        return Table(self.counts - other.counts, self.keys ^ other.keys, self.checks ^ other.checks)

    def peel(self) -> np.ndarray | None:
        """All digests in a (subtracted) table, or None if it holds too many to tell apart.  Empties the table."""
        found = []
        for _ in range(len(self.counts) + 1):
            single = np.flatnonzero(np.abs(self.counts) == 1)
            single = single[_checksum(self.keys[single]) == self.checks[single]]
            if not len(single):
                break
            single = single[self.keys[single].argsort()]  # a digest may stand alone in several rows
            keys = self.keys[single]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            found.append(keys[new])
            self.change(keys[new], -self.counts[single[new]])
        if self.counts.any() or self.keys.any():
            return None
        return np.concatenate(found) if found else np.empty(0, np.uint64)

    def copy(self) -> Table:
        return Table(self.counts.copy(), self.keys.copy(), self.checks.copy())

    def resized(self, size: int) -> Table:
        """The same digests in rows of ``size`` cells: halves of a larger table add up to a smaller one."""
        if self.size < size:
            return Table.of(self.copy().peel(), size)
        shape = (3, self.size // size, size)
        return Table(self.counts.reshape(shape).sum(axis=1).ravel(),
                     np.bitwise_xor.reduce(self.keys.reshape(shape), axis=1).ravel(),
                     np.bitwise_xor.reduce(self.checks.reshape(shape), axis=1).ravel())

    def text(self) -> str:
        cells = np.empty(len(self.counts), CELL)
        cells["count"], cells["key"], cells["check"] = self.counts, self.keys, self.checks
        return base64.b64encode(cells.tobytes()).decode()

    @staticmethod
    def read(text: str) -> Table:
        cells = np.frombuffer(base64.b64decode(text), CELL)
        return Table(cells["count"].astype(np.int64), cells["key"].copy(), cells["check"].copy())


@lru_cache(maxsize=8)
def fingerprint(text: str) -> str:
    """The text's table, as Base64: the smallest from which all its digests can be recovered, in powers of two."""
    keys, size = digests(text), SMALLEST
    while 3 * size < CELLS_PER_DIGEST * len(keys):
        size *= 2
    while (table := Table.of(keys, size)).copy().peel() is None:
        size *= 2
    return table.text()


def differing(one: str, other: str) -> tuple[np.ndarray, int]:
    """Digests of the paragraphs that only one of two fingerprinted texts has, and the paragraphs of both.

    Tables are subtracted at the smaller one's size; if peeling fails, again at twice the size.
    """
    a, b = Table.read(one), Table.read(other)
    total, size = int(a.counts[:a.size].sum() + b.counts[:b.size].sum()), min(a.size, b.size)
    while True:
        rest = a.resized(size).minus(b.resized(size))
        found = None if np.count_nonzero(rest.keys) > MOST_FILLED * len(rest.keys) else rest.peel()
        if found is not None:
            return found, total
        size *= 2


def likeness(one: str, other: str) -> float:
    """Share of the paragraphs of two fingerprinted texts that both have: 1 for equal texts, also empty ones."""
    if one == other:
        return 1.0
    found, total = differing(one, other)
    return 1 - len(found) / total if total else 1.0


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of each ``text`` and its ``edited`` version, and how alike they and the ``next`` text are.

    Takes ``(doc_id, text, edited, next)``; null texts count as empty.  Returns ``(doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``.
    """
    def run(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, edited, following in rows:
            text, edited = text or "", edited or ""
            own, changed = fingerprint(text), fingerprint(edited)
            yield (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
                   likeness(own, changed), likeness(own, fingerprint(following or "")))

    return map_rows(versions.select("doc_id", "text", "edited", "next"), run,
                    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                    "near_edited double, near_next double")
