"""Secrets in texts: credential patterns, and random strings that a tokenizer cannot shorten."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from sightrank.llm.arrow import map_rows
from sightrank.llm.vocabulary import encoding, read_ranks

KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")

# Strings judged by their tokens: unbroken runs long enough to hold a key.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
# A random string has at most so many characters per token; names and words have more.
MAX_CHARS_PER_TOKEN = 2.0
# Known digests and identifiers: hexadecimal of a digest's length, and UUIDs.
KNOWN = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})")
# Names made of words and short numbers, such as dates: only their letters can hold a key.
NAME = re.compile(r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++(?![A-Za-z])|[+/_=-]++)++")
LETTERS = re.compile(r"[A-Za-z]+")
KEY_CHARS = 16


def base_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """``(start, kind, end)`` of credential assignments, access keys and long hexadecimal runs.

    Matches are the leftmost non-overlapping ones of each kind; an assigned value has 12
    characters or more, an access key 18, a hexadecimal run 16.
    """
    for m in ASSIGNMENT.finditer(text):
        if m.end(1) - m.start(1) >= 12:
            yield m.start(), 0, m.end()
    for m in ACCESS_KEY.finditer(text):
        if m.end() - m.start() >= 18:
            yield m.start(), 1, m.end()
    for m in HEX_RUN.finditer(text):
        yield m.start(), 2, m.end()


def random_spans(text: str, ranks: bytes,
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> Iterator[tuple[int, int, int]]:
    """``(start, kind, end)`` of strings with few characters per token that are no known digest or identifier."""
    for m in CANDIDATE.finditer(text):
        found = m.group()
        if KNOWN.fullmatch(found):
            continue
        if NAME.fullmatch(found):
            words = LETTERS.findall(found)
            if sum(map(len, words)) < KEY_CHARS:
                continue
            found = "_".join(words)
        if len(found) <= max_chars_per_token * len(encoding(ranks).encode_ordinary(found)):
            yield m.start(), 3, m.end()


def _joined(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, ranks: bytes, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Spans of secrets in every text of ``docs`` (``doc_id``, ``text``), one row per document.

    ``n_assign``, ``n_access`` and ``n_hex`` count the pattern spans, ``n_random`` the strings found by
    token efficiency.  ``spans`` lists all of them as ``kind:start:end``, in code points with the end
    exclusive, by start and then kind; ``base_sha256`` is the digest of the pattern spans written the
    same way.  Null and empty texts have no spans.
    """
    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            base = sorted(base_spans(text or ""))
            more = list(random_spans(text or "", ranks, max_chars_per_token))
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            yield (doc_id, *counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + more)),
                   len(more))

    return map_rows(docs.select("doc_id", "text"), scan, "doc_id long, n_assign long, n_access long, n_hex long, "
                                                         "base_sha256 string, spans string, n_random long")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``find_secrets`` of all documents under the public 50k byte vocabulary."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks())
