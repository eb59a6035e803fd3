"""Licence notices in texts: phrases and identifier tags found in one pass, licence expressions evaluated.

An Aho-Corasick automaton looks for all notice phrases at once in the words of a text.  Where it meets an identifier
tag, the expression behind it (such as ``(MIT OR GPL-2.0-only) AND BSD-3-Clause``) is read by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sightrank.llm.arrow import map_rows

# Phrases that name a licence, and wording that stands in its text.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
WORDING = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAGS = ("spdx license identifier", "spdx license expression")

# What a licence asks of those who use the text, from nothing (0) to a permission of their own (1).
FREE, NOTICE, SHARE_CHANGES, SHARE_ALL, ASK = 0.1, 0.25, 0.5, 0.75, 1.0
OBLIGATIONS = {
    "agpl": SHARE_ALL, "apache": NOTICE, "bsd": NOTICE, "bsl": NOTICE, "cc": FREE, "cc-by": NOTICE, "cc-by-nc": ASK,
    "cc-by-nc-nd": ASK, "cc-by-nc-sa": ASK, "cc-by-nd": ASK, "cc-by-sa": SHARE_ALL, "epl": SHARE_CHANGES, "gpl": SHARE_ALL,
    "isc": NOTICE, "lgpl": SHARE_CHANGES, "mit": NOTICE, "mpl": SHARE_CHANGES, "other": ASK, "proprietary": ASK,
    "unlicense": FREE, "zlib": NOTICE,
}

# One may choose between licences joined by "or", and must keep those joined by "and"; an exception ("with") eases one.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
COMBINE = {"or": min, "and": max, "with": min}

_SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_COLON = re.compile(rb"[ \t:=\"']*")
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)", re.IGNORECASE)


def family(identifier: str) -> str:
    """The label of a licence identifier: its name without version, or ``other``."""
    name = re.sub(r"-?\d.*", "", identifier.lower()) if not identifier[0].isdigit() else identifier[1:].lower()
    return name if name in OBLIGATIONS else "other"


def evaluate(text: bytes, at: int = 0) -> tuple[list[str], float] | None:
    """Labels in the licence expression that begins at a place of a text, and what it asks for; None if there is none.

    Reads as far as the text is an expression: operands and operators must alternate.  An operator without a second
    operand is left out, and open parentheses are closed.
    """
    labels: list[str] = []
    values: list[float] = []
    waiting: list[str] = []

    def combine() -> None:
        right, left = values.pop(), values.pop()
        values.append(COMBINE[waiting.pop()](left, right))

    operand_next = True
    while found := _TOKEN.match(text, at):
        token, at = found[1].decode().lower(), found.end()
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and token != ")" and token not in PRECEDENCE:
            if waiting and waiting[-1] == "with":  # an exception, no licence
                values.append(SHARE_CHANGES)
            else:
                labels.append(family(token))
                values.append(OBLIGATIONS[labels[-1]])
            operand_next = False
        elif not operand_next and token in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                combine()
            waiting.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                combine()
            waiting.pop()
        else:
            break
    if not values:
        return None
    while operand_next and waiting.pop() == "(":
        pass
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            combine()
    return labels, values[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("name", NAMES), ("wording", WORDING), ("tag", dict.fromkeys(TAGS))):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, label, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def notices(text: str) -> tuple[int, list[dict]]:
    """Number of words of a text, and its licence notices in order of their ends.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII.  A notice has the ``kind`` name,
    wording or tag, its ``labels``, the ``word`` it starts at, its number of ``words`` and what it ``asks`` for.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = re.sub(b"  +", b" ", b" " + data.translate(_SPACED) + b" ").decode("latin-1")
    found, counted, at = [], 0, 0
    unread, n_read = _WORD.finditer(data), 0
    for end, (kind, label, length) in _automaton().iter(words):
        counted, at = counted + words.count(" ", at, end), end
        place = {"kind": kind, "labels": [label], "word": counted - length, "words": length}
        if kind == "tag":
            last, n_read = next(islice(unread, counted - n_read - 1, None)), counted
            if not (stated := evaluate(data, _COLON.match(data, last.end()).end())):
                continue
            place["labels"], place["asks"] = stated
        else:
            place["asks"] = OBLIGATIONS[label]
        found.append(place)
    return words.count(" ") - 1, found


def find_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, notices, score)`` of every document; null texts count as empty.

    ``score`` is what the strictest notice asks for: 0 without one, 1 if the text may not be used without permission.
    """
    def run(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            n_words, found = notices(text or "")
            yield doc_id, n_words, found, max((place["asks"] for place in found), default=0.0)

    return map_rows(docs.select("doc_id", "text"), run,
                    "doc_id long, n_words long, notices array<struct<kind: string, labels: array<string>, word: long, "
                    "words: long, asks: double>>, score double")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels of all documents; ``base`` columns cover the phrases that name a licence."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    named = found.withColumn("named", F.filter("notices", lambda place: place["kind"] == "name"))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.flatten(F.col(f"{places}.labels")))), ",")

    return named.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"), labels("named").alias("base_labels"), labels("notices").alias("labels"),
        "score", "notices")
