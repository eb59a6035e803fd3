"""Language identification by cross-parsing: how few known phrases of each language a text falls into."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sightrank.llm.arrow import map_rows

SAMPLE_DOCS = 96      # documents per language that the models learn from, and
SAMPLE_CHARS = 320    # characters of each: about 30,000 in all
SYMBOLS = 64          # 0 ends a piece, 1 separates words, the last is any letter the samples lack
PIECE = 256           # symbols parsed in one go
LANES = 8192          # pieces parsed side by side
UNKNOWN = "und"


@dataclass
class LanguageModels:
    """A symbol for every code point, and for every language the transitions of its parser."""
    languages: list[str]
    symbols: np.ndarray
    parsers: list[np.ndarray]


def symbol_table(texts: Iterable[str]) -> np.ndarray:
    """The symbol of each code point: one each for the commonest letters, one for other letters, one for the rest."""
    letters = Counter(c for text in texts for c in text.lower() if c.isalpha())
    table = np.fromiter((SYMBOLS - 1 if chr(i).isalpha() else 1 for i in range(0x110000)), np.uint8, 0x110000)
    for i, (letter, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:SYMBOLS - 3]):
        table[ord(letter)] = i + 2
    return table


def symbols_of(text: str, table: np.ndarray) -> np.ndarray:
    """The symbols of a lower-cased text, with one separator between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = table[codes]
    gap = symbols == 1
    gap[1:] &= gap[:-1].copy()
    gap[:1] = False
    return symbols[~gap]


def suffix_automaton(symbols: Iterable[int]) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the automaton that reads every substring of ``symbols``; -1 where none is."""
    symbols = [int(s) for s in symbols]
    step = np.full((2 * len(symbols) + 2, SYMBOLS), -1, np.int32)
    link, length, last, states = [-1], [0], 0, 1
    for symbol in symbols:
        new, states = states, states + 1
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and step[at, symbol] < 0:
            step[at, symbol] = new
            at = link[at]
        if at >= 0:
            old = int(step[at, symbol])
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy, states = states, states + 1
                step[copy] = step[old]
                length.append(length[at] + 1)
                link.append(link[old])
                while at >= 0 and step[at, symbol] == old:
                    step[at, symbol] = copy
                    at = link[at]
                link[old] = link[new] = copy
        last = new
    return step[:states]


def phrase_parser(automaton: np.ndarray) -> np.ndarray:
    """The automaton as a parser that never stops: ``2 * next state + 1`` where the longest match ends.

    A symbol that can't extend the match begins the next phrase.  Symbol 0, after the end of a text, costs nothing.
    """
    start = np.maximum(automaton[0], 0)
    parser = np.where(automaton >= 0, automaton * 2, start * 2 + 1).astype(np.int32)
    parser[:, 0] = 0
    return parser.ravel()


def phrases(pieces: np.ndarray, parser: np.ndarray) -> np.ndarray:
    """Phrases in each column of ``pieces`` (symbols down, pieces across)."""
    state, count = np.zeros(pieces.shape[1], np.int32), np.ones(pieces.shape[1], np.int32)
    for row in pieces:
        state *= SYMBOLS
        state += row
        np.take(parser, state, out=state)
        count += state & 1
        state >>= 1
    return count


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> LanguageModels:
    """Models of every non-null ``lang`` in ``labelled``, from a bounded sample.

    Per language the sample is ``sample_chars`` characters from each of ``sample_docs`` different texts, both
    chosen by a hash of the text, so that the same rows always give the same models.
    """
    pick = F.xxhash64("text")
    start = F.pmod(pick, F.greatest(F.length("text") - sample_chars, F.lit(1))).cast("int") + 1
    known = labelled.filter("lang is not null and text is not null").select("lang", "text", pick.alias("pick"))
    picks = known.select("lang", "pick").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("pick"))).filter(F.col("place") <= sample_docs)
    chosen = known.join(F.broadcast(picks), ["lang", "pick"]).select(
        "lang", "pick", F.substr("text", start, F.lit(sample_chars)).alias("part")).dropDuplicates(["lang", "pick"])
    samples: dict[str, list[str]] = {}
    for lang, part in sorted(chosen.select("lang", "part").collect()):
        samples.setdefault(lang, []).append(part)
    table = symbol_table(part for parts in samples.values() for part in parts)
    return LanguageModels(list(samples), table, [
        phrase_parser(suffix_automaton(symbols_of("\n".join(parts), table))) for parts in samples.values()])


def judge(texts: list[str | None], models: LanguageModels) -> Iterator[tuple[str, float]]:
    """``(language, score)`` of each text, parsed whole in pieces of ``PIECE`` symbols."""
    read = [symbols_of(text or "", models.symbols) for text in texts]
    known = [i for i, symbols in enumerate(read) if len(symbols) > 1 or (len(symbols) and symbols[0] > 1)]
    result = [(UNKNOWN, 0.0)] * len(texts)
    if known and models.languages:
        counts = [-(-len(read[i]) // PIECE) for i in known]
        first = np.cumsum([0] + counts[:-1])
        flat = np.zeros((sum(counts), PIECE), np.uint8)
        for i, at, n in zip(known, first, counts):
            flat[at:at + n].ravel()[:len(read[i])] = read[i]
        pieces = np.ascontiguousarray(flat.T)
        found = np.array([np.add.reduceat(phrases(pieces, parser), first) for parser in models.parsers])
        best = found.argmin(axis=0)
        ordered = np.sort(found, axis=0)
        second = ordered[1] if len(ordered) > 1 else 2 * ordered[0]
        for i, lang, score in zip(known, best, 1 - ordered[0] / second):
            result[i] = (models.languages[lang], float(score))
    return iter(result)


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, read from ``text`` alone.

    The language whose text yields the fewest phrases wins, the first by name among equals; the score is
    the share of phrases it saves against the next best.  Texts that are null or hold no letter are
    ``und`` with score 0, and so is everything if no language was learned.
    """
    names = [name for name in docs.columns if name not in ("lang_pred", "score")]
    place = names.index("text")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, pieces = [], 0
        for row in rows:
            held.append(row)
            pieces += len(row[place] or "") // PIECE + 1
            if pieces >= LANES:
                yield from done(held)
                held, pieces = [], 0
        yield from done(held)

    def done(held: list[tuple]) -> Iterator[tuple]:
        for row, answer in zip(held, judge([row[place] for row in held], models)):
            yield *row, *answer

    kept = docs.select(names)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return map_rows(kept, run, f"{ddl}, lang_pred string, score double")


def held_out() -> F.Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), learn(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
