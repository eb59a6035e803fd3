"""Mixing sources to target weights: fixed-length blocks, drawn per output shard and joined by index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sightrank.llm.arrow import map_rows
from sightrank.llm.storage import saved
from sightrank.operators.joins import broadcast_if_small

BLOCK_WORDS = 64      # words of a block
SHARD_BLOCKS = 1024   # blocks of an output shard
MAX_REPEATS = 3       # times that a source may be used in full
BINS = 4096           # parts of a source whose word positions are summed apart
WORD = r"[^\x20\x09-\x0D]+"


def target_words(sizes: list[int], weights: list[float], repeats: int = MAX_REPEATS) -> list[float]:
    """Words that the mix takes from each source: all sizes shared by weight, no source above ``repeats`` times its size.

    What a source can't give is shared among the others by weight, until none is above its limit.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > repeats * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(repeats * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def source_plan(docs: DataFrame, weights: Iterable[float] = (1, 2, 3), block_words: int = BLOCK_WORDS) -> pd.DataFrame:
    """One row per source, by code point with null last: its size, target, blocks and the slots it gets in the mix.

    ``weights`` repeat along the sources.  The table holds sums only; it has as many rows as there are sources.
    """
    plan = docs.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    plan = plan.iloc[sorted(range(len(plan)), key=lambda i: (plan.source[i] is None, plan.source[i] or ""))]
    plan = plan.reset_index(drop=True)
    cycle = list(weights)
    sizes = [int(x) for x in plan.source_size]
    targets = target_words(sizes, [cycle[i % len(cycle)] for i in range(len(plan))])
    blocks = [-(-size // block_words) for size in sizes]
    return plan.assign(source_no=range(len(plan)), source_size=sizes, target=targets, blocks=blocks, slots=[
        round(t * b / s) if s else 0 for t, b, s in zip(targets, blocks, sizes)])


def placed(docs: DataFrame) -> DataFrame:
    """``(source_no, doc_id, size, start)``: where each document starts when a source's are laid end to end.

    Positions are summed within bins of a source and over bins, so that no task sees a whole source.
    """
    keys = ["source_no", "bin"]
    binned = docs.filter("size > 0").select("source_no", "doc_id", "size",
                                            F.pmod(F.xxhash64("doc_id"), F.lit(BINS)).alias("bin"))
    before = Window.partitionBy("source_no").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = binned.groupBy(keys).agg(F.sum("size").alias("words")).select(
        *keys, F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(keys).orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return binned.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(bins, keys).select(
        "source_no", "doc_id", "size", (F.col("start") + F.col("offset")).alias("start"))


def pack(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(source_no, block, doc_id, words)``: how many words of each document lie in which block of its source."""
    n = block_words
    blocks = F.explode(F.expr(f"sequence(start div {n}, (start + size - 1) div {n})")).alias("block")
    return placed(docs).select("*", blocks).select(
        "source_no", "block", "doc_id",
        F.expr(f"least(start + size, (block + 1) * {n}) - greatest(start, block * {n})").alias("words"))


def block_texts(docs: DataFrame, known: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(source_no, block, doc_ids, text)``: the blocks' words with one space between them, and whose they are."""
    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for source_no, doc_id, start, text in rows:
            words, at = text.encode("utf-8", "surrogatepass").split(), 0  # bytes split at ASCII white space only
            while at < len(words):
                block, inside = divmod(start + at, block_words)
                part = words[at:at + block_words - inside]
                yield source_no, block, inside, doc_id, b" ".join(part).decode("utf-8", "surrogatepass")
                at += len(part)

    starts = placed(known).select("source_no", "doc_id", "start")
    pieces = map_rows(docs.select("doc_id", "text").join(broadcast_if_small(saved(starts)), "doc_id").select(
        "source_no", "doc_id", "start", "text"), cut, "source_no int, block long, at int, doc_id long, text string")
    parts = F.sort_array(F.collect_list(F.struct("at", "doc_id", "text")))
    return pieces.groupBy("source_no", "block").agg(parts.alias("parts")).select(
        "source_no", "block", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", " ").alias("text"))


def _split(left: np.ndarray, draws: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``draws`` blocks, drawn without replacement, fall on each source with ``left`` blocks to place."""
    total = int(left.sum())
    if total < 10**9:
        return rng.multivariate_hypergeometric(left, draws, method="marginals")
    share = left * (draws / total)  # chance moves a count this large by less than a 10,000th part
    got = np.minimum(np.floor(share).astype(np.int64), left)
    rest = np.argsort(got - share, kind="stable")
    got[rest[:draws - int(got.sum())]] += 1
    return got


def shard_counts(shard: int, slots: np.ndarray, shard_blocks: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of each source in a shard, and in all shards before it.

    The counts of a shard are multinomial, given that all shards together use ``slots`` exactly.
    They are drawn by halving the range of shards, each half with its own seed, so that any
    task finds any shard's counts alone, and a lost task draws the same again.
    """
    low, high = 0, -(-int(slots.sum()) // shard_blocks)
    left, before = slots.astype(np.int64), np.zeros(len(slots), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        first = _split(left, (middle - low) * shard_blocks, np.random.default_rng([seed, low, high]))
        if shard < middle:
            left, high = first, middle
        else:
            left, before, low = left - first, before + first, middle
    return left, before


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``0 .. size - 1``, chosen by ``key``, sends each index.

    A Feistel network permutes a power of four that covers ``size``; values outside go through it again.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def draw_slots(spark: SparkSession, plan: pd.DataFrame, shard_blocks: int = SHARD_BLOCKS, seed: int = 7) -> DataFrame:
    """The mix as ``(shard, slot, source_no, block)``: which block of which source stands at every slot of a shard."""
    slots, blocks = plan.slots.to_numpy(np.int64), plan.blocks.to_numpy(np.int64)

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(s) for frame in frames for s in frame.id):
            counts, before = shard_counts(shard, slots, shard_blocks, seed)
            source = np.repeat(np.arange(len(counts)), counts)
            block = np.empty(len(source), np.int64)
            for s in np.flatnonzero(counts):
                turn = np.arange(before[s], before[s] + counts[s])
                lap, at = turn // blocks[s], turn % blocks[s]
                got = np.empty(len(turn), np.int64)
                for one in np.unique(lap):  # every pass over a source has its own order
                    got[lap == one] = permuted(at[lap == one], int(blocks[s]), (seed * 1_000_003 + int(s)) * 1_000_003 + int(one))
                block[source == s] = got
            order = np.random.default_rng([seed, shard]).permutation(len(source))
            yield pd.DataFrame({"shard": shard, "slot": np.arange(len(source)), "source_no": source[order],
                                "block": block[order]})

    shards = -(-int(slots.sum()) // shard_blocks)
    return spark.range(shards).mapInPandas(draw, "shard long, slot long, source_no int, block long")


def numbered(docs: DataFrame, plan: pd.DataFrame) -> DataFrame:
    """``docs`` with the plan's row of their source; the plan has one small row per source."""
    table = docs.sparkSession.createDataFrame(
        plan[["source", "source_no", "source_size", "target"]].astype(object).values.tolist(),
        "source string, source_no int, source_size long, target double")
    return docs.join(F.broadcast(table).withColumnRenamed("source", "plan_source"),
                     F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _planned(docs: DataFrame) -> tuple[DataFrame, pd.DataFrame]:
    """Sizes of the documents beside their source's row of the plan, and the plan."""
    sized = saved(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")))
    plan = source_plan(sized)
    return numbered(sized, plan), plan


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Per document its ``size``, its source's ``source_size`` and ``target``, and the words ``taken`` by the mix.

    Documents without words are taken 0 times.  Rows that repeat a ``doc_id`` share what is taken of it.
    An empty table gives no rows.
    """
    known, plan = _planned(docs)
    uses = draw_slots(docs.sparkSession, plan).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses"))
    taken = pack(known).join(uses.hint("merge"), ["source_no", "block"]).groupBy("doc_id").agg(
        F.sum(F.col("words") * F.col("uses")).alias("taken"))
    return known.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_blocks(docs: DataFrame) -> DataFrame:
    """The mix itself: ``(shard, slot, source_no, doc_ids, text)``, one block of text at every slot of every shard."""
    known, plan = _planned(docs)
    slots = draw_slots(docs.sparkSession, plan)
    return block_texts(docs, known).join(slots.hint("merge"), ["source_no", "block"]).select(
        "shard", "slot", "source_no", "doc_ids", "text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``mixed_documents`` of all documents, sources weighted 1, 2, 3 in turn."""
    return mixed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
