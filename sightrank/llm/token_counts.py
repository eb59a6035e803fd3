"""Token counts of a corpus for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

import re

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sightrank.llm.storage import saved
from sightrank.llm.vocabulary import encoding, read_ranks

# Lengths summed in one window; the totals of these groups are summed in a second, much smaller one.
LENGTHS_PER_GROUP = 4096


# White space as the vocabulary's split pattern knows it; the pattern itself fails on runs of about a million.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def count_tokens(text: str, encoder: tiktoken.Encoding) -> int:
    """Tokens of a text.  A very long gap is one piece, but for its last character if a word follows."""
    total, start = 0, 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        total += len(encoder.encode_ordinary(text[start:gap.start()])) + gap_tokens(text[gap.start():end], encoder)
        start = end
    return total + len(encoder.encode_ordinary(text[start:]))


def gap_tokens(gap: str, encoder: tiktoken.Encoding) -> int:
    """Tokens of one piece of white space, which isn't split before its bytes are merged."""
    return len(encoder._encode_single_piece(gap.encode()))


def token_length(text: Column | str, ranks: bytes) -> Column:
    """Number of tokens of a text under the vocabulary; null and empty texts have 0."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = encoding(ranks)
        return texts.map(lambda text: count_tokens(text, encoder) if text else 0).astype("int64")

    return count(text)


def length_histogram(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``(n_tokens, documents)``: how many documents have each encoded length."""
    return docs.select(token_length(docs[text], ranks).alias("n_tokens")).groupBy("n_tokens").agg(
        F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What every occurring length means as a context limit.

    Per length ``n_tokens``: ``documents`` of exactly that length, ``documents_over`` it,
    ``tokens_over`` (all tokens of those longer documents), ``total_tokens`` of the corpus,
    ``truncated_tokens`` (what is left when every document is cut at this limit) and
    ``quantile`` (share of documents that fit).  A limit L between two lengths keeps
    ``truncated_tokens`` of the length below plus its ``documents_over`` times the difference.
    An empty histogram gives no rows.
    """
    rows = histogram.withColumn("group", F.expr(f"n_tokens div {LENGTHS_PER_GROUP}"))
    tokens = F.col("n_tokens") * F.col("documents")
    groups = rows.groupBy("group").agg(F.sum("documents").alias("group_documents"), F.sum(tokens).alias("group_tokens"))
    longer, every = Window.orderBy(F.desc("group")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    groups = groups.select(
        "group",
        F.coalesce(F.sum("group_documents").over(longer), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("group_tokens").over(longer), F.lit(0)).alias("later_tokens"),
        F.sum("group_documents").over(every).alias("total_documents"),
        F.sum("group_tokens").over(every).alias("total_tokens"))
    within = Window.partitionBy("group").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.coalesce(F.sum("documents").over(within), F.lit(0)) + F.col("later_documents")
    over_tokens = F.coalesce(F.sum(tokens).over(within), F.lit(0)) + F.col("later_tokens")
    return rows.join(groups, "group").select(
        "n_tokens", "documents", over.alias("documents_over"), over_tokens.alias("tokens_over"), "total_tokens",
        "total_documents").select(
        "n_tokens", "documents", "documents_over", "tokens_over", "total_tokens",
        (F.col("total_tokens") - F.col("tokens_over") + F.col("documents_over") * F.col("n_tokens")).alias(
            "truncated_tokens"),
        (1 - F.col("documents_over") / F.col("total_documents")).alias("quantile"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``context_limits`` of all documents under the public 50k byte vocabulary."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return context_limits(saved(length_histogram(docs, read_ranks())))
