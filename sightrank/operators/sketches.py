"""Compact summaries for approximate counting at scale.

* Count-min sketch: ``depth`` hash rows of ``width`` counters, built as one
  aggregation (partial per task, so each task sends at most depth*width
  counters).  Estimates never undercount; with width = ceil(e / eps) the
  overcount is at most eps * total with probability 1 - exp(-depth).
* Misra-Gries summary: per task, exact counts are pruned to the ``k``
  largest after subtracting the (k+1)-th, which bounds the undercount of
  every key by rows / (k + 1).  Summaries of all tasks merge by addition
  with the same bound, so the shuffle carries at most k rows per task
  whatever the number of distinct keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType



def sketch_width(eps: float) -> int:
    return int(math.ceil(math.e / eps))


def _buckets(keys: Sequence[str], depth: int, width: int, seed: int):
    return F.explode(
        F.array(*[
            F.struct(
                F.lit(j).alias("__row"),
                F.pmod(F.xxhash64(F.lit(seed + j), *[F.col(k) for k in keys]), F.lit(width)).alias("__bucket"),
            )
            for j in range(depth)
        ])
    )


def count_min_sketch(df: DataFrame, keys: Sequence[str], eps: float, depth: int, seed: int = 0) -> DataFrame:
    """The sketch as a table (__row, __bucket, __count) of at most depth * width rows."""
    width = sketch_width(eps)
    return (
        df.select(_buckets(keys, depth, width, seed).alias("__b"))
        .groupBy(F.col("__b.__row").alias("__row"), F.col("__b.__bucket").alias("__bucket"))
        .agg(F.count(F.lit(1)).alias("__count"))
    )


def sketch_estimates(keys_df: DataFrame, sketch: DataFrame, keys: Sequence[str], eps: float, depth: int,
                     seed: int = 0, estimate_col: str = "estimated_count") -> DataFrame:
    """Estimated count of every row of ``keys_df`` (distinct keys) from a sketch.

    The sketch has a size fixed by ``eps`` and ``depth``, so it is broadcast.
    """
    width = sketch_width(eps)
    looked = keys_df.select(*keys, _buckets(keys, depth, width, seed).alias("__b")).select(
        *keys, F.col("__b.__row").alias("__row"), F.col("__b.__bucket").alias("__bucket")
    )
    # At most depth * width rows by construction, so broadcasting is safe.
    side = F.broadcast(sketch)
    return looked.join(side, ["__row", "__bucket"], "left").groupBy(*keys).agg(
        F.min(F.coalesce("__count", F.lit(0))).cast("bigint").alias(estimate_col)
    )


def _misra_gries_pruner(keys: list[str], k: int):
    def prune(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        kept = counts - cut
        return kept[kept > 0]

    def run(batches):
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf.groupby(keys, sort=False, dropna=False).size()
            acc = counts if acc is None else acc.add(counts, fill_value=0)
            acc = prune(acc)
        if acc is not None and len(acc):
            out = acc.astype("int64").rename("__count").reset_index()
            yield out
    return run


def misra_gries(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Merged Misra-Gries summary: (keys..., __count) with count >= true - rows/(k+1).

    Each task summarizes its own rows with pandas (vectorized counts, then
    pruning); only the summaries are shuffled and added up.
    """
    keys = list(keys)
    schema = StructType([df.schema[c] for c in keys] + [StructField("__count", LongType(), False)])
    local = df.select(*keys).mapInPandas(_misra_gries_pruner(keys, k), schema)
    return local.groupBy(*keys).agg(F.sum("__count").cast("bigint").alias("__count"))
