"""Gap-based sessionization that does not sort a hot key in one task.

A window partitioned by camera alone would sort all of a busy camera's
detections in one task.  Instead:

1. equal (camera, timestamp) points are merged first, so a task never holds
   more than one row per distinct millisecond;
2. sessions are found inside (camera, chunk) partitions, chunks being fixed
   time slices no wider than ``chunk_ms``;
3. per (camera, chunk) summaries (first start, last end, session count; one
   row per non-empty slice) decide which sessions continue across a chunk
   boundary, with windows over those small summaries;
4. local sessions are mapped to their session identity and aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(points: DataFrame, key: str, ts: str, gap: int, chunk_ms: int = 3_600_000) -> DataFrame:
    """Sessions of ``ts`` values per ``key``, split where the gap exceeds ``gap``.

    Returns (key, session_start, session_end, detections); ``detections``
    counts input rows, equal timestamps included.
    """
    if chunk_ms <= 0 or gap < 0:
        raise ValueError("chunk_ms must be positive and gap non-negative")
    pts = points.groupBy(key, ts).agg(F.count(F.lit(1)).alias("__n"))
    pts = pts.withColumn("__chunk", F.floor(F.col(ts) / F.lit(chunk_ms)))

    in_chunk = Window.partitionBy(key, "__chunk").orderBy(ts)
    prev = F.lag(ts).over(in_chunk)
    step = F.try_subtract(F.col(ts), prev)
    starts = pts.withColumn("__new", F.when(prev.isNull() | step.isNull() | (step > gap), 1).otherwise(0))
    starts = starts.withColumn(
        "__sid", F.sum("__new").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    local = starts.groupBy(key, "__chunk", "__sid").agg(
        F.min(ts).alias("__start"), F.max(ts).alias("__end"), F.sum("__n").alias("__n")
    )

    chunks = local.groupBy(key, "__chunk").agg(
        F.min("__start").alias("__first"), F.max("__end").alias("__last"), F.max("__sid").alias("__count")
    )
    by_chunk = Window.partitionBy(key).orderBy("__chunk")
    prev_last = F.lag("__last").over(by_chunk)
    # A gap too large for a bigint never continues a session.
    chunks = chunks.withColumn(
        "__continues", F.coalesce(F.try_subtract(F.col("__first"), prev_last) <= gap, F.lit(False))
    )
    # A chunk whose single session continues from the previous chunk passes
    # its predecessor's last session on; any other chunk starts a new chain.
    chunks = chunks.withColumn(
        "__break", ~((F.col("__count") == 1) & F.col("__continues"))
    )
    chunks = chunks.withColumn(
        "__root",
        F.max(F.when(F.col("__break"), F.struct(F.col("__chunk").alias("c"), F.col("__count").alias("s"))))
        .over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
    )

    joined = local.join(chunks.select(key, "__chunk", "__continues", "__root"), [key, "__chunk"])
    inherit = (F.col("__sid") == 1) & F.col("__continues")
    ident = joined.select(
        key, "__start", "__end", "__n",
        F.when(inherit, F.col("__root.c")).otherwise(F.col("__chunk")).alias("__ic"),
        F.when(inherit, F.col("__root.s")).otherwise(F.col("__sid")).alias("__is"),
    )
    return ident.groupBy(key, "__ic", "__is").agg(
        F.min("__start").alias("session_start"),
        F.max("__end").alias("session_end"),
        F.sum("__n").cast("bigint").alias("detections"),
    ).drop("__ic", "__is")
