"""Counting, ordering and ranking of (location, item) pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ITEM, LOCATION_ID
from ..session import checkpoint_dir


def check_limit(n: int) -> int:
    """A top-N size: 0 gives no rows, a negative value is refused."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"N must be an integer, got {n!r}")
    if n < 0:
        raise ValueError(f"N must not be negative, got {n}")
    return n


def project_columns(df: DataFrame, location: str = LOCATION_ID,
                    event_id: str = "detection_oid", item: str = ITEM) -> DataFrame:
    """Narrow a table to the location, event id and item columns the ranking needs."""
    return df.select(location, event_id, item)


def count_by(df: DataFrame, keys: Sequence[str], count_col: str = "detection_count") -> DataFrame:
    """Row count per key, aggregated partially before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def count_items(survivors: DataFrame) -> DataFrame:
    """Detections per (location, item) among deduplicated survivors."""
    return count_by(survivors, [LOCATION_ID, ITEM])


def sort_by(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Globally sorted rows (range-partitioned sort)."""
    return df.orderBy(*order)


# Above this many rows a top-N is ranked by a distributed sort instead of in task memory.
TOP_N_IN_MEMORY = 100_000


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str | None = "item_rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n when ``rank_col`` is given.

    Plans as ``TakeOrderedAndProject``: every task keeps its own first ``n``
    and only those meet in one partition, so nothing but ``n`` rows per task
    crosses the shuffle.  For ``n`` above ``TOP_N_IN_MEMORY`` the rows are
    ranked with ``ordinal_rank`` and filtered instead, so no task holds ``n``
    rows.  Ties are cut by ``order``, which should be total.
    """
    check_limit(n)
    if n > TOP_N_IN_MEMORY:
        ranked = ordinal_rank(df, order, rank_col or "__rank").where(F.col(rank_col or "__rank") <= n)
        return ranked if rank_col else ranked.drop("__rank")
    head = df.orderBy(*order).limit(n)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


# Largest per-group limit assumed to get a partial WindowGroupLimit when the
# session does not say (spark.sql.optimizer.windowGroupLimitThreshold).
GROUP_LIMIT_IN_PLAN = 1000


def _group_limit_in_plan(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", None)
    try:
        return min(int(value), GROUP_LIMIT_IN_PLAN) if value is not None else GROUP_LIMIT_IN_PLAN
    except ValueError:
        return GROUP_LIMIT_IN_PLAN


# Hash buckets of the two-stage per-group top-N used above that limit.
GROUP_LIMIT_BUCKETS = 64


def top_n_per_group(df: DataFrame, groups: Sequence[str], n: int, order: Sequence[Column],
                    rank_col: str = "item_rank") -> DataFrame:
    """The first ``n`` rows of every group, ranked from 1 in each.

    The rank filter sits directly on ``row_number`` so Catalyst plans a
    partial ``WindowGroupLimit`` before the shuffle: a hot group sends at
    most ``n`` rows per task, not all of its rows.  Above the limit Catalyst
    handles that way, rows are first ranked within hash buckets of the whole
    row and only each bucket's first ``n`` compete in the final ranking, so
    a group's final window holds at most ``n`` rows per bucket.  The result
    is the same: a row among a group's first ``n`` is among its bucket's.
    """
    check_limit(n)
    if n > _group_limit_in_plan(df):
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(GROUP_LIMIT_BUCKETS))
        within = Window.partitionBy(*groups, "__bucket").orderBy(*order)
        df = (df.withColumn("__bucket", bucket).withColumn("__r", F.row_number().over(within))
              .where(F.col("__r") <= n).drop("__bucket", "__r"))
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("bigint"))


def ordinal_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "item_rank") -> DataFrame:
    """Number every row 1..N in ``order`` without moving all rows to one task.

    A window without a partition would do this in a single task.  Instead the
    rows are range-sorted, each row's position inside its sorted partition
    is taken, and the sorted rows are checkpointed so that positions cannot
    change on recomputation.  Per-partition row counts (one row per
    partition, a bounded table) are summed into offsets and broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = df.columns
    sorted_rows = df.orderBy(*order).select(
        *cols,
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__pos"),
    )
    # Writing a checkpoint recomputes its plan unless the rows are persisted.
    sorted_rows.persist(StorageLevel.MEMORY_AND_DISK)
    positioned = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    sizes = positioned.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__rows").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    within = F.col("__pos") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    return positioned.join(F.broadcast(offsets), "__part").select(
        *cols, (F.col("__offset") + within + 1).cast("bigint").alias(rank_col)
    )
