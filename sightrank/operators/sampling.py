"""Exact, repeatable per-group samples without sorting a hot group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def smallest_per_group(df: DataFrame, group: str, score: Column, tie: Sequence[str],
                       quota: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``df`` with the ``quota(group size)`` smallest scores of their group.

    ``score`` is a bigint spread evenly over its range (a hash).  A histogram
    over its top 16 bits per group gives the group sizes and locates the
    bucket holding the cut; rows of lower buckets are kept outright, and only
    the rows of the cut bucket, about 1/65536 of a group, are ranked.
    """
    quota_col = "__quota"
    scored = df.withColumn("__score", score).withColumn("__bucket", F.shiftright("__score", 48))
    hist = scored.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__in_bucket"))
    upto = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    hist = hist.withColumn("__upto", F.sum("__in_bucket").over(upto)).withColumn(
        quota_col, quota(F.sum("__in_bucket").over(whole)).cast("bigint"))
    reached = F.when(F.col("__upto") >= F.col(quota_col),
                     F.struct("__bucket", "__upto", "__in_bucket", quota_col))
    cut = hist.groupBy(group).agg(F.min(reached).alias("__c")).select(
        group,
        # A group whose quota covers all of its rows has no cut: keep every bucket.
        F.coalesce(F.col("__c.__bucket"), F.lit(1 << 16)).alias("__cut"),
        F.coalesce(F.col(f"__c.{quota_col}") - (F.col("__c.__upto") - F.col("__c.__in_bucket")),
                   F.lit(0)).alias("__need"),
    )
    # One row per group; adaptive execution broadcasts it when its measured size is small.
    marked = scored.join(cut, group, "inner")
    below = marked.where(F.col("__bucket") < F.col("__cut"))
    at = marked.where(F.col("__bucket") == F.col("__cut"))
    w = Window.partitionBy(group).orderBy("__score", *tie)
    at = at.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= F.col("__need")).drop("__r")
    cols = df.columns
    return below.select(*cols).unionByName(at.select(*cols))
