"""Keeping per-(location, item) counts current as feed batches land.

The merge shares its bookkeeping with the streaming jobs
(``sightrank.streaming.feed_stream.FeedSink``): every version is an epoch
whose input is one surviving row per detection it mentions.  Version 0 is
the detection table; each later version is the valid rows of the pending
landing batches.  A detection that is new, or whose new row is less than
its recorded one, is appended to a changelog; its item gains one and, when
it replaces a row, the old item loses one in the count table.  Nothing else
is rewritten, so a merge writes in proportion to its batches plus the count
table (one row per location and item).

A ledger (``_merged``) records the batches of every version; batches in it
are skipped.  A merge that stopped after its version but before its ledger
entry is simply redone: its rows are no longer less than the recorded ones,
so the counts do not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import survivor_order
from ..operators import dedup
from ..operators import feed as fd
from ..schemas import CAMERA_ID, DETECTED_AT, DETECTION_COLUMNS, DETECTION_KEY, FEED_SCHEMA, ITEM
from ..session import work_path
from ..sources.parquet import parquet_exists
from ..sources.tables import read_detections, read_feed
from ..streaming.feed_stream import LEAST_DETECTION, FeedSink, ItemCounts

# Landing batches are five-minute intervals; the registered query merges a week of them at a time.
BATCHES_PER_DAY = 288


def _sink(state: str) -> FeedSink:
    return FeedSink(f"{state.rstrip('/')}/versions", LEAST_DETECTION, [ItemCounts()])


def _as_updates(rows: DataFrame, arrival: str | None) -> DataFrame:
    """One least row per detection, shaped like the streaming updates.

    ``first_arrival`` stays null, so that every detection is looked up among those merged before: a
    message may arrive again long after its first delivery was counted.
    """
    best = dedup.least_per_key(rows, DETECTION_KEY, survivor_order())
    received = F.col(arrival) if arrival else F.lit(None).cast("timestamp")
    return best.select(
        *DETECTION_KEY,
        F.struct(DETECTED_AT, CAMERA_ID, ITEM, received.alias("received_at")).alias("best"),
        F.lit(None).cast("timestamp").alias("first_arrival"),
        received.alias("latest_arrival"),
    )


def _latest_version(spark: SparkSession, state: str) -> int | None:
    epoch, _ = _sink(state).last_commit(spark)
    return epoch


def read_counts(spark: SparkSession, state: str) -> DataFrame:
    """The count table of the latest recorded version."""
    if _latest_version(spark, state) is None:
        raise ValueError(f"no recorded version under {state}")
    return ItemCounts().result(_sink(state))


def init_counts(spark: SparkSession, state: str, detections: DataFrame) -> int:
    """Build version 0 from the detection table, unless a version exists."""
    if _latest_version(spark, state) is not None:
        return 0
    _sink(state).process(_as_updates(detections.select(*DETECTION_COLUMNS), None), 0)
    return 1


def merge_pending(spark: SparkSession, state: str, feed: DataFrame, through_batch: int | None = None) -> int:
    """Merge every valid feed row of not yet merged batches (up to ``through_batch``).

    Returns the number of batches merged.
    """
    v = _latest_version(spark, state)
    if v is None:
        raise ValueError("initialize the count table first")
    merged_path = f"{state.rstrip('/')}/_merged"
    pending = feed
    if parquet_exists(spark, merged_path):
        # One row per merged landing batch, a small table.
        pending = feed.join(F.broadcast(spark.read.parquet(merged_path).select("batch_id")), "batch_id", "left_anti")
    if through_batch is not None:
        pending = pending.where(F.col("batch_id") <= through_batch)
    batches = pending.select("batch_id").distinct()
    n = batches.count()
    if n == 0:
        return 0
    nxt = v + 1
    rows = fd.valid_rows(pending).select(*DETECTION_COLUMNS, "received_at")
    _sink(state).process(_as_updates(rows, "received_at"), nxt)
    batches.withColumn("version", F.lit(nxt).cast("bigint")).write.mode("append").parquet(merged_path)
    return n


def incremental_item_counts_merge(spark: SparkSession, folder: str, days_per_merge: int = 7) -> DataFrame:
    """Counts built from detections, then updated with the feed a week of batches at a time."""
    state = work_path(spark, "item-counts")
    init_counts(spark, state, read_detections(spark, folder))
    feed = read_feed(spark, folder)
    lo, hi = feed.agg(F.min("batch_id"), F.max("batch_id")).first()
    if lo is not None:
        step = days_per_merge * BATCHES_PER_DAY
        for cut in range(lo + step - 1, hi + step, step):
            merge_pending(spark, state, feed, through_batch=cut)
    return read_counts(spark, state)


INCREMENTAL_ITEM_COUNTS_MERGE_SQL = """WITH rows AS (
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected FROM detections
  UNION ALL
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected FROM detection_feed
  WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL AND detection_oid IS NOT NULL
    AND item_name IS NOT NULL AND timestamp_detected IS NOT NULL),
s AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY geographical_location_oid, detection_oid
                                                    ORDER BY timestamp_detected, video_camera_oid, item_name) = 1)
SELECT geographical_location_oid, item_name, count(*)::BIGINT AS detection_count FROM s GROUP BY ALL"""


def main(argv=None) -> None:
    import argparse

    parser = argparse.ArgumentParser(
        description="Keep per-(location, item) counts current: build them once from detections, "
                    "then merge landed feed batches not yet merged.")
    parser.add_argument("--state", required=True, help="folder of the versioned count table")
    parser.add_argument("--detections", required=True, help="Parquet path of the detection table")
    parser.add_argument("--feed", required=True, help="Parquet path of the landed feed")
    parser.add_argument("--through-batch", type=int, default=None, help="merge batches up to this id only")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("item-count-merge").getOrCreate()
    init_counts(spark, args.state, spark.read.parquet(args.detections).select(*DETECTION_COLUMNS))
    merge_pending(spark, args.state, spark.read.schema(FEED_SCHEMA).parquet(args.feed), args.through_batch)


if __name__ == "__main__":
    main()
