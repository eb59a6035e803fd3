"""Batch jobs over the landed detection feed.

The conform job appends the valid rows of every pending landing batch to a
detections folder and its invalid rows to a quarantine folder.  Each run
writes into its own ``run=<id>`` partition and only then records the
batches it covered in a ledger (``_committed_batches``).  Readers take only
runs named in the ledger, so a run that stopped half-way is invisible and
its batches are simply processed again by the next run: a batch is never
appended twice, and a restart resumes at the first batch not yet appended.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedup
from ..operators import feed as fd
from ..schemas import DETECTION_COLUMNS, DETECTION_KEY, DETECTION_SCHEMA, FEED_SCHEMA, LOCATION_ID
from ..session import work_path
from ..sources.parquet import parquet_exists
from ..sources.tables import read_feed

LEDGER = "_committed_batches"

# A survivor is late when it arrived more than ten minutes after detection.
LATE_AFTER_MS = 600_000




def _ledger(detections_dir: str) -> str:
    return f"{detections_dir.rstrip('/')}/{LEDGER}"


def committed_batches(spark: SparkSession, detections_dir: str) -> DataFrame | None:
    """(batch_id, run) of every committed batch, or None before the first run."""
    path = _ledger(detections_dir)
    return spark.read.parquet(path) if parquet_exists(spark, path) else None


def conform_feed(spark: SparkSession, feed: DataFrame, detections_dir: str, quarantine_dir: str,
                 through_batch: int | None = None) -> int:
    """Append valid rows of pending batches to ``detections_dir``; quarantine the rest.

    Pending batches are those not in the ledger (optionally only up to
    ``through_batch``).  Returns how many batches were committed.
    """
    done = committed_batches(spark, detections_dir)
    pending = feed
    if done is not None:
        # The ledger holds one row per landing batch, a small table.
        pending = feed.join(F.broadcast(done.select("batch_id")), "batch_id", "left_anti")
    if through_batch is not None:
        pending = pending.where(F.col("batch_id") <= through_batch)
    # The pending rows feed three writes; keep them rather than scan the feed three times.
    pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batches = pending.select("batch_id").distinct()
        n = batches.count()
        if n == 0:
            return 0
        run = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        fd.valid_rows(pending).select(*DETECTION_COLUMNS).write.mode("overwrite").parquet(
            f"{detections_dir.rstrip('/')}/run={run}")
        fd.invalid_rows(pending).write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/run={run}")
        batches.withColumn("run", F.lit(run)).write.mode("append").parquet(_ledger(detections_dir))
        return n
    finally:
        pending.unpersist()


def _committed_runs(spark: SparkSession, detections_dir: str) -> list[str]:
    done = committed_batches(spark, detections_dir)
    if done is None:
        return []
    # One value per run of the job: a short list.
    return [r[0] for r in done.select("run").distinct().collect()]


def read_conformed(spark: SparkSession, detections_dir: str) -> DataFrame:
    """The detections appended by committed runs, in the detection schema."""
    runs = _committed_runs(spark, detections_dir)
    if not runs:
        return spark.createDataFrame([], DETECTION_SCHEMA)
    return spark.read.parquet(detections_dir).where(F.col("run").isin(runs)).select(*DETECTION_COLUMNS)


def read_quarantine(spark: SparkSession, detections_dir: str, quarantine_dir: str) -> DataFrame:
    """Quarantined rows of committed runs, with ``null_fields``."""
    runs = _committed_runs(spark, detections_dir)
    return spark.read.parquet(quarantine_dir).where(F.col("run").isin(runs)).drop("run")


def feed_conform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the conform job on a folder's feed into fresh folders; return the appended rows."""
    out = work_path(spark, "feed-conform")
    conform_feed(spark, read_feed(spark, folder), f"{out}/detections", f"{out}/quarantine")
    return read_conformed(spark, f"{out}/detections")


FEED_CONFORM_JOB_SQL = """SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detection_feed
WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL AND detection_oid IS NOT NULL
  AND item_name IS NOT NULL AND timestamp_detected IS NOT NULL"""


def feed_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed rows per landing batch and missing field."""
    return fd.rejection_reasons(read_feed(spark, folder)).groupBy("batch_id", "reason").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )


FEED_QUARANTINE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT batch_id, '{c}' AS reason, count(*)::BIGINT AS rejected_rows FROM detection_feed "
    f"WHERE {c} IS NULL GROUP BY batch_id"
    for c in DETECTION_COLUMNS
)


def feed_batch_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing batch: rows received, valid, quarantined, and detections new to the feed.

    A detection is new in the first batch whose valid rows hold it: one
    aggregation on (location, id) finds that batch, so no window runs over
    the sequence of batches.
    """
    feed = read_feed(spark, folder)
    valid = fd.valid_rows(feed)
    received = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received_rows"),
        F.count(F.when(F.col("geographical_location_oid").isNotNull() & F.col("video_camera_oid").isNotNull()
                       & F.col("detection_oid").isNotNull() & F.col("item_name").isNotNull()
                       & F.col("timestamp_detected").isNotNull(), True)).alias("valid_rows"),
    )
    first = valid.groupBy(*DETECTION_KEY).agg(F.min("batch_id").alias("batch_id"))
    new = first.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_detections"))
    return received.join(new, "batch_id", "left").select(
        "batch_id", "received_rows", "valid_rows",
        (F.col("received_rows") - F.col("valid_rows")).alias("quarantined_rows"),
        F.coalesce("new_detections", F.lit(0)).cast("bigint").alias("new_detections"),
    )


_VALID = """geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL AND detection_oid IS NOT NULL
  AND item_name IS NOT NULL AND timestamp_detected IS NOT NULL"""

FEED_BATCH_RECONCILE_SQL = f"""WITH r AS (
  SELECT batch_id, count(*) AS received_rows, count(*) FILTER (WHERE {_VALID}) AS valid_rows
  FROM detection_feed GROUP BY batch_id),
f AS (SELECT geographical_location_oid, detection_oid, min(batch_id) AS batch_id
      FROM detection_feed WHERE {_VALID} GROUP BY ALL),
n AS (SELECT batch_id, count(*) AS new_detections FROM f GROUP BY batch_id)
SELECT r.batch_id, r.received_rows::BIGINT AS received_rows, r.valid_rows::BIGINT AS valid_rows,
       (r.received_rows - r.valid_rows)::BIGINT AS quarantined_rows,
       coalesce(n.new_detections, 0)::BIGINT AS new_detections
FROM r LEFT JOIN n USING (batch_id)"""


def feed_survivors(feed: DataFrame) -> DataFrame:
    """Valid feed rows reduced to the first arrival of each (location, id)."""
    order = [F.col("received_at").asc(), F.col("timestamp_detected").asc(),
             F.col("video_camera_oid").asc(), F.col("item_name").asc()]
    return dedup.least_per_key(fd.valid_rows(feed), DETECTION_KEY, order)


def stream_late_arrivals(spark: SparkSession, folder: str, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per location: feed detections that arrived over ``late_after_ms`` after detection."""
    surv = feed_survivors(read_feed(spark, folder))
    delay = F.unix_millis("received_at") - F.col("timestamp_detected")
    late = surv.select(LOCATION_ID, delay.alias("__delay")).where(F.col("__delay") > late_after_ms)
    return late.groupBy(LOCATION_ID).agg(
        F.count(F.lit(1)).alias("late_detections"), F.max("__delay").alias("max_delay_ms")
    )


FEED_SURVIVORS_CTE = f"""feed_survivors AS (
  SELECT * FROM detection_feed WHERE {_VALID}
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid, detection_oid
                             ORDER BY received_at, timestamp_detected, video_camera_oid, item_name) = 1
)"""

STREAM_LATE_ARRIVALS_SQL = f"""WITH {FEED_SURVIVORS_CTE},
d AS (SELECT geographical_location_oid, epoch_ms(received_at) - timestamp_detected AS delay FROM feed_survivors)
SELECT geographical_location_oid, count(*)::BIGINT AS late_detections, max(delay)::BIGINT AS max_delay_ms
FROM d WHERE delay > {LATE_AFTER_MS} GROUP BY geographical_location_oid"""


def main(argv=None) -> None:
    import argparse

    parser = argparse.ArgumentParser(
        description="Append valid rows of landed feed batches not yet committed; quarantine invalid rows.")
    parser.add_argument("--feed", required=True, help="Parquet path of the landed feed")
    parser.add_argument("--detections", required=True, help="folder the valid rows are appended to")
    parser.add_argument("--quarantine", required=True, help="folder invalid rows are written to")
    parser.add_argument("--through-batch", type=int, default=None, help="process batches up to this id only")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("feed-conform").getOrCreate()
    feed = spark.read.schema(FEED_SCHEMA).parquet(args.feed)
    conform_feed(spark, feed, args.detections, args.quarantine, args.through_batch)


if __name__ == "__main__":
    main()
