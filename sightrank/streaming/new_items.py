"""Alerts for items that appear at a location where they were never detected before.

The state store holds every (location, item) pair of the feed with the time of the micro-batch that first had it, so
a micro-batch's new pairs are known at once and only they are looked up in the stored table of known pairs.  Each
micro-batch writes its alerts to a folder of its own, named by its number: a batch that is done again after a stop
writes the same alerts to the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import all_present
from ..operators.joins import broadcast_if_small
from ..schemas import CAMERA_ID, DETECTED_AT, DETECTION_COLUMNS, DETECTION_ID, ITEM, LOCATION_ID
from ..sources.parquet import parquet_exists
from .feed_stream import landing_stream

PAIR = [LOCATION_ID, ITEM]
# A pair's first message is the least by these columns.
ARRIVAL = ["batch_id", "received_at", DETECTED_AT, CAMERA_ID, DETECTION_ID]
ALERTS = (f"{LOCATION_ID} bigint, {ITEM} string, batch_id bigint, received_at timestamp, {DETECTED_AT} bigint, "
          f"{CAMERA_ID} bigint, {DETECTION_ID} bigint")


def store_known_pairs(detections: DataFrame, path: str) -> None:
    """Store the (location, item) pairs of the detection table, once, for the job to check against."""
    detections.select(*PAIR).distinct().write.parquet(path)


def first_messages(stream: DataFrame) -> DataFrame:
    """Per (location, item) in a micro-batch: its first message, and when the stream first and last had it.

    Messages with an empty field are skipped, and so are names without a visible character.
    """
    named = stream.where(all_present(DETECTION_COLUMNS) & F.col(ITEM).rlike(r"(?U)\S"))
    # The current time is the same for all rows of a micro-batch, also when that is done again.
    return named.withColumn("now", F.current_timestamp()).groupBy(*PAIR).agg(
        F.min(F.struct(*ARRIVAL)).alias("first"), F.min("now").alias("first_seen"), F.max("now").alias("last_seen"))


def alert_writer(known: str, out: str):
    """``foreachBatch`` function that writes the alerts of a micro-batch."""
    def write(pairs: DataFrame, epoch: int) -> None:
        new = pairs.where("first_seen = last_seen").select(*PAIR, "first.*").persist()
        try:
            if new.isEmpty():
                return
            seen = pairs.sparkSession.read.parquet(known).join(broadcast_if_small(new.select(*PAIR)), PAIR, "left_semi")
            new.join(seen, PAIR, "left_anti").write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
        finally:
            new.unpersist()

    return write


def run_new_item_alerts(spark: SparkSession, landing: str, known: str, checkpoint: str, out: str, max_files: int = 1) -> None:
    """Raise alerts for everything that has landed, then stop; rerun to continue from the checkpoint.

    ``known`` is the table of ``store_known_pairs``.  Files must land in the order of their batches.
    """
    first_messages(landing_stream(spark, landing, max_files)).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(alert_writer(known, out.rstrip("/"))).trigger(
        availableNow=True).start().awaitTermination()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    if not parquet_exists(spark, out):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(out).drop("epoch")
