"""Cameras compared with each other and with themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import dedup_detections
from ..operators.joins import broadcast_if_small
from ..schemas import CAMERA_ID, DETECTED_AT, ITEM, LOCATION_ID
from ..sources.tables import read_detections
from .activity import REPORTING_END_MS, REPORTING_START_MS
from .sql import SURVIVORS_CTE

# Two cameras see the same object if they report its item within so many milliseconds.
NEAR_MS = 30_000
# Detections are compared in blocks of so many slots of that length: longer blocks send fewer rows twice, shorter ones spread
# a busy item over more tasks.
BLOCK_SLOTS = 60
# Start of the second half of the reporting window.
HALF_MS = 1773619200000


def sound_survivors(detections: DataFrame) -> DataFrame:
    """Deduplicated detections with a time inside the reporting window."""
    return dedup_detections(detections).where(
        (F.col(DETECTED_AT) >= REPORTING_START_MS) & (F.col(DETECTED_AT) < REPORTING_END_MS))


def _stretch(time: Column, length: int) -> Column:
    """Start of the stretch of ``length`` milliseconds that holds a time."""
    return time - F.pmod(time, F.lit(length))


def matched_detections(survivors: DataFrame, near_ms: int = NEAR_MS, with_itself: bool = False) -> DataFrame:
    """(location, camera, other, matched): detections that another camera reported too, with the same item.

    Times are cut into slots of ``near_ms``.  A camera is near to all times of a slot in which it has a detection, and
    beside that to times shortly before its first and after its last one there.  So a detection is compared with
    these spans of the cameras in its slot and the two next to it, never with all their detections.
    Rows are dealt once, by location, item and block of slots; those at the edge of a block go to both blocks.

    ``with_itself`` also pairs each camera with itself, which matches all of its detections.
    """
    block, block_ms = [LOCATION_ID, ITEM, "block"], BLOCK_SLOTS * near_ms
    at, before, after = F.col(DETECTED_AT), F.col("before"), F.col("after")
    rows = survivors.where(F.col(LOCATION_ID).isNotNull() & F.col(CAMERA_ID).isNotNull()).select(
        LOCATION_ID, ITEM, CAMERA_ID, DETECTED_AT,
        F.explode(F.sequence(_stretch(at - near_ms, block_ms), _stretch(at + near_ms, block_ms), F.lit(block_ms))).alias("block"),
    ).repartition(*block)

    same_camera = Window.partitionBy(*block, CAMERA_ID).orderBy(DETECTED_AT)
    slot = _stretch(at, near_ms)
    # Empty for detections between a slot's first and last.  Spans of one camera don't overlap, so nothing is matched twice.
    since = F.when(before >= slot, slot + near_ms).otherwise(F.greatest(at - near_ms, before + near_ms + 1))
    until = F.when(after < slot + near_ms, slot + near_ms - 1).otherwise(at + near_ms)
    spans = rows.withColumns({"before": F.lag(DETECTED_AT).over(same_camera), "after": F.lead(DETECTED_AT).over(same_camera)}).select(
        *block, CAMERA_ID, DETECTED_AT, slot.alias("slot"), since.alias("since"), until.alias("until"))

    around = Window.partitionBy(*block).orderBy("slot").rangeBetween(-near_ms, near_ms)
    span = F.when(F.col("since") <= F.col("until"), F.struct(F.col(CAMERA_ID).alias("other"), "since", "until"))
    pairs = spans.select(*block, CAMERA_ID, DETECTED_AT, F.collect_list(span).over(around).alias("near")).where(
        _stretch(at, block_ms) == F.col("block")).select(LOCATION_ID, ITEM, CAMERA_ID, DETECTED_AT, F.inline("near")).where(
        at.between(F.col("since"), F.col("until")))
    # Detections without an item match no other camera's.
    wanted = F.when(F.col(CAMERA_ID) == F.col("other"), with_itself).otherwise(F.col(ITEM).isNotNull())
    return pairs.where(wanted).groupBy(LOCATION_ID, CAMERA_ID, "other").agg(F.count(F.lit(1)).alias("matched"))


def camera_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of cameras at one location that report the same items at nearly the same time."""
    matched = matched_detections(sound_survivors(read_detections(spark, folder)), with_itself=True)
    total = F.max(F.when(F.col(CAMERA_ID) == F.col("other"), F.col("matched"))).over(Window.partitionBy(LOCATION_ID, CAMERA_ID))
    smaller = F.col(CAMERA_ID) < F.col("other")
    return matched.withColumn("detections", total).where(F.col(CAMERA_ID) != F.col("other")).groupBy(
        LOCATION_ID, F.least(CAMERA_ID, "other").alias("camera_a"), F.greatest(CAMERA_ID, "other").alias("camera_b")).agg(
        *[F.max(F.when(side, F.col(count))).alias(f"{count}_{name}")
          for count in ("detections", "matched") for name, side in (("a", smaller), ("b", ~smaller))]).withColumn(
        "overlap", (F.col("matched_a") + F.col("matched_b")) / (F.col("detections_a") + F.col("detections_b")))


_SOUND_CTE = f"""{SURVIVORS_CTE}, sound AS (
  SELECT * FROM survivors WHERE timestamp_detected >= {REPORTING_START_MS} AND timestamp_detected < {REPORTING_END_MS})"""

CAMERA_OVERLAP_SQL = f"""WITH {_SOUND_CTE},
matched AS (
  SELECT a.geographical_location_oid, a.video_camera_oid AS camera, b.video_camera_oid AS other,
         count(DISTINCT a.detection_oid) AS matched
  FROM sound a JOIN sound b
    ON a.geographical_location_oid = b.geographical_location_oid AND a.item_name = b.item_name
   AND a.video_camera_oid <> b.video_camera_oid
   AND b.timestamp_detected BETWEEN a.timestamp_detected - {NEAR_MS} AND a.timestamp_detected + {NEAR_MS}
  GROUP BY ALL),
totals AS (SELECT geographical_location_oid, video_camera_oid AS camera, count(*) AS detections FROM sound GROUP BY ALL)
SELECT m.geographical_location_oid, m.camera AS camera_a, m.other AS camera_b, a.detections AS detections_a,
       b.detections AS detections_b, m.matched AS matched_a, w.matched AS matched_b,
       (m.matched + w.matched) / (a.detections + b.detections) AS overlap
FROM matched m
JOIN matched w ON w.geographical_location_oid = m.geographical_location_oid AND w.camera = m.other AND w.other = m.camera
JOIN totals a ON a.geographical_location_oid = m.geographical_location_oid AND a.camera = m.camera
JOIN totals b ON b.geographical_location_oid = m.geographical_location_oid AND b.camera = m.other
WHERE m.camera < m.other"""


def camera_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera and item, how its share of the camera's detections changed between the halves of the window.

    ``camera_drift`` is half the sum of a camera's absolute changes: 0 if nothing changed, 1 if no item is left.
    """
    later = F.col(DETECTED_AT) >= HALF_MS
    counts = sound_survivors(read_detections(spark, folder)).groupBy(CAMERA_ID, ITEM).agg(
        F.count_if(~later).alias("count_before"), F.count_if(later).alias("count_after"))
    totals = counts.groupBy(CAMERA_ID).agg(F.sum("count_before").alias("all_before"), F.sum("count_after").alias("all_after"))

    def share(half: str) -> Column:
        return F.try_divide(F.col(f"count_{half}"), F.col(f"all_{half}"))

    shares = counts.join(broadcast_if_small(totals), CAMERA_ID).select(
        CAMERA_ID, ITEM, "count_before", "count_after", share("before").alias("share_before"), share("after").alias("share_after"))
    changes = shares.withColumn("share_change", F.col("share_after") - F.col("share_before"))
    drift = changes.groupBy(CAMERA_ID).agg((F.sum(F.abs("share_change")) / 2).alias("camera_drift"))
    return changes.join(broadcast_if_small(drift), CAMERA_ID)


CAMERA_DRIFT_SQL = f"""WITH {_SOUND_CTE},
counts AS (
  SELECT video_camera_oid, item_name, count(*) FILTER (WHERE timestamp_detected < {HALF_MS}) AS count_before,
         count(*) FILTER (WHERE timestamp_detected >= {HALF_MS}) AS count_after
  FROM sound GROUP BY ALL),
shares AS (
  SELECT *, count_before / nullif(sum(count_before) OVER camera, 0) AS share_before,
         count_after / nullif(sum(count_after) OVER camera, 0) AS share_after
  FROM counts WINDOW camera AS (PARTITION BY video_camera_oid))
SELECT *, share_after - share_before AS share_change,
       sum(abs(share_after - share_before)) OVER (PARTITION BY video_camera_oid) / 2 AS camera_drift
FROM shares"""
