"""False-alarm rates of cameras as they were known at the time of each detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MS_PER_HOUR
from ..operators.dedup import dedup_detections
from ..operators.reviews import usable_reviews
from ..schemas import CAMERA_ID, DETECTED_AT, DETECTION_KEY
from ..sources.tables import read_detections, read_reviews
from .sql import SURVIVORS_CTE


def review_events(survivors: DataFrame, reviews: DataFrame) -> DataFrame:
    """(camera, at, reviewed, false_alarms): what each usable review changes in its camera's totals.

    A detection's first review adds a reviewed detection; a later one only changes whether it's a false alarm.
    """
    history = Window.partitionBy(*DETECTION_KEY).orderBy("reviewed_at", "review_id")
    is_false = (F.col("verdict") == "false_alarm").cast("bigint")
    events = usable_reviews(reviews).select(
        *DETECTION_KEY, F.unix_millis("reviewed_at").alias("at"),
        (F.row_number().over(history) == 1).cast("bigint").alias("reviewed"),
        (is_false - F.coalesce(F.lag(is_false).over(history), F.lit(0))).alias("false_alarms"))
    return survivors.select(*DETECTION_KEY, CAMERA_ID).join(events, DETECTION_KEY).select(
        CAMERA_ID, "at", "reviewed", "false_alarms")


def totals_before(survivors: DataFrame, events: DataFrame) -> DataFrame:
    """``survivors`` with the sums of their camera's events earlier than their own time.

    Time is cut into hours.  Each camera and hour gets the totals at its start and its events, so a detection meets one
    row, and a camera with very many detections is never sorted by time in one task.
    """
    hour = F.floor(F.col("at") / MS_PER_HOUR)
    changes = events.groupBy(CAMERA_ID, hour.alias("hour"), "at").agg(
        F.sum("reviewed").alias("reviewed"), F.sum("false_alarms").alias("false_alarms"))
    eventful = changes.groupBy(CAMERA_ID, "hour").agg(
        F.collect_list(F.struct("at", "reviewed", "false_alarms")).alias("steps"),
        F.sum("reviewed").alias("reviewed"), F.sum("false_alarms").alias("false_alarms"))
    own_hour = F.floor(F.col(DETECTED_AT) / MS_PER_HOUR)
    hours = survivors.select(CAMERA_ID, own_hour.alias("hour")).distinct().join(eventful, [CAMERA_ID, "hour"], "full")
    earlier = Window.partitionBy(CAMERA_ID).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = hours.select(CAMERA_ID, "hour", F.coalesce("steps", F.array()).alias("steps"),
                          *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("reviewed", "false_alarms")])

    def total(column: str) -> Column:
        known = F.filter("steps", lambda step: step["at"] < F.col(DETECTED_AT))
        return F.aggregate(known, F.col(f"{column}_before"), lambda sum_, step: sum_ + step[column]).alias(column)

    return survivors.withColumn("hour", own_hour).join(starts, [CAMERA_ID, "hour"]).select(
        *survivors.columns, total("reviewed"), total("false_alarms"))


def review_rate_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each detection with its camera's reviewed false-alarm rate at that moment; later reviews don't count."""
    survivors = dedup_detections(read_detections(spark, folder)).select(*DETECTION_KEY, CAMERA_ID, DETECTED_AT)
    return totals_before(survivors, review_events(survivors, read_reviews(spark, folder))).select(
        *DETECTION_KEY, CAMERA_ID, "reviewed", "false_alarms",
        F.try_divide("false_alarms", "reviewed").alias("false_alarm_rate"))


REVIEW_RATE_AS_OF_SQL = f"""WITH {SURVIVORS_CTE},
usable AS (
  SELECT s.video_camera_oid, r.geographical_location_oid, r.detection_oid, r.reviewed_at, r.review_id,
         lower(trim(r.verdict)) = 'false_alarm' AS is_false
  FROM detection_reviews r JOIN survivors s USING (geographical_location_oid, detection_oid)
  WHERE lower(trim(r.verdict)) IN ('confirmed', 'false_alarm', 'wrong_item')),
known AS (  -- of each reviewed detection the latest review before each of the camera's detections
  SELECT d.geographical_location_oid, d.detection_oid, u.is_false
  FROM survivors d JOIN usable u ON u.video_camera_oid = d.video_camera_oid AND epoch_us(u.reviewed_at) < d.timestamp_detected * 1000
  QUALIFY row_number() OVER (PARTITION BY d.geographical_location_oid, d.detection_oid, u.geographical_location_oid, u.detection_oid
                             ORDER BY u.reviewed_at DESC, u.review_id DESC) = 1),
totals AS (SELECT geographical_location_oid, detection_oid, count(*) AS reviewed, count(*) FILTER (WHERE is_false) AS false_alarms
           FROM known GROUP BY ALL)
SELECT s.geographical_location_oid, s.detection_oid, s.video_camera_oid, coalesce(reviewed, 0) AS reviewed,
       coalesce(false_alarms, 0) AS false_alarms, false_alarms / reviewed AS false_alarm_rate
FROM survivors s LEFT JOIN totals USING (geographical_location_oid, detection_oid)"""
