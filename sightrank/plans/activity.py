"""Time-based views of detection activity: volumes, anomalies, sessions, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MS_PER_DAY, ms_to_hour_start
from ..operators import dedup
from ..operators.sessions import gap_sessions
from ..schemas import CAMERA_ID, DETECTED_AT, LOCATION_ID
from ..sources.tables import read_detections
from .sql import SURVIVORS_CTE

# The four-week reporting window of the detection tables, in ms since the epoch:
# 2026-03-02 00:00 UTC (inclusive) to 2026-03-30 00:00 UTC (exclusive).
REPORTING_START_MS = 1772409600000
REPORTING_END_MS = 1774828800000

# A camera's activity session ends after 30 minutes without a detection.
SESSION_GAP_MS = 1_800_000


def hourly_detection_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows and deduplicated detections per (location, UTC hour).

    Both counts aggregate partially in the map tasks (the dedup keeps at
    most one row per detection per task), so repeated copies of a detection
    never reach one reducer; the two small results are joined on
    (location, hour).
    """
    rows = read_detections(spark, folder)
    raw = rows.groupBy(LOCATION_ID, ms_to_hour_start(DETECTED_AT).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("raw_rows"))
    surv = dedup.dedup_detections(rows)
    ded = surv.groupBy(LOCATION_ID, ms_to_hour_start(DETECTED_AT).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("detections"))
    return raw.join(ded, [LOCATION_ID, "hour_start"], "left").select(
        LOCATION_ID, "hour_start", "raw_rows", F.coalesce("detections", F.lit(0)).alias("detections"))


HOURLY_DETECTION_VOLUME_SQL = f"""WITH {SURVIVORS_CTE},
raw AS (SELECT geographical_location_oid, epoch_ms(timestamp_detected - timestamp_detected % 3600000) AS hour_start,
               count(*)::BIGINT AS raw_rows FROM detections GROUP BY ALL),
ded AS (SELECT geographical_location_oid, epoch_ms(timestamp_detected - timestamp_detected % 3600000) AS hour_start,
               count(*)::BIGINT AS detections FROM survivors GROUP BY ALL)
SELECT r.geographical_location_oid, r.hour_start, r.raw_rows, coalesce(d.detections, 0)::BIGINT AS detections
FROM raw r LEFT JOIN ded d USING (geographical_location_oid, hour_start)"""


def timestamp_anomalies(spark: SparkSession, folder: str, start_ms: int = REPORTING_START_MS,
                        end_ms: int = REPORTING_END_MS) -> DataFrame:
    """Per location: rows timed before or after the reporting window, and rows at 0."""
    ts = F.col(DETECTED_AT)
    outside = read_detections(spark, folder).where((ts < start_ms) | (ts >= end_ms))
    return outside.groupBy(LOCATION_ID).agg(
        F.count(F.when(ts < start_ms, True)).alias("rows_before"),
        F.count(F.when(ts >= end_ms, True)).alias("rows_after"),
        F.count(F.when(ts == 0, True)).alias("zero_rows"),
    )


TIMESTAMP_ANOMALIES_SQL = f"""SELECT geographical_location_oid,
       count(*) FILTER (WHERE timestamp_detected < {REPORTING_START_MS})::BIGINT AS rows_before,
       count(*) FILTER (WHERE timestamp_detected >= {REPORTING_END_MS})::BIGINT AS rows_after,
       count(*) FILTER (WHERE timestamp_detected = 0)::BIGINT AS zero_rows
FROM detections
WHERE timestamp_detected < {REPORTING_START_MS} OR timestamp_detected >= {REPORTING_END_MS}
GROUP BY geographical_location_oid"""


def camera_activity_sessions(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each camera's deduplicated detections split into sessions at gaps over ``gap_ms``."""
    surv = dedup.dedup_detections(read_detections(spark, folder))
    return gap_sessions(surv.select(CAMERA_ID, DETECTED_AT), CAMERA_ID, DETECTED_AT, gap_ms)


CAMERA_ACTIVITY_SESSIONS_SQL = f"""WITH {SURVIVORS_CTE},
marked AS (
  SELECT video_camera_oid, timestamp_detected,
         CASE WHEN timestamp_detected - lag(timestamp_detected) OVER w > {SESSION_GAP_MS} THEN 1 ELSE 0 END AS brk
  FROM survivors WINDOW w AS (PARTITION BY video_camera_oid ORDER BY timestamp_detected)),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY video_camera_oid ORDER BY timestamp_detected
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT video_camera_oid, min(timestamp_detected) AS session_start, max(timestamp_detected) AS session_end,
       count(*)::BIGINT AS detections
FROM numbered GROUP BY video_camera_oid, sid"""


def detection_volume_forecast(spark: SparkSession, folder: str, history_end_ms: int = REPORTING_END_MS,
                              history_days: int = 28) -> DataFrame:
    """Next day's deduplicated detections per location, for staffing and capacity.

    The history is the ``history_days`` UTC days before ``history_end_ms``;
    detections timed outside it (faulty clocks) are left out.  The forecast
    blends the mean of the last seven days with the same weekday one week
    earlier, both read as zero where a location had no detections.  Each
    location's inputs come from one conditional aggregation, so no calendar
    of all (location, day) pairs is materialized.
    """
    end_day = history_end_ms // MS_PER_DAY
    start_day = end_day - history_days
    surv = dedup.dedup_detections(read_detections(spark, folder))
    day_num = F.floor(F.col(DETECTED_AT) / F.lit(MS_PER_DAY))
    days = surv.select(LOCATION_ID, day_num.alias("__day")).where(
        (F.col("__day") >= start_day) & (F.col("__day") < end_day)
    )
    recent = F.col("__day") >= end_day - 7
    agg = days.groupBy(LOCATION_ID).agg(
        F.count(F.lit(1)).alias("history_detections"),
        F.countDistinct("__day").alias("active_days"),
        F.count(F.when(recent, True)).alias("last_7_days"),
        F.count(F.when(F.col("__day") == end_day - 7, True)).alias("same_weekday_last_week"),
        F.count(F.when(F.col("__day") == end_day - 1, True)).alias("last_day"),
    )
    return agg.select(
        LOCATION_ID,
        F.date_from_unix_date(F.lit(end_day).cast("int")).alias("forecast_day"),
        (0.5 * F.col("last_7_days") / 7.0 + 0.5 * F.col("same_weekday_last_week")).alias("forecast_detections"),
        "last_day", "last_7_days", "same_weekday_last_week", "history_detections", "active_days",
    )
