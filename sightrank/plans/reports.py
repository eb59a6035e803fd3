"""Operational reports that combine rankings, data quality and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import frequency_order, ms_to_day
from ..operators import dedup, ranking
from ..operators import reviews as rv
from ..schemas import CAMERA_ID, DETECTED_AT, DETECTION_KEY, ITEM, LOCATION_ID
from ..sources.tables import read_detections, read_reviews
from .activity import REPORTING_END_MS, REPORTING_START_MS
from .reviews import LATEST_CTE
from .sql import SURVIVORS_CTE


def camera_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera: volume, repeated reports, faulty clocks and reviewed false alarms, in one row.

    For maintenance crews: a camera that re-sends a lot, reports impossible
    times or has a high false-alarm rate needs a visit.  Raw-row figures
    come from one partial aggregation of the table; survivor and review
    figures from the shared dedup joined with each detection's latest
    usable review (both keyed on (location, id)).
    """
    rows = read_detections(spark, folder)
    ts = F.col(DETECTED_AT)
    raw = rows.groupBy(CAMERA_ID).agg(
        F.count(F.lit(1)).alias("detection_rows"),
        F.count(F.when((ts < REPORTING_START_MS) | (ts >= REPORTING_END_MS), True)).alias("faulty_time_rows"),
        F.countDistinct(LOCATION_ID).alias("locations"),
    )
    latest = rv.latest_usable_review(read_reviews(spark, folder)).select(*DETECTION_KEY, "verdict")
    surv = dedup.dedup_detections(rows).join(latest, DETECTION_KEY, "left")
    per_camera = surv.groupBy(CAMERA_ID).agg(
        F.count(F.lit(1)).alias("detections"),
        F.count("verdict").alias("reviewed"),
        F.count(F.when(F.col("verdict") == "false_alarm", True)).alias("false_alarms"),
    )
    return raw.join(per_camera, CAMERA_ID, "left").select(
        CAMERA_ID, "detection_rows",
        F.coalesce("detections", F.lit(0)).alias("detections"),
        (F.col("detection_rows") - F.coalesce("detections", F.lit(0))).alias("repeated_rows"),
        "faulty_time_rows", "locations",
        F.coalesce("reviewed", F.lit(0)).alias("reviewed"),
        F.coalesce("false_alarms", F.lit(0)).alias("false_alarms"),
        F.try_divide(F.col("false_alarms"), F.col("reviewed")).alias("false_alarm_rate"),
    )


CAMERA_HEALTH_REPORT_SQL = f"""WITH {SURVIVORS_CTE}, {LATEST_CTE},
raw AS (SELECT video_camera_oid, count(*) AS detection_rows,
               count(*) FILTER (WHERE timestamp_detected < {REPORTING_START_MS}
                                   OR timestamp_detected >= {REPORTING_END_MS}) AS faulty_time_rows,
               count(DISTINCT geographical_location_oid) AS locations
        FROM detections GROUP BY video_camera_oid),
cam AS (SELECT s.video_camera_oid, count(*) AS detections, count(l.v) AS reviewed,
               count(*) FILTER (WHERE l.v = 'false_alarm') AS false_alarms
        FROM survivors s LEFT JOIN latest l USING (geographical_location_oid, detection_oid)
        GROUP BY s.video_camera_oid)
SELECT r.video_camera_oid, r.detection_rows::BIGINT AS detection_rows,
       coalesce(c.detections, 0)::BIGINT AS detections,
       (r.detection_rows - coalesce(c.detections, 0))::BIGINT AS repeated_rows,
       r.faulty_time_rows::BIGINT AS faulty_time_rows, r.locations::BIGINT AS locations,
       coalesce(c.reviewed, 0)::BIGINT AS reviewed, coalesce(c.false_alarms, 0)::BIGINT AS false_alarms,
       CASE WHEN c.reviewed > 0 THEN c.false_alarms / c.reviewed END AS false_alarm_rate
FROM raw r LEFT JOIN cam c USING (video_camera_oid)"""


def item_rank_stability(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per location: how many of its daily top ``n`` items are new from one active day to the next.

    Steady locations keep their top items; noisy cameras or changing scenes
    show many newcomers.  Detections outside the reporting window, which come
    from faulty clocks, would add days that never were.  Daily top lists hold at most ``n`` items, and the
    day-to-day comparison runs over one row per (location, day).
    """
    surv = dedup.dedup_detections(read_detections(spark, folder)).where(
        (F.col(DETECTED_AT) >= REPORTING_START_MS) & (F.col(DETECTED_AT) < REPORTING_END_MS)).withColumn(
        "detection_day", ms_to_day(DETECTED_AT))
    counts = ranking.count_by(surv, [LOCATION_ID, "detection_day", ITEM])
    top = ranking.top_n_per_group(counts, [LOCATION_ID, "detection_day"], n,
                                  frequency_order("detection_count", ITEM))
    daily = top.groupBy(LOCATION_ID, "detection_day").agg(F.collect_set(ITEM).alias("__items"))
    w = Window.partitionBy(LOCATION_ID).orderBy("detection_day")
    changes = daily.withColumn("__prev", F.lag("__items").over(w)).where(F.col("__prev").isNotNull()).select(
        LOCATION_ID, F.size(F.array_except("__items", "__prev")).alias("__new"))
    days = daily.groupBy(LOCATION_ID).agg(F.count(F.lit(1)).alias("active_days"))
    churn = changes.groupBy(LOCATION_ID).agg(
        F.avg("__new").alias("mean_new_items"), F.max("__new").cast("bigint").alias("max_new_items"))
    return days.join(churn, LOCATION_ID, "left").select(
        LOCATION_ID, "active_days", "mean_new_items", "max_new_items")


ITEM_RANK_STABILITY_SQL = f"""WITH {SURVIVORS_CTE},
d AS (SELECT geographical_location_oid, CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_day, item_name
      FROM survivors
      WHERE timestamp_detected >= {REPORTING_START_MS} AND timestamp_detected < {REPORTING_END_MS}),
top AS (SELECT geographical_location_oid, detection_day, item_name,
               row_number() OVER (PARTITION BY geographical_location_oid, detection_day
                                  ORDER BY count(*) DESC, item_name) AS r
        FROM d GROUP BY geographical_location_oid, detection_day, item_name QUALIFY r <= 5),
daily AS (SELECT geographical_location_oid, detection_day, list(item_name) AS items
          FROM top GROUP BY geographical_location_oid, detection_day),
pairs AS (SELECT geographical_location_oid, items,
                 lag(items) OVER (PARTITION BY geographical_location_oid ORDER BY detection_day) AS prev
          FROM daily),
churn AS (SELECT geographical_location_oid,
                 avg(len(list_filter(items, lambda x: NOT list_contains(prev, x)))) AS mean_new_items,
                 max(len(list_filter(items, lambda x: NOT list_contains(prev, x))))::BIGINT AS max_new_items
          FROM pairs WHERE prev IS NOT NULL GROUP BY geographical_location_oid),
days AS (SELECT geographical_location_oid, count(*)::BIGINT AS active_days FROM daily GROUP BY ALL)
SELECT days.geographical_location_oid, active_days, mean_new_items, max_new_items
FROM days LEFT JOIN churn USING (geographical_location_oid)"""


def location_item_trend(spark: SparkSession, folder: str, start_ms: int = REPORTING_START_MS,
                        end_ms: int = REPORTING_END_MS) -> DataFrame:
    """Per (location, item): the least-squares slope of its daily deduplicated counts.

    Days run over the reporting window and a day without detections counts
    as zero.  With x the day number 0..n-1 and y the day's count, the slope
    is (n*Sxy - Sx*Sy) / (n*Sxx - Sx^2); Sx and Sxx depend only on n, and Sxy
    and Sy sum over days with detections, so one aggregation per pair
    suffices and no (pair, day) calendar is built.  Survivors timed outside
    the window are left out.
    """
    from ..functions.columns import MS_PER_DAY

    first_day = start_ms // MS_PER_DAY
    n = (end_ms - start_ms) // MS_PER_DAY
    if n < 2:
        raise ValueError("the window must span at least two days")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    surv = dedup.dedup_detections(read_detections(spark, folder)).where(
        (F.col(DETECTED_AT) >= start_ms) & (F.col(DETECTED_AT) < end_ms))
    x = (F.floor(F.col(DETECTED_AT) / F.lit(MS_PER_DAY)) - F.lit(first_day)).cast("double")
    sums = surv.select(LOCATION_ID, ITEM, x.alias("__x")).groupBy(LOCATION_ID, ITEM).agg(
        F.count(F.lit(1)).alias("detection_count"), F.sum("__x").alias("__sxy"))
    slope = (F.lit(float(n)) * F.col("__sxy") - F.lit(sx) * F.col("detection_count")) / F.lit(n * sxx - sx * sx)
    return sums.select(LOCATION_ID, ITEM, "detection_count", slope.alias("daily_slope"))


LOCATION_ITEM_TREND_SQL = f"""WITH {SURVIVORS_CTE},
s AS (SELECT geographical_location_oid, item_name,
             (timestamp_detected // 86400000 - {REPORTING_START_MS // 86400000}) AS x
      FROM survivors WHERE timestamp_detected >= {REPORTING_START_MS} AND timestamp_detected < {REPORTING_END_MS}),
daily AS (SELECT geographical_location_oid, item_name, x, count(*) AS y FROM s GROUP BY ALL),
pairs AS (SELECT DISTINCT geographical_location_oid, item_name FROM s),
days AS (SELECT range AS x FROM range(0, {(REPORTING_END_MS - REPORTING_START_MS) // 86400000})),
dense AS (SELECT p.geographical_location_oid, p.item_name, d.x, coalesce(daily.y, 0) AS y
          FROM pairs p CROSS JOIN days d
          LEFT JOIN daily USING (geographical_location_oid, item_name, x))
SELECT geographical_location_oid, item_name, sum(y)::BIGINT AS detection_count, regr_slope(y, x) AS daily_slope
FROM dense GROUP BY geographical_location_oid, item_name"""
