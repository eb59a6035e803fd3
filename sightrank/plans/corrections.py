"""Corrections of published reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MS_PER_DAY, frequency_order, ms_to_day
from ..operators.feed import valid_rows
from ..operators.ranking import top_n_per_group
from ..schemas import CAMERA_ID, DETECTED_AT, DETECTION_KEY, ITEM, LOCATION_ID
from ..sources.tables import read_feed
from .activity import REPORTING_END_MS, REPORTING_START_MS

TOP = 3
# Daily lists are published so long after the end of their day.
PUBLISHED_AFTER_MS = 2 * 3_600_000


def versions_of_counts(feed: DataFrame, published_after_ms: int = PUBLISHED_AFTER_MS) -> DataFrame:
    """(location, detection_day, item, published, final): the day's counts as known at publication, and as known now.

    One pass over the feed gives both.  A detection's least report counts now; at publication of a day, a report of that
    day counted if it had arrived and no lesser one had.  The earliest arrival among the lesser ones tells.
    """
    day_start = F.col(DETECTED_AT) - F.pmod(F.col(DETECTED_AT), F.lit(MS_PER_DAY))
    due = F.timestamp_millis(day_start + F.lit(MS_PER_DAY + published_after_ms))
    # Repeated messages are reduced to their first arrival before they meet.
    reports = valid_rows(feed).groupBy(*DETECTION_KEY, DETECTED_AT, CAMERA_ID, ITEM).agg(F.min("received_at").alias("arrived"))
    in_order = Window.partitionBy(*DETECTION_KEY).orderBy(DETECTED_AT, CAMERA_ID, ITEM)
    lesser = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return reports.withColumn("due", due).select(
        LOCATION_ID, ms_to_day(DETECTED_AT).alias("detection_day"), ITEM,
        ((F.col("arrived") < F.col("due")) & F.coalesce(F.min("arrived").over(lesser) >= F.col("due"), F.lit(True))).alias(
            "was_known"), (F.row_number().over(in_order) == 1).alias("is_least")).groupBy(
        LOCATION_ID, "detection_day", ITEM).agg(F.count_if("was_known").alias("published"), F.count_if("is_least").alias("final"))


def daily_rank_corrections(spark: SparkSession, folder: str, n: int = TOP) -> DataFrame:
    """Daily lists of a location's most detected items that late detections changed after publication."""
    feed = read_feed(spark, folder).where((F.col(DETECTED_AT) >= REPORTING_START_MS) & (F.col(DETECTED_AT) < REPORTING_END_MS))
    counts = versions_of_counts(feed).select(LOCATION_ID, "detection_day", ITEM, F.explode(F.create_map(
        F.lit("published"), "published", F.lit("final"), "final")).alias("version", "detection_count")).where("detection_count > 0")
    top = top_n_per_group(counts, [LOCATION_ID, "detection_day", "version"], n, frequency_order("detection_count", ITEM))

    def items(version: str) -> Column:
        ranked = F.collect_list(F.when(F.col("version") == version, F.struct("item_rank", ITEM)))
        return F.sort_array(ranked)[ITEM].alias(f"{version}_items")

    return top.groupBy(LOCATION_ID, "detection_day").agg(items("published"), items("final")).where(
        "published_items != final_items")


DAILY_RANK_CORRECTIONS_SQL = f"""WITH sound AS (
  SELECT *, timestamp_detected // {MS_PER_DAY} AS day FROM detection_feed
  WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL AND detection_oid IS NOT NULL
    AND item_name IS NOT NULL AND timestamp_detected >= {REPORTING_START_MS} AND timestamp_detected < {REPORTING_END_MS}),
days AS (SELECT DISTINCT day FROM sound),
known AS (  -- every report as of every publication, and as of now (day null)
  SELECT d.day AS as_of, s.* FROM sound s JOIN days d ON epoch_ms(s.received_at) < (d.day + 1) * {MS_PER_DAY} + {PUBLISHED_AFTER_MS}
  UNION ALL SELECT NULL, * FROM sound),
least AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (PARTITION BY as_of, geographical_location_oid, detection_oid
                             ORDER BY timestamp_detected, video_camera_oid, item_name) = 1),
counts AS (
  SELECT geographical_location_oid, day, as_of IS NULL AS final, item_name, count(*) AS n
  FROM least WHERE as_of IS NULL OR as_of = day GROUP BY ALL),
top AS (
  SELECT *, row_number() OVER (PARTITION BY geographical_location_oid, day, final ORDER BY n DESC, item_name) AS item_rank
  FROM counts QUALIFY item_rank <= {TOP}),
lists AS (
  SELECT geographical_location_oid, CAST(epoch_ms(day * {MS_PER_DAY}) AS DATE) AS detection_day,
         coalesce(list(item_name ORDER BY item_rank) FILTER (WHERE NOT final), []) AS published_items,
         coalesce(list(item_name ORDER BY item_rank) FILTER (WHERE final), []) AS final_items
  FROM top GROUP BY ALL)
SELECT * FROM lists WHERE published_items <> final_items"""
