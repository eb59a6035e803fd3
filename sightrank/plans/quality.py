"""Data-quality reports on the detection table: repeats, conflicts, variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalized_name
from ..schemas import CAMERA_ID, DETECTED_AT, DETECTION_COLUMNS, DETECTION_ID, ITEM, LOCATION_ID
from ..sources.tables import read_detections


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Detection rows stored more than once, with their number of copies."""
    return (
        read_detections(spark, folder)
        .groupBy(*DETECTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


EXACT_DUPLICATE_ROWS_SQL = """SELECT *, count(*)::BIGINT AS copies FROM detections GROUP BY ALL HAVING count(*) >= 2"""


def _items_per_detection(detections: DataFrame) -> DataFrame:
    """One row per (location, id, item): its rows and its least (time, camera).

    Reducing to distinct items first bounds every later group by the number
    of items a detection carries, however often it was re-sent.
    """
    return detections.groupBy(LOCATION_ID, DETECTION_ID, ITEM).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min(F.struct(DETECTED_AT, CAMERA_ID)).alias("__first"),
    )


def conflicting_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Detections whose reports at one location disagree on the item, and the item kept."""
    items = _items_per_detection(read_detections(spark, folder))
    return (
        items.groupBy(LOCATION_ID, DETECTION_ID)
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.array_sort(F.collect_list(ITEM)).alias("items"),
            F.min(F.struct(F.col("__first." + DETECTED_AT), F.col("__first." + CAMERA_ID), F.col(ITEM)))
            .getField(ITEM).alias("kept_item"),
        )
        .where(F.col("item_count") >= 2)
    )


CONFLICTING_DETECTIONS_SQL = """SELECT geographical_location_oid, detection_oid,
       count(DISTINCT item_name)::BIGINT AS item_count,
       list_sort(list(DISTINCT item_name)) AS items,
       arg_min(item_name, (timestamp_detected, video_camera_oid, item_name)) AS kept_item
FROM detections GROUP BY geographical_location_oid, detection_oid
HAVING count(DISTINCT item_name) >= 2"""


def cross_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Detection ids reported at two or more locations, with those locations."""
    pairs = read_detections(spark, folder).select(DETECTION_ID, LOCATION_ID).distinct()
    return (
        pairs.groupBy(DETECTION_ID)
        .agg(
            F.count(F.lit(1)).alias("location_count"),
            F.array_sort(F.collect_list(LOCATION_ID)).alias("location_ids"),
        )
        .where(F.col("location_count") >= 2)
    )


CROSS_LOCATION_IDS_SQL = """SELECT detection_oid, count(DISTINCT geographical_location_oid)::BIGINT AS location_count,
       list_sort(list(DISTINCT geographical_location_oid)) AS location_ids
FROM detections GROUP BY detection_oid HAVING count(DISTINCT geographical_location_oid) >= 2"""


def duplicate_detection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: rows, distinct ids, repeated rows, exact repeats and conflicting ids.

    Whole rows are counted first, partially in every map task, so any number
    of exact copies collapse before the first shuffle; each later step
    (per item, per detection, per location) shuffles already reduced rows.
    """
    detections = read_detections(spark, folder)
    whole = detections.groupBy(*DETECTION_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    items = whole.groupBy(LOCATION_ID, DETECTION_ID, ITEM).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct_rows")
    )
    per_id = items.groupBy(LOCATION_ID, DETECTION_ID).agg(
        F.sum("__rows").alias("__rows"),
        F.sum("__distinct_rows").alias("__distinct_rows"),
        F.count(F.lit(1)).alias("__items"),
    )
    return per_id.groupBy(LOCATION_ID).agg(
        F.sum("__rows").cast("bigint").alias("detection_rows"),
        F.count(F.lit(1)).alias("distinct_detections"),
        (F.sum("__rows") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        (F.sum("__rows") - F.sum("__distinct_rows")).cast("bigint").alias("exact_repeat_rows"),
        F.count(F.when(F.col("__items") >= 2, True)).alias("conflicting_detections"),
    )


DUPLICATE_DETECTION_SUMMARY_SQL = """WITH per_id AS (
  SELECT geographical_location_oid, detection_oid, count(*) AS n,
         count(DISTINCT item_name) AS items,
         count(DISTINCT (video_camera_oid, item_name, timestamp_detected)) AS distinct_rows
  FROM detections GROUP BY ALL)
SELECT geographical_location_oid, sum(n)::BIGINT AS detection_rows, count(*)::BIGINT AS distinct_detections,
       (sum(n) - count(*))::BIGINT AS repeated_rows, (sum(n) - sum(distinct_rows))::BIGINT AS exact_repeat_rows,
       count(*) FILTER (WHERE items >= 2)::BIGINT AS conflicting_detections
FROM per_id GROUP BY geographical_location_oid"""


def distinct_items_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct item names seen at each location, compared exactly."""
    return read_detections(spark, folder).groupBy(LOCATION_ID).agg(
        F.countDistinct(ITEM).alias("distinct_items")
    )


DISTINCT_ITEMS_PER_LOCATION_SQL = """SELECT geographical_location_oid, count(DISTINCT item_name)::BIGINT AS distinct_items
FROM detections GROUP BY geographical_location_oid"""


def item_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Item names that differ only in case, white space or Unicode form.

    Rows are first reduced to distinct raw names with their row counts in
    the JVM; only those distinct names pass through the normalizing UDF.
    """
    names = read_detections(spark, folder).groupBy(ITEM).agg(F.count(F.lit(1)).alias("__rows"))
    normalized = names.withColumn("normalized_name", normalized_name(F.col(ITEM)))
    return (
        normalized.groupBy("normalized_name")
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.array_sort(F.collect_list(ITEM)).alias("variants"),
            F.sum("__rows").cast("bigint").alias("detection_rows"),
        )
        .where(F.col("variant_count") >= 2)
    )
