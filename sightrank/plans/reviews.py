"""Queries that combine detections with analysts' reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import pair_order
from ..operators import dedup, ranking
from ..operators import reviews as rv
from ..schemas import CAMERA_ID, DETECTION_ID, DETECTION_KEY, ITEM, LOCATION_ID
from ..sources.tables import read_detections, read_reviews
from .sql import SURVIVORS_CTE

# Latest usable review per detection, in DuckDB SQL.
LATEST_CTE = """usable AS (
  SELECT *, lower(trim(verdict)) AS v FROM detection_reviews
  WHERE lower(trim(verdict)) IN ('confirmed', 'false_alarm', 'wrong_item')
), latest AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid, detection_oid
                             ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""


def _survivors(spark, folder):
    return dedup.dedup_detections(read_detections(spark, folder))


def _reviewed_survivors(spark, folder) -> DataFrame:
    """Survivors that have a latest usable review, with its verdict.

    Survivors come out of the dedup hash-partitioned on (location, id), so the
    join on the same key does not shuffle them again.
    """
    latest = rv.latest_usable_review(read_reviews(spark, folder)).select(
        *DETECTION_KEY, "verdict", "corrected_item_name"
    )
    return _survivors(spark, folder).join(latest, DETECTION_KEY, "inner")


def latest_review_per_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewed detection's settled verdict, review count and presence in detections."""
    reviews = read_reviews(spark, folder)
    counts = reviews.groupBy(*DETECTION_KEY).agg(F.count(F.lit(1)).alias("review_count"))
    latest = rv.latest_usable_review(reviews).select(*DETECTION_KEY, "verdict", "corrected_item_name")
    present = rv.keys_present(read_detections(spark, folder), reviews).withColumn("__present", F.lit(True))
    return (
        counts.join(latest, DETECTION_KEY, "left")
        .join(present, DETECTION_KEY, "left")
        .select(*DETECTION_KEY, "verdict", "corrected_item_name", "review_count",
                F.coalesce("__present", F.lit(False)).alias("in_detections"))
    )


LATEST_REVIEW_PER_DETECTION_SQL = f"""WITH {LATEST_CTE},
counts AS (SELECT geographical_location_oid, detection_oid, count(*)::BIGINT AS review_count
           FROM detection_reviews GROUP BY ALL),
present AS (SELECT DISTINCT geographical_location_oid, detection_oid FROM detections)
SELECT c.geographical_location_oid, c.detection_oid, l.v AS verdict, l.corrected_item_name, c.review_count,
       p.detection_oid IS NOT NULL AS in_detections
FROM counts c
LEFT JOIN latest l USING (geographical_location_oid, detection_oid)
LEFT JOIN present p USING (geographical_location_oid, detection_oid)"""


def review_precision_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: reviewed survivors, their latest verdicts, and the confirmed share."""
    reviewed = _reviewed_survivors(spark, folder)
    return reviewed.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("reviewed"),
        F.count(F.when(F.col("verdict") == "confirmed", True)).alias("confirmed"),
        F.count(F.when(F.col("verdict") == "false_alarm", True)).alias("false_alarm"),
        F.count(F.when(F.col("verdict") == "wrong_item", True)).alias("wrong_item"),
    ).withColumn("precision", F.col("confirmed") / F.col("reviewed"))


REVIEW_PRECISION_PER_ITEM_SQL = f"""WITH {SURVIVORS_CTE}, {LATEST_CTE}
SELECT s.item_name, count(*)::BIGINT AS reviewed,
       count(*) FILTER (WHERE l.v = 'confirmed')::BIGINT AS confirmed,
       count(*) FILTER (WHERE l.v = 'false_alarm')::BIGINT AS false_alarm,
       count(*) FILTER (WHERE l.v = 'wrong_item')::BIGINT AS wrong_item,
       (count(*) FILTER (WHERE l.v = 'confirmed')) / count(*) AS precision
FROM survivors s JOIN latest l USING (geographical_location_oid, detection_oid)
GROUP BY s.item_name"""


def review_coverage_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: survivors, those with any review, and the reviewed share."""
    reviewed_keys = read_reviews(spark, folder).select(*DETECTION_KEY).distinct().withColumn("__r", F.lit(1))
    joined = _survivors(spark, folder).join(reviewed_keys, DETECTION_KEY, "left")
    return joined.groupBy(LOCATION_ID).agg(
        F.count(F.lit(1)).alias("detections"),
        F.count("__r").alias("reviewed"),
    ).withColumn("coverage", F.col("reviewed") / F.col("detections"))


REVIEW_COVERAGE_PER_LOCATION_SQL = f"""WITH {SURVIVORS_CTE},
r AS (SELECT DISTINCT geographical_location_oid, detection_oid FROM detection_reviews)
SELECT s.geographical_location_oid, count(*)::BIGINT AS detections, count(r.detection_oid)::BIGINT AS reviewed,
       count(r.detection_oid) / count(*) AS coverage
FROM survivors s LEFT JOIN r USING (geographical_location_oid, detection_oid)
GROUP BY s.geographical_location_oid"""


def camera_false_alarm_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera: reviewed survivors, false alarms among them, and the rate."""
    reviewed = _reviewed_survivors(spark, folder)
    return reviewed.groupBy(CAMERA_ID).agg(
        F.count(F.lit(1)).alias("reviewed"),
        F.count(F.when(F.col("verdict") == "false_alarm", True)).alias("false_alarms"),
    ).withColumn("false_alarm_rate", F.col("false_alarms") / F.col("reviewed"))


CAMERA_FALSE_ALARM_RATES_SQL = f"""WITH {SURVIVORS_CTE}, {LATEST_CTE}
SELECT s.video_camera_oid, count(*)::BIGINT AS reviewed,
       count(*) FILTER (WHERE l.v = 'false_alarm')::BIGINT AS false_alarms,
       (count(*) FILTER (WHERE l.v = 'false_alarm')) / count(*) AS false_alarm_rate
FROM survivors s JOIN latest l USING (geographical_location_oid, detection_oid)
GROUP BY s.video_camera_oid"""


def reviewer_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Detections whose usable reviews disagree, with verdicts and reviewers in review order."""
    usable = rv.usable_reviews(read_reviews(spark, folder))
    grouped = usable.groupBy(*DETECTION_KEY).agg(
        F.countDistinct("verdict").alias("__kinds"),
        F.array_sort(F.collect_list(F.struct("reviewed_at", "review_id", "verdict", "reviewer"))).alias("__r"),
    )
    return grouped.where(F.col("__kinds") >= 2).select(
        *DETECTION_KEY,
        F.transform("__r", lambda r: r["verdict"]).alias("verdicts"),
        F.transform("__r", lambda r: r["reviewer"]).alias("reviewers"),
    )


REVIEWER_DISAGREEMENTS_SQL = """WITH usable AS (
  SELECT *, lower(trim(verdict)) AS v FROM detection_reviews
  WHERE lower(trim(verdict)) IN ('confirmed', 'false_alarm', 'wrong_item'))
SELECT geographical_location_oid, detection_oid,
       list(v ORDER BY reviewed_at, review_id) AS verdicts,
       list(reviewer ORDER BY reviewed_at, review_id) AS reviewers
FROM usable GROUP BY geographical_location_oid, detection_oid
HAVING count(DISTINCT v) >= 2"""


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews naming a (location, detection id) that no detection row has."""
    reviews = read_reviews(spark, folder)
    present = rv.keys_present(read_detections(spark, folder), reviews)
    return reviews.join(present, DETECTION_KEY, "left_anti").select(
        "review_id", DETECTION_ID, LOCATION_ID, "reviewed_at"
    )


ORPHAN_REVIEWS_SQL = """SELECT review_id, detection_oid, geographical_location_oid, reviewed_at
FROM detection_reviews r
WHERE NOT EXISTS (SELECT 1 FROM detections d
                  WHERE d.geographical_location_oid = r.geographical_location_oid
                    AND d.detection_oid = r.detection_oid)"""


def reviewed_item_rank_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most detected pairs after reviews: false alarms out, wrong items relabelled."""
    latest = rv.latest_usable_review(read_reviews(spark, folder)).select(
        *DETECTION_KEY, "verdict", "corrected_item_name"
    )
    joined = _survivors(spark, folder).join(latest, DETECTION_KEY, "left")
    kept = joined.where(~F.coalesce(F.col("verdict") == "false_alarm", F.lit(False)))
    relabelled = kept.withColumn(
        ITEM,
        F.when((F.col("verdict") == "wrong_item") & F.col("corrected_item_name").isNotNull(),
               F.col("corrected_item_name")).otherwise(F.col(ITEM)),
    )
    return ranking.top_n(ranking.count_items(relabelled), n, pair_order())


REVIEWED_ITEM_RANK_JOB_SQL = f"""WITH {SURVIVORS_CTE}, {LATEST_CTE},
relabelled AS (
  SELECT s.geographical_location_oid,
         CASE WHEN l.v = 'wrong_item' AND l.corrected_item_name IS NOT NULL THEN l.corrected_item_name
              ELSE s.item_name END AS item_name
  FROM survivors s LEFT JOIN latest l USING (geographical_location_oid, detection_oid)
  WHERE l.v IS NULL OR l.v <> 'false_alarm')
SELECT geographical_location_oid, item_name, count(*)::BIGINT AS detection_count,
       row_number() OVER (ORDER BY count(*) DESC, geographical_location_oid, item_name)::BIGINT AS item_rank
FROM relabelled GROUP BY geographical_location_oid, item_name QUALIFY item_rank <= 10"""
