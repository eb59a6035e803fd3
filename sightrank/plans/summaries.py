"""Stored summaries that answer later questions without the rows they were made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ms_to_day
from ..operators.feed import valid_rows
from ..schemas import DETECTED_AT, DETECTION_ID, LOCATION_ID
from ..session import work_path
from ..sources.tables import read_detections, read_feed
from .activity import REPORTING_END_MS, REPORTING_START_MS
from .feed import FEED_SURVIVORS_CTE, feed_survivors

# Size of a delay summary: ranks err by less than 0.4% (99% of the time), and it takes about 20 KB at most.
DELAY_SKETCH_K = 1000
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Size of an id summary, as a power of two: up to 32,768 distinct ids it is exact, beyond it errs by about 0.6%.
ID_SKETCH_LG = 15


def store_delays(feed: DataFrame, path: str) -> None:
    """Write one summary of arrival delays per location and day of detection: (location, detection_day, detections, delays)."""
    delay = F.unix_millis("received_at") - F.col(DETECTED_AT)
    survivors = feed_survivors(feed).where((F.col(DETECTED_AT) >= REPORTING_START_MS) & (F.col(DETECTED_AT) < REPORTING_END_MS))
    survivors.groupBy(LOCATION_ID, ms_to_day(DETECTED_AT).alias("detection_day")).agg(
        F.count(F.lit(1)).alias("detections"), F.kll_sketch_agg_bigint(delay, DELAY_SKETCH_K).alias("delays")).write.parquet(path)


def delay_quantiles(summaries: DataFrame, *by: str) -> DataFrame:
    """Quantiles of the delays in stored summaries, merged over everything but the columns ``by``."""
    merged = summaries.groupBy(*by).agg(
        F.sum("detections").alias("detections"), F.kll_merge_agg_bigint("delays", DELAY_SKETCH_K).alias("delays"))
    return merged.select(*by, "detections", *[
        F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """How long detections take to arrive, per location and day, and per location over all its days (day null)."""
    path = work_path(spark, "arrival-delays")
    store_delays(read_feed(spark, folder), path)
    stored = spark.read.parquet(path)
    daily = delay_quantiles(stored, LOCATION_ID, "detection_day")
    return daily.unionByName(delay_quantiles(stored, LOCATION_ID).withColumn("detection_day", F.lit(None).cast("date")))


# Exact delays, to hold estimates against.
DELAYS_SQL = f"""WITH {FEED_SURVIVORS_CTE}
SELECT geographical_location_oid, CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_day,
       epoch_ms(received_at) - timestamp_detected AS delay
FROM feed_survivors WHERE timestamp_detected >= {REPORTING_START_MS} AND timestamp_detected < {REPORTING_END_MS}"""


def id_summaries(rows: DataFrame) -> DataFrame:
    """(location, ids): a summary of each location's distinct detection ids."""
    return rows.groupBy(LOCATION_ID).agg(F.theta_sketch_agg(DETECTION_ID, ID_SKETCH_LG).alias("ids"))


def overlap_with_table(load: DataFrame, stored: DataFrame) -> DataFrame:
    """Per location, the estimated distinct ids in the table, in a load and in both, from the table's stored summaries."""
    both = stored.withColumnRenamed("ids", "table_ids").join(id_summaries(load).withColumnRenamed("ids", "load_ids"), LOCATION_ID, "full")

    def distinct(ids: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(ids), F.lit(0))

    return both.select(LOCATION_ID, distinct(F.col("table_ids")).alias("table_detections"), distinct(F.col("load_ids")).alias(
        "load_detections"), distinct(F.theta_intersection("table_ids", "load_ids")).alias("shared_detections"))


# Until then a first run of the load is taken to have come.
STOPPED_AT = "2026-03-16 00:00:00"


def feed_overlap_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """How many detections of the feed the table already holds, if an earlier load of the feed stopped halfway.

    The table is all detections and the part of the feed received before ``STOPPED_AT``.
    """
    load = valid_rows(read_feed(spark, folder))
    loaded = load.where(F.unix_millis("received_at") < F.unix_millis(F.lit(f"{STOPPED_AT}+00:00").cast("timestamp")))
    table = read_detections(spark, folder).select(LOCATION_ID, DETECTION_ID).union(loaded.select(LOCATION_ID, DETECTION_ID))
    path = work_path(spark, "table-ids")
    id_summaries(table).write.parquet(path)
    return overlap_with_table(load, spark.read.parquet(path))


# Exact counts, to hold estimates against.
OVERLAP_SQL = f"""WITH load AS (
  SELECT DISTINCT geographical_location_oid, detection_oid, min(received_at) < '{STOPPED_AT}' AS loaded FROM detection_feed
  WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL AND detection_oid IS NOT NULL
    AND item_name IS NOT NULL AND timestamp_detected IS NOT NULL GROUP BY ALL),
every AS (
  SELECT geographical_location_oid, detection_oid, true AS in_table, false AS in_load FROM detections
  UNION ALL SELECT geographical_location_oid, detection_oid, loaded, true FROM load),
ids AS (SELECT geographical_location_oid, detection_oid, bool_or(in_table) AS t, bool_or(in_load) AS l FROM every GROUP BY ALL)
SELECT geographical_location_oid, count(*) FILTER (WHERE t), count(*) FILTER (WHERE l), count(*) FILTER (WHERE t AND l), count(*)
FROM ids GROUP BY 1"""
