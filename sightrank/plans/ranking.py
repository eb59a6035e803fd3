"""Item rankings over deduplicated detections.

All rankings share one dedup: per (location, detection id) the row least by
(timestamp, camera, item) survives, so repeated reports never count twice
and an id reused at another location counts there too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import frequency_order, ms_to_day, pair_order
from ..operators import dedup, ranking
from ..schemas import CAMERA_ID, DETECTED_AT, DETECTION_ID, ITEM, LOCATION_ID
from ..sources.tables import read_detections
from .sql import COUNTS_CTE, SURVIVORS_CTE

# The busiest location of the detection tables (the largest bigint).
HOT_LOCATION = 9223372036854775807

# Start of the second half of the four-week reporting period, 2026-03-16 00:00 UTC, in ms.
PERIOD_MIDPOINT_MS = 1773619200000


def survivors(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_detections(read_detections(spark, folder))


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.count_items(survivors(spark, folder))


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the detection table, as stored."""
    return read_detections(spark, folder)


PARQUET_SCAN_SQL = "SELECT * FROM detections"


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Detections narrowed to location, detection id and item; repeats kept."""
    return ranking.project_columns(read_detections(spark, folder))


PROJECT_COLUMNS_SQL = "SELECT geographical_location_oid, detection_oid, item_name FROM detections"


def dedup_detections(spark: SparkSession, folder: str) -> DataFrame:
    """One detection per (location, detection id), chosen deterministically."""
    return survivors(spark, folder).select(
        LOCATION_ID, DETECTION_ID, CAMERA_ID, ITEM, DETECTED_AT
    )


DEDUP_DETECTIONS_SQL = f"WITH {SURVIVORS_CTE} SELECT * FROM survivors"


def count_items(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated detections per (location, item), all locations."""
    return pair_counts(spark, folder)


COUNT_ITEMS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM counts"


def sort_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """All (location, item) counts, most frequent first, ties fully broken."""
    return ranking.sort_by(pair_counts(spark, folder), pair_order())


SORT_BY_COUNT_SQL = (
    f"WITH {COUNTS_CTE} SELECT * FROM counts "
    "ORDER BY detection_count DESC, geographical_location_oid, item_name"
)


def ordinal_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every (location, item) count numbered 1..N in frequency order."""
    return ranking.ordinal_rank(pair_counts(spark, folder), pair_order())


ORDINAL_RANK_SQL = f"""WITH {COUNTS_CTE}
SELECT *, row_number() OVER (ORDER BY detection_count DESC, geographical_location_oid, item_name)::BIGINT AS item_rank
FROM counts"""


def top_k(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` (location, item) counts in frequency order, cutting ties."""
    return ranking.top_n(pair_counts(spark, folder), n, pair_order(), rank_col=None)


TOP_K_SQL = (
    f"WITH {COUNTS_CTE} SELECT * FROM counts "
    "ORDER BY detection_count DESC, geographical_location_oid, item_name LIMIT 10"
)


def top_items_global(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent (location, item) pairs in one global list."""
    return ranking.top_n(pair_counts(spark, folder), n, pair_order())


TOP_ITEMS_GLOBAL_SQL = f"""WITH {COUNTS_CTE}
SELECT *, row_number() OVER (ORDER BY detection_count DESC, geographical_location_oid, item_name)::BIGINT AS item_rank
FROM counts QUALIFY item_rank <= 10"""


def top_items_per_location(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent items of every location, rank restarting at 1."""
    return ranking.top_n_per_group(
        pair_counts(spark, folder), [LOCATION_ID], n, frequency_order("detection_count", ITEM)
    )


TOP_ITEMS_PER_LOCATION_SQL = f"""WITH {COUNTS_CTE}
SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
                             ORDER BY detection_count DESC, item_name)::BIGINT AS item_rank
FROM counts QUALIFY item_rank <= 5"""


def top_items_in_location(spark: SparkSession, folder: str, location: int = HOT_LOCATION,
                          n: int = 10) -> DataFrame:
    """The ``n`` most frequent items of one location.

    The location filter reaches the Parquet scan, so only its row groups
    are read where statistics allow.
    """
    rows = read_detections(spark, folder).where(F.col(LOCATION_ID) == F.lit(location))
    counts = ranking.count_by(dedup.dedup_detections(rows), [ITEM])
    return ranking.top_n(counts, n, frequency_order("detection_count", ITEM))


TOP_ITEMS_IN_LOCATION_SQL = f"""WITH {SURVIVORS_CTE}
SELECT item_name, count(*)::BIGINT AS detection_count,
       row_number() OVER (ORDER BY count(*) DESC, item_name)::BIGINT AS item_rank
FROM survivors WHERE geographical_location_oid = {HOT_LOCATION}
GROUP BY item_name QUALIFY item_rank <= 10"""


def top_items_all_locations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent items with all locations pooled."""
    counts = ranking.count_by(survivors(spark, folder), [ITEM])
    return ranking.top_n(counts, n, frequency_order("detection_count", ITEM))


TOP_ITEMS_ALL_LOCATIONS_SQL = f"""WITH {SURVIVORS_CTE}
SELECT item_name, count(*)::BIGINT AS detection_count,
       row_number() OVER (ORDER BY count(*) DESC, item_name)::BIGINT AS item_rank
FROM survivors GROUP BY item_name QUALIFY item_rank <= 10"""


def top_items_per_camera(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent items seen by each camera."""
    counts = ranking.count_by(survivors(spark, folder), [CAMERA_ID, ITEM])
    return ranking.top_n_per_group(counts, [CAMERA_ID], n, frequency_order("detection_count", ITEM))


TOP_ITEMS_PER_CAMERA_SQL = f"""WITH {SURVIVORS_CTE}
SELECT video_camera_oid, item_name, count(*)::BIGINT AS detection_count,
       row_number() OVER (PARTITION BY video_camera_oid ORDER BY count(*) DESC, item_name)::BIGINT AS item_rank
FROM survivors GROUP BY video_camera_oid, item_name QUALIFY item_rank <= 3"""


def daily_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated detections per location, UTC day and item."""
    days = survivors(spark, folder).withColumn("detection_day", ms_to_day(DETECTED_AT))
    return ranking.count_by(days, [LOCATION_ID, "detection_day", ITEM])


DAILY_ITEM_COUNTS_SQL = f"""WITH {SURVIVORS_CTE}
SELECT geographical_location_oid,
       CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_day,
       item_name, count(*)::BIGINT AS detection_count
FROM survivors GROUP BY geographical_location_oid, detection_day, item_name"""


def daily_top_items_per_location(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent items of every location on every UTC day."""
    counts = daily_item_counts(spark, folder)
    return ranking.top_n_per_group(
        counts, [LOCATION_ID, "detection_day"], n, frequency_order("detection_count", ITEM)
    )


DAILY_TOP_ITEMS_PER_LOCATION_SQL = f"""WITH {SURVIVORS_CTE}, days AS (
  SELECT geographical_location_oid,
         CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_day,
         item_name
  FROM survivors)
SELECT geographical_location_oid, detection_day, item_name, count(*)::BIGINT AS detection_count,
       row_number() OVER (PARTITION BY geographical_location_oid, detection_day
                          ORDER BY count(*) DESC, item_name)::BIGINT AS item_rank
FROM days GROUP BY geographical_location_oid, detection_day, item_name QUALIFY item_rank <= 3"""


def item_share_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's share of the deduplicated detections at its location.

    Location totals are a second, much smaller aggregate of the pair counts
    joined back on the location; no window over a hot location is needed.
    """
    counts = pair_counts(spark, folder)
    totals = counts.groupBy(LOCATION_ID).agg(F.sum("detection_count").alias("__total"))
    return counts.join(totals, LOCATION_ID).select(
        LOCATION_ID, ITEM, "detection_count",
        (F.col("detection_count") / F.col("__total")).alias("location_share"),
    )


ITEM_SHARE_PER_LOCATION_SQL = f"""WITH {COUNTS_CTE}
SELECT geographical_location_oid, item_name, detection_count,
       detection_count / sum(detection_count) OVER (PARTITION BY geographical_location_oid) AS location_share
FROM counts"""


def item_location_spread(spark: SparkSession, folder: str) -> DataFrame:
    """For every item: how many locations detect it and how often in total."""
    counts = pair_counts(spark, folder)
    return counts.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("location_count"),
        F.sum("detection_count").alias("detection_count"),
    )


ITEM_LOCATION_SPREAD_SQL = f"""WITH {COUNTS_CTE}
SELECT item_name, count(*)::BIGINT AS location_count, sum(detection_count)::BIGINT AS detection_count
FROM counts GROUP BY item_name"""


def item_rank_changes(spark: SparkSession, folder: str, cutoff_ms: int = PERIOD_MIDPOINT_MS,
                      n: int = 10) -> DataFrame:
    """Ranks of (location, item) pairs before and after ``cutoff_ms``.

    Each half is ranked in full with the distributed ordinal rank; the pairs
    ranked ``n`` or better in either half are kept with both ranks.
    """
    surv = survivors(spark, folder)
    halves = {}
    for name, cond in (("before", F.col(DETECTED_AT) < cutoff_ms),
                       ("after", F.col(DETECTED_AT) >= cutoff_ms)):
        counts = ranking.count_items(surv.where(cond))
        ranked = ranking.ordinal_rank(counts, pair_order())
        halves[name] = ranked.select(
            LOCATION_ID, ITEM,
            F.col("detection_count").alias(f"count_{name}"),
            F.col("item_rank").alias(f"rank_{name}"),
        )
    both = halves["before"].join(halves["after"], [LOCATION_ID, ITEM], "full_outer")
    return both.where((F.col("rank_before") <= n) | (F.col("rank_after") <= n)).select(
        LOCATION_ID, ITEM,
        F.coalesce("count_before", F.lit(0)).cast("bigint").alias("count_before"),
        F.coalesce("count_after", F.lit(0)).cast("bigint").alias("count_after"),
        "rank_before", "rank_after",
    )


ITEM_RANK_CHANGES_SQL = f"""WITH {SURVIVORS_CTE},
before AS (
  SELECT geographical_location_oid, item_name, count(*)::BIGINT AS c,
         row_number() OVER (ORDER BY count(*) DESC, geographical_location_oid, item_name)::BIGINT AS r
  FROM survivors WHERE timestamp_detected < {PERIOD_MIDPOINT_MS} GROUP BY geographical_location_oid, item_name),
after AS (
  SELECT geographical_location_oid, item_name, count(*)::BIGINT AS c,
         row_number() OVER (ORDER BY count(*) DESC, geographical_location_oid, item_name)::BIGINT AS r
  FROM survivors WHERE timestamp_detected >= {PERIOD_MIDPOINT_MS} GROUP BY geographical_location_oid, item_name)
SELECT coalesce(b.geographical_location_oid, a.geographical_location_oid) AS geographical_location_oid,
       coalesce(b.item_name, a.item_name) AS item_name,
       coalesce(b.c, 0)::BIGINT AS count_before, coalesce(a.c, 0)::BIGINT AS count_after,
       b.r AS rank_before, a.r AS rank_after
FROM before b FULL OUTER JOIN after a
  ON b.geographical_location_oid = a.geographical_location_oid AND b.item_name = a.item_name
WHERE b.r <= 10 OR a.r <= 10"""
