"""Queries over the location dimension and its fit with the detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import frequency_order
from ..operators import dedup, joins, ranking
from ..schemas import DETECTION_ID, ITEM, LOCATION_ID, LOCATION_NAME
from ..sources.tables import read_detections, read_locations
from .sql import COUNTS_CTE


def unique_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per location id with its greatest name."""
    return joins.unique_dimension(read_locations(spark, folder))


UNIQUE_DIMENSION_SQL = """SELECT geographical_location_oid, max(geographical_location) AS geographical_location
FROM locations GROUP BY geographical_location_oid"""


def broadcast_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each detection with its location attached; unknown locations drop out."""
    dim = joins.unique_dimension(read_locations(spark, folder))
    return joins.lookup_join(read_detections(spark, folder), dim)


BROADCAST_LOOKUP_JOIN_SQL = f"""WITH dim AS ({UNIQUE_DIMENSION_SQL})
SELECT d.*, dim.geographical_location_oid AS dim_geographical_location_oid, dim.geographical_location
FROM detections d JOIN dim ON d.geographical_location_oid = dim.geographical_location_oid"""


def orphan_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Per location id missing from the dimension: its rows and distinct ids."""
    orphans = joins.drop_known(read_detections(spark, folder), read_locations(spark, folder))
    return orphans.groupBy(LOCATION_ID).agg(
        F.count(F.lit(1)).alias("detection_rows"),
        F.countDistinct(DETECTION_ID).alias("distinct_detections"),
    )


ORPHAN_DETECTIONS_SQL = """SELECT geographical_location_oid, count(*)::BIGINT AS detection_rows,
       count(DISTINCT detection_oid)::BIGINT AS distinct_detections
FROM detections
WHERE geographical_location_oid NOT IN (SELECT geographical_location_oid FROM locations)
GROUP BY geographical_location_oid"""


def idle_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations with no detections, with their row count in the dimension.

    The detection side is first reduced to its distinct locations (a
    partial aggregate, tiny after the map side), then anti-joined.
    """
    seen = read_detections(spark, folder).select(LOCATION_ID).distinct()
    idle = read_locations(spark, folder).join(seen, LOCATION_ID, "left_anti")
    return idle.groupBy(LOCATION_ID).agg(F.count(F.lit(1)).alias("location_rows"))


IDLE_LOCATIONS_SQL = """SELECT geographical_location_oid, count(*)::BIGINT AS location_rows
FROM locations
WHERE geographical_location_oid NOT IN (SELECT geographical_location_oid FROM detections)
GROUP BY geographical_location_oid"""


def duplicate_location_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids held by two or more rows, with their distinct names."""
    return (
        read_locations(spark, folder)
        .groupBy(LOCATION_ID)
        .agg(
            F.count(F.lit(1)).alias("location_rows"),
            F.array_sort(F.collect_set(LOCATION_NAME)).alias("names"),
        )
        .where(F.col("location_rows") >= 2)
    )


DUPLICATE_LOCATION_KEYS_SQL = """SELECT geographical_location_oid, count(*)::BIGINT AS location_rows,
       list_sort(list(DISTINCT geographical_location)) AS names
FROM locations GROUP BY geographical_location_oid HAVING count(*) >= 2"""


def shared_location_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names used by two or more location ids, with those ids."""
    return (
        read_locations(spark, folder)
        .groupBy(LOCATION_NAME)
        .agg(F.array_sort(F.collect_set(LOCATION_ID)).alias("location_ids"))
        .select(LOCATION_NAME, F.size("location_ids").cast("bigint").alias("id_count"), "location_ids")
        .where(F.col("id_count") >= 2)
    )


SHARED_LOCATION_NAMES_SQL = """SELECT geographical_location, count(DISTINCT geographical_location_oid)::BIGINT AS id_count,
       list_sort(list(DISTINCT geographical_location_oid)) AS location_ids
FROM locations GROUP BY geographical_location HAVING count(DISTINCT geographical_location_oid) >= 2"""


def named_item_rank_report(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` most detected items of every known location, with its name.

    Detections are restricted to known locations before the dedup, and the
    collapsed dimension (one row per id) is joined to the ranked rows only,
    which are at most ``n`` per location.
    """
    locations = read_locations(spark, folder)
    known = joins.keep_known(read_detections(spark, folder), locations)
    counts = ranking.count_items(dedup.dedup_detections(known))
    top = ranking.top_n_per_group(counts, [LOCATION_ID], n, frequency_order("detection_count", ITEM))
    names = joins.broadcast_if_small(joins.unique_dimension(locations))
    return top.join(names, LOCATION_ID).select(
        LOCATION_ID, LOCATION_NAME, ITEM, "detection_count", "item_rank"
    )


NAMED_ITEM_RANK_REPORT_SQL = f"""WITH {COUNTS_CTE}, dim AS ({UNIQUE_DIMENSION_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
                               ORDER BY detection_count DESC, item_name)::BIGINT AS item_rank
  FROM counts QUALIFY item_rank <= 5)
SELECT r.geographical_location_oid, dim.geographical_location, r.item_name, r.detection_count, r.item_rank
FROM ranked r JOIN dim USING (geographical_location_oid)"""
