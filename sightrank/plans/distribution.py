"""How detection rows spread over locations and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import distribution as dist
from ..operators import ranking
from ..schemas import DETECTION_ID, LOCATION_ID
from ..sources.tables import read_detections

# Partitions used by the spreading queries.
SPREAD_PARTITIONS = 8
SKEW_PARTITIONS = 16
# Buckets of the fair-share salt plan.
SALT_BUCKETS = 64


def partition_row_counts(spark: SparkSession, folder: str, partitions: int = SPREAD_PARTITIONS) -> DataFrame:
    """Rows in each partition after spreading detections by location."""
    spread = dist.hash_spread(read_detections(spark, folder), partitions, [LOCATION_ID])
    return dist.partition_sizes(spread)


def reconcile_row_counts(spark: SparkSession, folder: str, partitions: int = SPREAD_PARTITIONS) -> DataFrame:
    """Rows before and after spreading by location; fails if they differ."""
    before, after = dist.counted_spread(read_detections(spark, folder), partitions, [LOCATION_ID])
    dist.check_counts(before, after)
    return spark.createDataFrame(
        [(before, after, before == after)],
        "rows_before bigint, rows_after bigint, counts_match boolean",
    )


RECONCILE_ROW_COUNTS_SQL = """SELECT count(*)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after, true AS counts_match
FROM detections"""


def hash_repartition(spark: SparkSession, folder: str, partitions: int = SPREAD_PARTITIONS) -> DataFrame:
    """Per location: its rows after a kept, checked spread by location, and partitions holding them."""
    kept = dist.kept_spread(read_detections(spark, folder), partitions, [LOCATION_ID])
    return dist.keys_per_partition(kept, LOCATION_ID)


HASH_REPARTITION_SQL = """SELECT geographical_location_oid, count(*)::BIGINT AS detection_rows, 1::BIGINT AS partitions_holding
FROM detections GROUP BY geographical_location_oid"""


def spread_skew(spark: SparkSession, folder: str, partitions: int = SKEW_PARTITIONS) -> DataFrame:
    """Per location: rows and partitions holding them after spreading by (location, id).

    The detection id splits a hot location over every partition while the
    rows of one detection stay together.
    """
    spread = dist.hash_spread(read_detections(spark, folder), partitions, [LOCATION_ID, DETECTION_ID])
    return dist.keys_per_partition(spread, LOCATION_ID)


def skew_salt_plan(spark: SparkSession, folder: str, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Salt buckets per location so no bucket exceeds 1/``buckets`` of all rows."""
    detections = read_detections(spark, folder)
    rows = ranking.count_by(detections, [LOCATION_ID], "detection_rows")
    return dist.salt_buckets(rows, "detection_rows", detections.count(), buckets)


SKEW_SALT_PLAN_SQL = """WITH r AS (SELECT geographical_location_oid, count(*) AS detection_rows FROM detections GROUP BY ALL),
t AS (SELECT ceil(count(*) / 64) AS fair FROM detections)
SELECT geographical_location_oid, detection_rows::BIGINT AS detection_rows,
       greatest(1, ceil(detection_rows / fair))::BIGINT AS salt_buckets
FROM r, t"""


def location_skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per location, their share of all rows, and the load rank."""
    detections = read_detections(spark, folder)
    total = detections.count()
    rows = ranking.count_by(detections, [LOCATION_ID], "detection_rows").withColumn(
        "row_share", F.col("detection_rows") / F.lit(float(total))
    )
    return ranking.ordinal_rank(
        rows, [F.col("detection_rows").desc(), F.col(LOCATION_ID).asc()], rank_col="load_rank"
    )


LOCATION_SKEW_PROFILE_SQL = """SELECT geographical_location_oid, count(*)::BIGINT AS detection_rows,
       count(*) / sum(count(*)) OVER () AS row_share,
       row_number() OVER (ORDER BY count(*) DESC, geographical_location_oid)::BIGINT AS load_rank
FROM detections GROUP BY geographical_location_oid"""


def write_by_location(detections: DataFrame, output: str, buckets: int = SALT_BUCKETS) -> str:
    """Write detections partitioned by location, no file holding more than a fair share of rows.

    A plain ``partitionBy`` after a shuffle on the location writes a hot
    location from one task; salting by detection id gives it as many tasks
    as the salt plan assigns, and ``maxRecordsPerFile`` caps every file at
    the fair share, ``ceil(rows / buckets)``.
    """
    import math

    from ..sources.parquet import check_output_path

    check_output_path(output, detections.inputFiles())
    total = detections.count()
    rows = ranking.count_by(detections, [LOCATION_ID], "detection_rows")
    plan = dist.salt_buckets(rows, "detection_rows", total, buckets)
    spread = dist.salted_spread(detections, plan, LOCATION_ID, DETECTION_ID).drop("salt")
    (spread.write.mode("overwrite").option("maxRecordsPerFile", max(1, math.ceil(total / buckets)))
     .partitionBy(LOCATION_ID).parquet(output))
    return output
