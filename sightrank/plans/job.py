"""The item-rank job: two Parquet tables in, the item-rank table out.

Usage::

    python -m sightrank.plans.job --detections D --locations L --output O --n 10 [--scope location]

The whole job is one lazy plan: conform both inputs, keep detections at
known locations (a semi join against the location keys, so repeated
location rows never multiply detections), deduplicate, count, rank, shape
to the item-rank schema and write.  Nothing is collected on the driver.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import frequency_order, pair_order
from ..operators import dedup, joins, ranking
from ..operators.conform import conform
from ..schemas import (
    DETECTION_SCHEMA,
    ITEM,
    ITEM_RANK_SCHEMA,
    LOCATION_ID,
    LOCATION_NAME,
    LOCATION_SCHEMA,
)
from ..session import work_path
from ..sources.parquet import check_output_path, write_parquet_overwrite
from ..sources.tables import DETECTIONS, LOCATIONS, table_path
from .sql import SURVIVORS_CTE

SCOPES = ("global", "location")


def rank_items(detections: DataFrame, locations: DataFrame, n: int, scope: str = "global") -> DataFrame:
    """Ranked (location, item) pairs over known locations, in the item-rank schema."""
    ranking.check_limit(n)
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")
    known = joins.keep_known(detections, locations)
    counts = ranking.count_items(dedup.dedup_detections(known))
    if scope == "global":
        ranked = ranking.top_n(counts, n, pair_order())
    else:
        ranked = ranking.top_n_per_group(counts, [LOCATION_ID], n, frequency_order("detection_count", ITEM))
    # The rank is filtered as a number first and cast to text afterwards, which
    # keeps the per-group limit in the plan.
    return ranked.select(
        F.col(LOCATION_ID).alias(LOCATION_NAME),
        F.col("item_rank").cast("string").alias("item_rank"),
        F.col(ITEM),
    )


def run_item_rank_job(spark: SparkSession, *, detections: str, locations: str, output: str,
                      n: int, scope: str = "global") -> str:
    """Read, rank and write the item-rank table; returns the output path.

    Refuses a negative ``n`` and an output path that overlaps an input
    before anything is read or written.  A rerun replaces the earlier output.
    """
    ranking.check_limit(n)
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")
    check_output_path(output, [detections, locations])
    det = conform(spark.read.parquet(detections), DETECTION_SCHEMA, "detections")
    loc = conform(spark.read.parquet(locations), LOCATION_SCHEMA, "locations")
    result = rank_items(det, loc, n, scope)
    write_parquet_overwrite(result, output, inputs=[detections, locations])
    return output


def read_item_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read an item-rank table back with its declared column order."""
    return spark.read.parquet(path).select(*[f.name for f in ITEM_RANK_SCHEMA.fields])


def item_rank_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Run the job in global scope on a data folder and read its output back."""
    out = work_path(spark, "item-ranks")
    run_item_rank_job(spark, detections=table_path(folder, DETECTIONS),
                      locations=table_path(folder, LOCATIONS), output=out, n=n, scope="global")
    return read_item_ranks(spark, out)


def item_rank_job_per_location(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Run the job in per-location scope on a data folder and read its output back."""
    out = work_path(spark, "item-ranks")
    run_item_rank_job(spark, detections=table_path(folder, DETECTIONS),
                      locations=table_path(folder, LOCATIONS), output=out, n=n, scope="location")
    return read_item_ranks(spark, out)


_KNOWN_COUNTS = SURVIVORS_CTE + """, counts AS (
  SELECT geographical_location_oid, item_name, count(*)::BIGINT AS detection_count
  FROM survivors
  WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
  GROUP BY geographical_location_oid, item_name
)"""

ITEM_RANK_JOB_SQL = f"""WITH {_KNOWN_COUNTS}
SELECT geographical_location_oid AS geographical_location, CAST(item_rank AS VARCHAR) AS item_rank, item_name
FROM (SELECT *, row_number() OVER (ORDER BY detection_count DESC, geographical_location_oid, item_name) AS item_rank
      FROM counts QUALIFY item_rank <= 10)"""

ITEM_RANK_JOB_PER_LOCATION_SQL = f"""WITH {_KNOWN_COUNTS}
SELECT geographical_location_oid AS geographical_location, CAST(item_rank AS VARCHAR) AS item_rank, item_name
FROM (SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
                                   ORDER BY detection_count DESC, item_name) AS item_rank
      FROM counts QUALIFY item_rank <= 5)"""


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Rank the most detected items and write the item-rank table.")
    parser.add_argument("--detections", required=True, help="Parquet path of the detection table")
    parser.add_argument("--locations", required=True, help="Parquet path of the location table")
    parser.add_argument("--output", required=True, help="Parquet path to write; replaced if present")
    parser.add_argument("--n", type=int, required=True, help="how many pairs (or items per location) to keep")
    parser.add_argument("--scope", choices=SCOPES, default="global")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("item-rank-job").getOrCreate()
    run_item_rank_job(spark, detections=args.detections, locations=args.locations,
                      output=args.output, n=args.n, scope=args.scope)


if __name__ == "__main__":
    main()
