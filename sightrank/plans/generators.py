"""Stand-in tables sized after the real ones, and the sample-data job.

Usage of the sample-data job::

    python -m sightrank.plans.generators --output DIR --rows N --locations M [--hot-share 0.5] [--seed S]

Each generator takes only a count from the real table, then builds its rows
as a distributed job over ``spark.range``.  The DuckDB SQL reproduces the
same MD5 draws in DuckDB.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ..operators import generate as gen
from ..schemas import ITEM, LOCATION_ID
from ..session import work_path
from ..sources.tables import read_detections, read_locations

GENERATOR_SEED = 7


def gen_skewed_keys(spark: SparkSession, folder: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """As many keys as detections has rows; half of them the hot key."""
    return gen.skewed_keys(spark, read_detections(spark, folder).count(), seed)


def gen_duplicate_ids(spark: SparkSession, folder: str, cut: int = 1000, seed: int = GENERATOR_SEED) -> DataFrame:
    """As many ids as detections has rows, drawn from a pool of rows - ``cut``."""
    return gen.duplicate_ids(spark, read_detections(spark, folder).count(), cut, seed)


def gen_detections(spark: SparkSession, folder: str, cut: int = 3, seed: int = GENERATOR_SEED) -> DataFrame:
    """A skewed stand-in for detections with as many rows, and repeated ids."""
    return gen.detections_like(spark, read_detections(spark, folder).count(), cut, seed)


def gen_locations(spark: SparkSession, folder: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """A stand-in for locations with as many distinct ids, the hot key among them."""
    m = read_locations(spark, folder).select(LOCATION_ID).distinct().count()
    return gen.locations_like(spark, m, seed)


def gen_item_ranks(spark: SparkSession, folder: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """Filler item-rank rows, as many as detections has (location, item) pairs."""
    n = read_detections(spark, folder).select(LOCATION_ID, ITEM).distinct().count()
    return gen.item_ranks_like(spark, n, seed)


def write_sample_tables(spark: SparkSession, output: str, rows: int, locations: int,
                        hot_share: float = 0.5, seed: int = GENERATOR_SEED) -> tuple[str, str]:
    """Write sample ``detections`` and ``locations`` tables under ``output``.

    Ids are drawn from a pool that is 1,000 smaller than the table, or half its size if the table is
    small, so that some repeat and others don't.
    """
    det, loc = gen.sample_tables(spark, rows, locations, seed, hot_share=hot_share,
                                 cut=min(1000, rows // 2))
    det_path, loc_path = f"{output.rstrip('/')}/detections.parquet", f"{output.rstrip('/')}/locations.parquet"
    det.write.mode("overwrite").parquet(det_path)
    loc.write.mode("overwrite").parquet(loc_path)
    return det_path, loc_path


def generate_sample_tables(spark: SparkSession, folder: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """Sample tables sized like a folder's detections and locations; returns the detections written."""
    rows = read_detections(spark, folder).count()
    m = read_locations(spark, folder).select(LOCATION_ID).distinct().count()
    det_path, _ = write_sample_tables(spark, work_path(spark, "sample-tables"), rows, m, seed=seed)
    return spark.read.parquet(det_path)


# --- DuckDB SQL reproducing the draws --------------------------

def _sql_hash(seed: int, tag: str, idx: str) -> str:
    return f"md5(concat_ws(':', '{seed}', '{tag}', CAST({idx} AS VARCHAR)))"


def _sql_draw60(seed: int, tag: str, idx: str) -> str:
    return f"CAST('0x' || substr({_sql_hash(seed, tag, idx)}, 1, 15) AS BIGINT)"


def _sql_draw64(seed: int, tag: str, idx: str) -> str:
    h = _sql_hash(seed, tag, idx)
    return (f"((CAST('0x' || substr({h}, 1, 8) AS BIGINT) - 2147483648) * 4294967296 "
            f"+ CAST('0x' || substr({h}, 9, 8) AS BIGINT))")


def _sql_text(seed: int, tag: str, idx: str, length: int) -> str:
    inner = _sql_draw60(seed, tag, f"concat_ws(':', CAST({idx} AS VARCHAR), CAST(k AS VARCHAR))")
    return (f"array_to_string(list_transform(range(0, {length}), lambda k: "
            f"substr('{gen.ALPHANUMERIC}', CAST(({inner} % 62) + 1 AS INTEGER), 1)), '')")


def _ids(count_sql: str) -> str:
    return f"(SELECT unnest(range(0, ({count_sql}))) AS i)"


_N = "SELECT count(*) FROM detections"
_S = GENERATOR_SEED

GEN_SKEWED_KEYS_SQL = f"""SELECT i AS key_index,
  CASE WHEN i >= (({_N}) + 1) // 2 THEN {gen.HOT_KEY} ELSE {_sql_draw64(_S, 'key', 'i')} END AS key
FROM {_ids(_N)}"""

GEN_DUPLICATE_IDS_SQL = f"""SELECT i AS row_index,
  {_sql_draw64(_S, 'id-pool', f"({_sql_draw60(_S, 'id-slot', 'i')} % (({_N}) - 1000))")} AS detection_oid
FROM {_ids(_N)}"""

GEN_DETECTIONS_SQL = f"""WITH ids AS (
  SELECT i, {_sql_draw60(_S, 'item-slot', 'i')} % (({_N}) - 3) AS item_slot,
         {_sql_draw60(_S, 'id-slot', 'i')} % (({_N}) - 3) AS id_slot,
         i >= (({_N}) + 1) // 2 AS hot
  FROM {_ids(_N)})
SELECT
  CASE WHEN hot THEN {gen.HOT_KEY} ELSE {_sql_draw64(_S, 'location', 'i')} END AS geographical_location_oid,
  {_sql_draw64(_S, 'camera', 'i')} AS video_camera_oid,
  {_sql_draw64(_S, 'id-pool', 'id_slot')} AS detection_oid,
  {_sql_text(_S, 'item', 'item_slot', 12)} AS item_name,
  {_sql_draw64(_S, 'time', 'i')} AS timestamp_detected
FROM ids"""

_M = "SELECT count(DISTINCT geographical_location_oid) FROM locations"

GEN_LOCATIONS_SQL = f"""SELECT
  CASE WHEN i = 0 THEN {gen.HOT_KEY} ELSE {_sql_draw64(_S, 'location-id', 'i')} END AS geographical_location_oid,
  {_sql_text(_S, 'location-name', 'i', 500)} AS geographical_location
FROM {_ids(_M)}"""

_P = "SELECT count(*) FROM (SELECT DISTINCT geographical_location_oid, item_name FROM detections)"

GEN_ITEM_RANKS_SQL = f"""SELECT
  {_sql_draw64(_S, 'rank-location', 'i')} AS geographical_location,
  {_sql_text(_S, 'rank-text', 'i', 500)} AS item_rank,
  {_sql_text(_S, 'rank-item', 'i', 500)} AS item_name
FROM {_ids(_P)}"""


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Write skewed sample detection and location tables.")
    parser.add_argument("--output", required=True, help="folder to write detections.parquet and locations.parquet to")
    parser.add_argument("--rows", type=int, required=True, help="detection rows")
    parser.add_argument("--locations", type=int, required=True, help="distinct locations")
    parser.add_argument("--hot-share", type=float, default=0.5, help="share of rows at the hot location")
    parser.add_argument("--seed", type=int, default=GENERATOR_SEED)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("sample-tables").getOrCreate()
    write_sample_tables(spark, args.output, args.rows, args.locations, args.hot_share, args.seed)


if __name__ == "__main__":
    main()
