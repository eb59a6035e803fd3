"""Readers for the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select the declared columns by name, so Parquet scans read only
those (and, after Catalyst's pruning, only the ones a query uses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import (
    DETECTION_SCHEMA,
    FEED_SCHEMA,
    LOCATION_SCHEMA,
    REVIEW_SCHEMA,
)

DETECTIONS = "detections"
LOCATIONS = "locations"
FEED = "detection_feed"
REVIEWS = "detection_reviews"


def table_path(folder: str, table: str) -> str:
    """Path of ``table`` inside a data folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet table; with ``schema``, its columns are selected by name."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_detections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, DETECTIONS), DETECTION_SCHEMA)


def read_locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, LOCATIONS), LOCATION_SCHEMA)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed feed, read with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, FEED))


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, REVIEWS), REVIEW_SCHEMA)


def save_bucketed(df: DataFrame, table: str, path: str, buckets: int, keys: list[str]) -> DataFrame:
    """Store ``df`` as a catalog table at ``path``, bucketed and sorted on ``keys``.

    Later scans of the table are already hash-partitioned on ``keys``, so an
    aggregation, window or join on them (the dedup on (location, detection
    id), the join with reviews) runs without a shuffle.  Choose ``buckets``
    so that a bucket stays near a few hundred megabytes.
    """
    (df.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)
