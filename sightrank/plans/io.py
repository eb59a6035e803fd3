"""Table-level read, conform and write queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.conform import conform
from ..schemas import DETECTION_SCHEMA
from ..session import work_path
from ..sources.parquet import write_parquet_overwrite
from ..sources.tables import DETECTIONS, LOCATIONS, read_table, table_path


def schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Detections conformed to their declared schema, failing on any misfit."""
    return conform(spark.read.parquet(table_path(folder, DETECTIONS)), DETECTION_SCHEMA, "detections")


SCHEMA_CONTRACT_SQL = "SELECT * FROM detections"


def parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write locations, then overwrite the same fresh path with detections, and read it back.

    Shows that the last write alone decides what the path holds.
    """
    out = work_path(spark, "overwrite")
    write_parquet_overwrite(read_table(spark, table_path(folder, LOCATIONS)), out)
    write_parquet_overwrite(read_table(spark, table_path(folder, DETECTIONS)), out)
    return spark.read.parquet(out)


PARQUET_OVERWRITE_SQL = "SELECT * FROM detections"
