"""Validation of landed feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import all_present, null_fields
from ..schemas import DETECTION_COLUMNS


def valid_rows(feed: DataFrame) -> DataFrame:
    """Feed rows whose five detection fields are all present (blank items pass)."""
    return feed.where(all_present(DETECTION_COLUMNS))


def invalid_rows(feed: DataFrame) -> DataFrame:
    """Feed rows missing a detection field, with all columns and ``null_fields`` naming them."""
    return feed.where(~all_present(DETECTION_COLUMNS)).withColumn("null_fields", null_fields(DETECTION_COLUMNS))


def rejection_reasons(feed: DataFrame) -> DataFrame:
    """One row per (rejected row, null field): (batch_id, reason)."""
    return invalid_rows(feed).select("batch_id", F.explode("null_fields").alias("reason"))
