"""Intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sightrank.session import checkpoint_dir, work_path


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors lose none of it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read again: for large tables, which it computes only once."""
    path = work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
