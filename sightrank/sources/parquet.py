"""Parquet sink with a guard against overwriting what the job reads."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def default_file_system() -> str:
    """The URI of the file system that paths without a scheme belong to."""
    spark = SparkSession.getActiveSession()
    try:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:  # no session, or one without a local SparkContext handle
        return "file:///"
    return jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf).toString()


def normalize_path(path: str) -> str:
    """One form for all spellings of a path: with its file system named, and local symbolic links resolved."""
    parsed = urlparse(path)
    if not parsed.scheme:
        home = urlparse(default_file_system())
        parsed = parsed._replace(scheme=home.scheme, netloc=home.netloc, path=path)
    if parsed.scheme == "file":
        return "file://" + os.path.realpath(parsed.path)
    return f"{parsed.scheme}://{parsed.netloc}" + os.path.normpath(parsed.path or "/")


def overlaps(a: str, b: str) -> bool:
    """Whether one path equals or lies inside the other."""
    na, nb = normalize_path(a).rstrip("/"), normalize_path(b).rstrip("/")
    return na == nb or na.startswith(nb + "/") or nb.startswith(na + "/")


def check_output_path(output: str, inputs) -> None:
    """Refuse an output that equals, lies inside or contains an input path.

    Overwriting a path the same plan reads deletes the input before it is
    read, so the check runs before anything is written.
    """
    for source in inputs:
        if overlaps(output, source):
            raise ValueError(
                f"output path {output!r} overlaps input path {source!r}; refusing to write"
            )


def write_parquet_overwrite(df: DataFrame, path: str, inputs=()) -> None:
    """Write ``df`` as unpartitioned Parquet, replacing whatever is at ``path``.

    ``inputs`` are paths the job reads besides those of ``df``'s own plan;
    the files ``df`` reads are always checked.
    """
    check_output_path(path, list(inputs) + list(df.inputFiles()))
    df.write.mode("overwrite").parquet(path)


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet table (a missing path is an analysis error)."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return False
        raise
