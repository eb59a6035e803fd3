"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC for day and hour boundaries, adaptive
# execution for partition coalescing and skew splitting, and RocksDB for
# streaming state, which keeps large dedup state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Target size of a scan split and of a shuffle partition after coalescing.
PARTITION_BYTES = 256 * 1024 * 1024


def partition_settings(input_bytes: int, cores: int, target_bytes: int = PARTITION_BYTES) -> dict:
    """Scan and shuffle sizes for an input of ``input_bytes`` on ``cores`` task slots.

    Scans split at ``target_bytes``.  Shuffles start with enough partitions
    for every one to stay near ``target_bytes`` even if a shuffle carried
    the whole input (and at least two per core); adaptive execution then
    coalesces the small ones to about ``target_bytes`` each.  At 100 TB this
    gives about 400,000 initial partitions, which keeps every reducer's
    share within executor memory.
    """
    parts = max(2 * cores, math.ceil(input_bytes / target_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
    }


def apply_partition_settings(spark: SparkSession, input_bytes: int, cores: int) -> dict:
    """Set ``partition_settings`` on a running session (SQL settings only)."""
    conf = partition_settings(input_bytes, cores)
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf


def build_session(master: str = "local[*]", app_name: str = "sightrank",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    On a cluster the caller normally owns the session; this helper is for
    local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names it; only a local session without one gets a fresh
    folder of its own, so that tests and local runs work.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext handle, such as Spark Connect
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="sightrank-ckpt-")
    sc.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/sightrank-work/{name}-{uuid.uuid4().hex}"
