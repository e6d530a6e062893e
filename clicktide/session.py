"""Session settings every job relies on.

All calendar bucketing in this library is UTC: dates, hours and minutes of
event times are taken in the session time zone, so entry points pin it to UTC.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Top-k windows up to this size are limited per input partition before the
# shuffle (WindowGroupLimit); the trailing timing mean keeps 1,024 rows.
WINDOW_GROUP_LIMIT = 4096


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC and the plan settings the jobs are written for."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(WINDOW_GROUP_LIMIT))
    return spark


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def configure_streaming(spark: SparkSession) -> SparkSession:
    """State of streaming queries goes to RocksDB (on local disk, checkpointed by
    changelog) instead of executor heap, unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(key, ROCKSDB_STATE_STORE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "clicktide") -> SparkSession:
    """A local session for tests, examples and benchmarks (no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CLICKTIDE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    It is the context's checkpoint directory, or else ``spark.checkpoint.dir``,
    which is then registered with the context. Only a local session with
    neither gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="clicktide-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder for one run's outputs."""
    import uuid

    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
