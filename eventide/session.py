"""Spark session settings and shared-folder helpers.

Every job in this package is a DataFrame plan, so the only settings that
matter are the ones that shape shuffles and state: adaptive execution (to
coalesce small shuffle partitions and split skewed ones), a UTC session time
zone (window bounds and the day/hour/minute archive directories are UTC), and
a reliable checkpoint folder on shared storage for lineage cuts and streaming
checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE merge small shuffle partitions toward this size and split skewed ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext). Jobs write lineage cuts, streaming checkpoints and
    intermediate tables below it, so on a cluster it must be shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        # A single-JVM session has no other machine to share files with.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a shared location "
        "(or call ensure_checkpoint_dir) before running jobs that cut lineage.")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return spark.sparkContext.getCheckpointDir() or fallback


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job.

    The name carries a random suffix, so concurrent or repeated runs never
    share (or clean up) each other's files.
    """
    root = checkpoint_root(spark)
    return _join(root, f"eventide-{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)
