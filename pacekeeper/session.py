"""Spark session defaults and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC rendering, adaptive execution with skew handling,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pacekeeper", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def list_in_few_tasks(spark: SparkSession) -> None:
    """Have Spark look up long lists of files in a few tasks for each core.

    Unless told otherwise it starts a task for each file or folder, up to 10,000 of them, which
    takes far longer than the lookup itself. A value that the session was given stays.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach). In local mode,
    where the driver's disk is the only disk, an unset value is replaced by a fresh
    temporary folder so that single-machine runs and tests work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store)")
    folder = tempfile.mkdtemp(prefix="pacekeeper-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/pacekeeper/{purpose}-{uuid.uuid4().hex[:12]}"
