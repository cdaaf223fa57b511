"""Spark session settings and the shared work folder.

Jobs that write tables (indexes, manifests, booking decisions, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  On a local session without that setting a fresh
folder under the system temporary directory is used and registered as the
checkpoint folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every parkline session should carry: adaptive execution with skew
# splitting, UTC wall clock, no web UI and a disk-backed streaming state store.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen request ids, seats per session) lives in RocksDB
    # on the executors' disks rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores in all.

    Shuffles start with three partitions per core and adaptive execution
    merges them up to 128 MB each, so a stage neither starves the cluster
    nor builds partitions larger than an executor's share of memory; a
    partition more than five times the median (and above 256 MB) is split
    in joins.  Scans read 256 MB splits: corpus rows are whole documents,
    and fewer, larger splits keep the per-task overhead of wide text small.
    """
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 3 * int(total_cores))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    }


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "parkline",
                  extra_conf: dict | None = None) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "16g"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Only a local session may fall back to a folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if root:
        # The cluster named the folder; DataFrame checkpoints need the context to know it too.
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="parkline-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job under the shared root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
