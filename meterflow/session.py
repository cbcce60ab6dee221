"""Session settings every job relies on, and where jobs keep their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Settings the jobs depend on.

    The session is pinned to UTC so hour labels and month boundaries are UTC
    ones; otherwise a daylight-saving change makes two hours share a label
    and a 7-day lateness bound 167 or 169 hours long. Adaptive execution may
    coalesce shuffle partitions down to 16 KB instead of 1 MB, so that writes
    of many small hour partitions keep their parallelism. A local session
    lists table folders on the driver instead of launching a listing job.
    Readings dealt out by record id to drop retries stay where they are when they
    are joined by hour and record id, instead of being shuffled again.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16KB")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    if _master(spark).startswith("local"):
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
    return spark


def _master(spark: SparkSession) -> str:
    """The master URL; a remote (Spark Connect) session exposes it only as a setting."""
    try:
        return spark.sparkContext.master
    except Exception:
        return spark.conf.get("spark.master", "") or ""


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that materialise tables or cut lineage write under it. Only a local
    session without that setting gets a private temporary folder, set as its
    checkpoint directory; on a cluster the setting is required.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _master(spark).startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="meterflow-")
    if sc is None:
        return local
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/meterflow/{job}-{uuid.uuid4().hex[:12]}"
