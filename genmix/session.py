"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# shuffle sizes from run-time statistics and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "genmix", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def n_executors(spark: SparkSession) -> int:
    """The number of executors at work now; 1 in local mode."""
    known = spark._jsc.sc().statusTracker().getExecutorInfos()  # the driver is among them
    return max(1, len(known) - 1)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state (checkpoints, snapshots, stream
    progress) write below it, so every executor can read what others wrote.
    When the setting is missing, a local-mode session (one machine, e.g. a
    laptop or a test) gets a new temporary folder; on a cluster it is an
    error, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="genmix-local-")
        spark.conf.set("spark.checkpoint.dir", base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{base.rstrip('/')}/rdd-checkpoints")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/genmix-runs/{name}-{uuid.uuid4().hex[:12]}"
