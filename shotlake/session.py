"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "shotlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; skew-join splitting guards against a hot player or report.
    The web UI stays off: jobs are batch and report through return values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    with no such setting gets a fresh temporary folder, which is then also
    registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="shotlake-")
    sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
