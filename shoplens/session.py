"""Session settings and shared storage locations.

Jobs that write layers (clean, feature, model output) or cut lineage need a
folder every executor can reach. The cluster names it in
``spark.checkpoint.dir``; :func:`storage_root` reads it from the session. Only
a local-mode session without that setting gets a fresh private folder, since
there the driver and the executors share one machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-free arithmetic on timestamps must not be
# shifted by a daylight-saving session zone, and adaptive execution re-plans
# joins, coalesces partitions and splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_ROOT_CONF = "spark.shoplens.outputDir"


def build_session(master: str | None = None, app_name: str = "shoplens",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the session zone to UTC; every time rule reads timestamps as written."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder "
            "for checkpoints and job output")
    local = tempfile.mkdtemp(prefix="shoplens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def storage_root(spark: SparkSession) -> str:
    """Root folder for the layers this package writes.

    ``spark.shoplens.outputDir`` wins when set; otherwise a per-run folder under
    the checkpoint directory, so concurrent runs never overwrite each other.
    """
    explicit = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    run_id = spark.conf.get("spark.shoplens.runId", None)
    if not run_id:
        run_id = f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
        spark.conf.set("spark.shoplens.runId", run_id)
    return f"{base}/shoplens/{run_id}"


def lasting_root(spark: SparkSession) -> str:
    """Root folder for layers that a later session must find again after a stop.

    The output folder when set, else a fixed folder below the configured
    checkpoint directory. A local session with neither has only its own storage.
    """
    explicit = spark.conf.get(OUTPUT_ROOT_CONF, None)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if explicit or not configured:
        return storage_root(spark)
    return f"{configured.rstrip('/')}/shoplens-layers"


def layer_path(spark: SparkSession, *parts: str, root: str | None = None,
               data_dir: str | None = None, lasting: bool = False) -> str:
    """Path of a named layer or output below the storage root.

    With ``data_dir`` the layers of each source dataset get their own folder,
    so a job never reuses a layer written from other input. ``lasting`` layers
    are found again by later sessions.
    """
    base = (root or (lasting_root if lasting else storage_root)(spark)).rstrip("/")
    if data_dir is not None and root is None:
        digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        base = f"{base}/data-{digest}"
    return "/".join([base, *parts])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
