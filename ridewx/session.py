"""Session construction and the shared storage folder.

Jobs that store tables write them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster). A session
with no such setting gets a fresh folder of its own only in local mode, as in
tests; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_TIME_ZONE = "America/New_York"


def build_session(master: str | None = None, app_name: str = "ridewx",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE coalesces small shuffle partitions and splits skewed join partitions
    (one pickup zone can hold a large share of trips), and the session clock
    is UTC so instants render the same on every executor.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where it is unset.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder; a cluster session
    without it is an error, because executors need a shared location.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
    except Exception:
        sc, current = None, None
    folder = current or configured
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or an object store) before running jobs")
        folder = tempfile.mkdtemp(prefix="ridewx-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if sc is not None and not current:
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder


def storage_root(spark: SparkSession) -> str:
    """The base folder for tables and stream checkpoints in the shared store."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/ridewx"


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, under the shared storage root."""
    return f"{storage_root(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of an input table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")
