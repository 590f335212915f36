"""Session helpers: a sensible local session, the shared checkpoint root, code shipping."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_SHIPPED_FLAG = "barline.package.shipped"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "barline", driver_memory: str = "8g") -> SparkSession:
    """A session with AQE on, UTC time, Arrow transfer and no web UI.

    In local mode the driver JVM also runs every task, so it gets ``driver_memory``.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so written tables and
    checkpoints survive the loss of any executor. Only a session whose executors
    run in the driver's process may leave it unset; then a folder is made once per application. The reliable-checkpoint folder of the
    SparkContext is registered under the root the first time.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        if sc.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="barline-ckpt-")
        root = _LOCAL_ROOTS[sc.applicationId]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a table this library writes, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/barline_tables/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job: runs never replace each other, and names sort by time."""
    now = datetime.now(timezone.utc)
    return f"{table_path(spark, name)}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``barline`` importable on Python workers, once per session.

    Grouped pandas functions are pickled by their module path in this package, so each worker needs
    it even when the application was started from another directory.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    out_dir = tempfile.mkdtemp(prefix="barline-pkg-")
    archive = os.path.join(out_dir, "barline.zip")
    parent = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(_PACKAGE_DIR):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
