"""Session settings and the shared folder where jobs keep their output.

Stored datasets, managed tables, quarantines and stream checkpoints live
under one run folder. On a cluster it sits in the shared folder named by
``spark.checkpoint.dir``; only in local mode, where that is unset, does a job
make its own temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pins the session time zone to UTC; feed times and month keys are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a new temporary
    folder is made and set as the checkpoint folder. On a cluster a missing
    setting is an error: a machine-local folder would not be seen by
    executors or survive their loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_CONF, None) or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder for job output")
    folder = tempfile.mkdtemp(prefix="gemline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session beside ``spark`` with its settings, save those in ``settings``; both see the same tables."""
    beside = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if name.startswith("spark.sql.") and beside.conf.isModifiable(name):
            beside.conf.set(name, value)
    return beside


def _local_path(path: str) -> str | None:
    if path.startswith("file:"):
        return re.sub(r"^file:/*", "/", path)
    if "://" not in path:
        return path
    return None


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    folder = f"{shared_root(spark)}/gemline/{name}-{uuid.uuid4().hex[:12]}"
    local = _local_path(folder)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return folder


def safe_name(text: str) -> str:
    """Lower-case identifier made of letters, digits and underscores."""
    return re.sub(r"[^a-z0-9_]", "_", text.lower()).strip("_") or "x"
