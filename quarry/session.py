"""Spark session set-up and shared storage locations.

Every job in this package is a function of DataFrames or of a session and a
folder of tables.  Jobs that must write (sinks, table upkeep, checkpoints) put
their files under the cluster's shared checkpoint folder, read from the session
setting ``spark.checkpoint.dir``; a local session without that setting gets a
fresh folder of its own.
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
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.parquet.compression.codec": "snappy",
}


def get_session(master: str | None = None, app: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Build or fetch a session with the settings the jobs expect (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for local sessions.

    A cluster must name a shared folder itself: a machine-local folder would be
    lost together with the executor that wrote it.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="quarry-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "quarry", *parts, uuid.uuid4().hex[:12]])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on the same machine can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_local_dir(path: str) -> str:
    """Create a local folder (a no-op for object-store paths, which need no folders)."""
    if "://" not in path or path.startswith("file:"):
        os.makedirs(local_path(path), exist_ok=True)
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Jobs that run Python on executors (pandas UDFs, ``mapInPandas``) call this
    once per session; the package is zipped on the driver and distributed with
    ``addPyFile``, so executors need no separate installation.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="quarry-pkg-"), "quarry.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
