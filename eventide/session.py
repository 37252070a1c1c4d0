"""Session settings and shared work folders.

Jobs that write files (sinks, state, checkpoints) put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so a lost executor's work can be redone by another one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew
# splitting, Arrow for the few pandas-backed steps, and streaming state kept in
# RocksDB (on local disk, checkpointed to the shared folder) instead of the JVM
# heap, since some jobs keep state per order or user for the whole stream.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "eventide", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write files need a folder shared by all executors"
        )
    return path.rstrip("/")


def local_path(path: str) -> str:
    """A ``file:`` URI or plain path as a path of the mounted file system.

    Folder-backed stores and embedded databases write with ordinary file calls,
    so they need the shared folder mounted on every executor.
    """
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"{path} is not a mounted folder")
    return path


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/eventide/{job}/{uuid.uuid4().hex}"
