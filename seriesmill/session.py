"""Spark session settings and the shared working folder used by jobs that write.

Jobs that persist intermediate tables (round trips, sync plans, stream state) write
under the folder named by ``spark.checkpoint.dir``, which on a cluster must be a
shared location every executor can reach.  Only a local session without that
setting gets a private temporary folder, so tests and single-machine runs work
out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library relies on: adaptive execution for
# runtime re-planning and skew splitting, a fixed session zone so that no
# result depends on the caller's clock settings, Arrow for the few Python steps.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "seriesmill", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings; the number of shuffle partitions is the caller's."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", "8g")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session.  A local session without one gets a fresh private
    folder; a cluster session without one is an error, since a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="seriesmill-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/seriesmill-work/{name}-{uuid.uuid4().hex[:12]}"
    local = _local_path(path)
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return local
