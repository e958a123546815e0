"""Session helpers: a tuned session for local runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "stationflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with settings every job here relies on.

    UTC session time keeps timestamp text stable; adaptive execution lets
    Spark coalesce small shuffles, split skewed join partitions and switch a
    join to broadcast only once the runtime size of a side is known.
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
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    # Not local-cluster, whose executors have folders of their own.
    return spark.sparkContext.master.split("[")[0] == "local"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh private folder; a cluster must name a shared
    one, because a machine-local folder would not survive the loss of an
    executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="stationflow-")
        try:
            spark.conf.set(CHECKPOINT_CONF, root)
        except Exception:
            # Some sessions refuse core settings at run time; later calls
            # then make their own folder, which is still private and local.
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work root that no other run uses."""
    path = os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path
