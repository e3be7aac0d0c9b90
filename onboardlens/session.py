"""Session settings and the shared work folder used for written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for: adaptive execution with skew-join
#: splitting and partition coalescing, no web UI, and RocksDB state for the
#: streaming jobs so per-key state can exceed executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "onboardlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh folder of its
    own; on a cluster a missing setting is an error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="onboardlens-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/onboardlens/{name}-{uuid.uuid4().hex[:12]}"


def home_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder that runs over ``data_dir`` share, so that the next run finds what the last one left.

    It lies under the setting ``spark.onboardlens.home``, which should name a
    lasting folder every executor can reach; without it under the session's
    shared checkpoint folder.
    """
    root = spark.conf.get("spark.onboardlens.home", None) or f"{checkpoint_root(spark).rstrip('/')}/onboardlens"
    return f"{root.rstrip('/')}/{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
