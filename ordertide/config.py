"""Session settings shared by every job.

Jobs work in UTC, and everything they persist between steps (checkpoints, sink
folders, staged replays, table versions) lives under the shared folder named by
``spark.checkpoint.dir``, so that a lost executor or a restarted driver finds
it again.  Only a local-mode session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, the zone of every timestamp the jobs read and write."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  A
    local-mode session without one gets a fresh private folder, registered as
    its checkpoint dir; a cluster session without one is a configuration error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder every executor can reach "
            "(HDFS, object store); streaming checkpoints and sinks live there."
        )
    root = tempfile.mkdtemp(prefix="ordertide-")
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; checkpoints and sinks of a run stay together."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
