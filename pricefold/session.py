"""Session construction and shared storage locations.

Jobs that write intermediate data (checkpoints, staged tables, stream
state) put it under the session's checkpoint directory, which on a cluster
is a shared, fault-tolerant folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for dates, AQE for runtime re-planning
# (partition coalescing and skew-join splitting), Arrow for pandas batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of merges and ranks are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pricefold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local one only if unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only a session without one (a local test run) gets a
    scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="pricefold-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_location(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint directory for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/pricefold-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, save it under the checkpoint folder and return it read back.

    A reliable checkpoint computes its input once to count it and again to
    write it; persisting first makes both passes read the same computed
    blocks.  The result depends only on the saved files, so later stages
    neither recompute the lineage nor read the inputs again (which matters
    when those inputs are about to be overwritten).
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
