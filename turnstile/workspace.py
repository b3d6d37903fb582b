"""Where jobs keep intermediate tables, stream progress and lineage cuts.

Everything lives under the session's checkpoint directory, which on a cluster
names shared storage every executor can reach. Only when a session has none
(a laptop or a test) is a fresh local folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    When the session names none, a fresh local folder is used only if Spark runs
    in local mode; on a cluster a local folder would not be visible to every
    executor, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="turnstile-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the checkpoint directory for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


_made: set[str] = set()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint directory and read it back.

    Later uses scan the stored table instead of recomputing the plan, and the
    lineage stops there, so a lost executor recomputes nothing before it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    stored.scratch_path = path
    _made.add(path)
    return stored


def release(stored: DataFrame) -> None:
    """Delete a table written by ``materialize`` in this process, once nothing reads it any more."""
    path = stored.scratch_path
    if path in _made:
        jvm = stored.sparkSession._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(stored.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
        _made.discard(path)
