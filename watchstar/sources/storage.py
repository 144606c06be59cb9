"""Where jobs put what they write when the caller names no folder.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor and a restarted driver see the same files. A session without
that setting gets one only when it runs in local mode (as tests do); on a
cluster the setting is required, because a machine-local folder would not be
visible to the other nodes.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if missing."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchstar-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    root = shared_root(spark)
    folder = os.path.join(root, "watchstar-runs", f"{job}-{uuid.uuid4().hex}")
    return folder


def fixed(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and checkpointed in the shared folder."""
    shared_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders of the finished attempts under the folders that match ``pattern``, the first of each folder only."""
    context = spark.sparkContext
    marks = context._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "attempt-*", "_SUCCESS"))
    found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks) or []
    first: dict[str, str] = {}
    for attempt in sorted(mark.getPath().getParent().toString() for mark in found):
        first.setdefault(os.path.dirname(attempt), attempt)
    return list(first.values())


def write_once(rows: DataFrame, folder: str) -> str:
    """Write ``rows`` under ``folder`` unless an earlier attempt finished; return the finished attempt's folder.

    An attempt that stopped midway, even while its files were being published, is never read or
    continued: the next one writes into a folder of its own.
    """
    done = finished_writes(rows.sparkSession, folder)
    if done:
        return done[0]
    attempt = os.path.join(folder, f"attempt-{uuid.uuid4().hex}")
    rows.write.parquet(attempt)
    return attempt
