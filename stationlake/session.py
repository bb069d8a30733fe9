"""Where jobs put intermediate tables.

Lineage is cut and scratch tables are written under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a fresh local folder only in a local session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="stationlake-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's own tables."""
    return f"{checkpoint_root(spark)}/stationlake/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, **settings: str):
    """Set SQL settings for the actions run inside the block, then restore the caller's values.

    Some planning choices, such as how many small files one read task packs, are taken from the
    session when a job runs rather than from reader options; jobs that run their own actions use
    this to apply them only to their own work.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def many_tasks(least: int, places: int = 1000) -> dict[str, str]:
    """Settings under which a shuffle deals keys to many places and Spark joins only small ones, into ``least`` tasks or more.

    By default it joins them until there are as many tasks as cores, whose sizes then grow with the input.
    """
    adaptive = "spark.sql.adaptive.coalescePartitions"
    return {f"{adaptive}.initialPartitionNum": str(places), f"{adaptive}.minPartitionNum": str(least)}
