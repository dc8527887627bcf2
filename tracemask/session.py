"""Session-level helpers: lineage cuts and the shared work folder.

Iterative jobs cut their lineage with ``DataFrame.checkpoint``, which writes
to the reliable folder named by ``spark.checkpoint.dir`` (shared storage on a
cluster), so a lost executor never forces a replay of earlier rounds. Jobs
that write intermediate or exported tables put them under the same folder.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# About how many rows one task sorts or groups at a time (see ``spread``).
TASK_ROWS = 500_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses ``spark.checkpoint.dir`` when set. A local-mode session without one
    gets a fresh temp folder; a cluster session without one raises, since a
    machine-local folder would not survive the loss of an executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temp folder is as shared as it gets.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tracemask-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared, reliable location")
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table under the checkpoint folder and read again, so
    that later joins know its true size."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tracemask/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, out by ``keys`` to as many tasks as it
    takes for TASK_ROWS each, so that sorting or grouping by these keys needs no
    more memory in a task when the table grows."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    return df.repartition(tasks, *keys)


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured shuffle partition count, or the default parallelism
    when the setting is not a number (some platforms use ``auto``)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return int(value)
    except ValueError:
        return spark.sparkContext.defaultParallelism
