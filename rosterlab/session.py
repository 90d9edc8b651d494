"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, so that
# shuffle partition counts, broadcast choices and skewed joins are re-planned
# from runtime statistics instead of fixed guesses.  Streaming state (one
# entry per player week or game, kept because nothing is dropped as late)
# lives in RocksDB, off the JVM heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "rosterlab") -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("ROSTERLAB_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Rows of a landed table for each partition that a shuffle starts with.
TASK_ROWS = 100_000


def size_shuffles(spark: SparkSession, rows: int) -> None:
    """Let the session's shuffles start with enough partitions for a table of ``rows`` rows.

    Adaptive execution merges small partitions, but splits one only if it is
    skewed, so with a fixed number the tasks would grow with the tables.  A
    session that already starts with more partitions is left as it is.
    """
    start = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = spark.conf.get(start, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if rows // TASK_ROWS > int(now):
        spark.conf.set(start, str(rows // TASK_ROWS))


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared scratch folder, registered for checkpoints.

    This is the folder named by ``spark.checkpoint.dir``, or the one the session
    already checkpoints to.  A local session without either gets a fresh
    temporary folder once.  A cluster session must name one, because executors
    and driver share no local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlab-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job's output, new each time, under the shared scratch folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared scratch folder, with its lineage cut.

    Used where several later steps read the same expensive rows, and where a
    lost executor must not force a long chain of stages to be recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared scratch folder: smaller than a checkpoint, and columns can be pruned."""
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
